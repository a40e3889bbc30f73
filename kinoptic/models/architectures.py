"""Network architectures. Default sizes match the saved networks in ``model_weights``."""

from __future__ import annotations

from collections.abc import Sequence

from kinoptic.functions.labels import OUTPUTS_PER_TASK
from kinoptic.models.layers import (
    BatchNorm,
    Conv,
    Dense,
    Dropout,
    GlobalMax,
    GlobalMean,
    MultiHeadDense,
    MaxPool,
)
from kinoptic.models.network import Network
from kinoptic.models.recurrent import Bidirectional, Gru, Lstm

RECURRENT_KINDS = ("lstm", "gru", "bilstm", "bigru")


def cnn(
    tasks: Sequence[str] = ("binary",),
    filters: int = 9,
    n_blocks: int = 3,
    dense_units: int = 132,
    dropout_rate: float = 0.24,
    frozen_norms: bool = False,
) -> Network:
    """Build a CNN with convolution, batch norm and pooling blocks, global max pooling and one head per task."""
    layers = []
    for block_no, in_channels, out_channels in _conv_block_specs(filters, n_blocks):
        layers += [
            Conv(f"conv{block_no}", in_channels, out_channels, is_first=block_no == 1),
            BatchNorm(f"norm{block_no}", out_channels, frozen_norms),
            MaxPool(),
        ]
    head = _build_image_head(out_channels, dense_units, dropout_rate, tasks)
    return Network(
        "cnn", (*layers, GlobalMax(), *head), pass_rows=1 if frozen_norms else 8
    )


def vgg(
    tasks: Sequence[str] = ("binary",),
    filters: int = 8,
    n_blocks: int = 3,
    dense_units: int = 32,
    dropout_rate: float = 0.4,
) -> Network:
    """Build a VGG-style network with conv-conv-pool blocks, global average pooling and one head per task."""
    layers = []
    for block_no, in_channels, out_channels in _conv_block_specs(filters, n_blocks):
        layers += [
            Conv(f"conv{block_no}a", in_channels, out_channels, is_first=block_no == 1),
            Conv(f"conv{block_no}b", out_channels, out_channels),
            MaxPool(),
        ]
    head = _build_image_head(out_channels, dense_units, dropout_rate, tasks)
    return Network("vgg", (*layers, GlobalMean(), *head), pass_rows=1)


IMAGE_FAMILIES = {"cnn": cnn, "vgg": vgg}


def backbone(filters: int = 8, n_blocks: int = 3) -> Network:
    """Build a feature extractor with convolution and pooling blocks followed by global average pooling."""
    layers = []
    for block_no, in_channels, out_channels in _conv_block_specs(filters, n_blocks):
        layers += [
            Conv(f"conv{block_no}", in_channels, out_channels, is_first=block_no == 1),
            MaxPool(),
        ]
    return Network("backbone", (*layers, GlobalMean()), pass_rows=1)


def recurrent(
    kind: str,
    n_channels: int = 6,
    n_classes: int = 12,
    units: int = 206,
    dense_units: int = 68,
    dropout_rate: float = 0.39,
) -> Network:
    """Build a unidirectional or bidirectional LSTM or GRU that outputs class logits for every timestep."""
    if kind not in RECURRENT_KINDS:
        raise ValueError(
            f"unknown recurrent network {kind!r}; choose from {', '.join(RECURRENT_KINDS)}"
        )
    cell_cls = Lstm if kind.endswith("lstm") else Gru
    rnn = cell_cls("forward", n_channels, units)
    output_dim = units
    if kind.startswith("bi"):
        rnn = Bidirectional(rnn, cell_cls("backward", n_channels, units))
        output_dim = 2 * units
    dense = Dense("dense", output_dim, dense_units, relu=True)
    output = Dense("output", dense_units, n_classes)
    return Network(kind, (rnn, Dropout(dropout_rate), dense, output), pass_rows=32)


def perceptron(
    n_inputs: int, n_outputs: int, dense_units: int, dropout_rate: float = 0.0
) -> Network:
    """Build a multilayer perceptron with one hidden layer over a feature vector."""
    dense = Dense("dense", n_inputs, dense_units, relu=True, is_first=True)
    return Network(
        "perceptron",
        (dense, Dropout(dropout_rate), Dense("output", dense_units, n_outputs)),
        pass_rows=1024,
    )


def linear(n_inputs: int, n_outputs: int) -> Network:
    """Build a linear model that maps a feature vector to logits."""
    return Network(
        "linear", (Dense("output", n_inputs, n_outputs, is_first=True),), pass_rows=8192
    )


def get_tasks(network: Network) -> list[str]:
    """Return the task names of an image network's heads, in output order."""
    return [head.name for head in network.layers[-1].heads]


def _conv_block_specs(filters: int, n_blocks: int) -> list[tuple[int, int, int]]:
    """Return each block's number, input channels and output channels. Output channels double with each block."""
    if n_blocks < 1:
        raise ValueError("a network needs at least one block")
    out_channels = [filters * 2**block for block in range(n_blocks)]
    return list(zip(range(1, n_blocks + 1), [3, *out_channels], out_channels))


def _build_image_head(
    n_inputs: int, dense_units: int, dropout_rate: float, tasks: Sequence[str]
) -> tuple:
    heads = tuple(Dense(task, dense_units, OUTPUTS_PER_TASK[task]) for task in tasks)
    return (
        Dense("dense", n_inputs, dense_units, relu=True),
        Dropout(dropout_rate),
        MultiHeadDense(heads),
    )
