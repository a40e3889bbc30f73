"""Sequential neural networks that are small enough to serialise with every task."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

Tensors = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, ...]]
BackwardFn = Callable[[np.ndarray, Tensors], np.ndarray]


class Layer:
    """Base class for network layers. Tensors are named ``LAYER/NAME``."""

    def shapes(self) -> Shapes:
        """Return the shape of each tensor that the layer needs."""
        return {}

    def forward(
        self, tensors: Tensors, inputs: np.ndarray, rng: np.random.Generator | None
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return the outputs and a backward function; ``rng`` is passed only during training.

        The backward function takes the output gradient, accumulates the gradients of the layer's
        tensors in place, and returns the input gradient.
        """
        raise NotImplementedError


@dataclass(frozen=True)
class Network:
    """A sequence of layers. Examples are processed in micro-batches of ``pass_rows`` to bound memory use."""

    name: str
    layers: tuple[Layer, ...]
    pass_rows: int

    def __getitem__(self, part: slice) -> Network:
        return replace(self, layers=self.layers[part])

    def shapes(self) -> Shapes:
        """Return the shape of every tensor, in a fixed order."""
        return {
            name: shape
            for layer in self.layers
            for name, shape in layer.shapes().items()
        }

    @property
    def size(self) -> int:
        """The total number of elements in all tensors."""
        return sum(math.prod(shape) for shape in self.shapes().values())

    def forward(
        self,
        tensors: Tensors,
        inputs: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, BackwardFn]:
        """Run the forward pass on one micro-batch; see :meth:`Layer.forward`."""
        backward_fns = []
        for layer in self.layers:
            inputs, backward_fn = layer.forward(tensors, inputs, rng)
            backward_fns.append(backward_fn)

        def backward(gradient: np.ndarray, gradients: Tensors) -> np.ndarray:
            for backward_fn in reversed(backward_fns):
                gradient = backward_fn(gradient, gradients)
            return gradient

        return inputs, backward

    def initial_tensors(self, seed: int) -> Tensors:
        """Initialise the tensors with Glorot-uniform weights, unit scales and zero offsets."""
        rng = np.random.default_rng(seed)
        tensors = {}
        for name, shape in self.shapes().items():
            if len(shape) > 1:
                limit = math.sqrt(6 / (math.prod(shape[:-2]) * sum(shape[-2:])))
                tensors[name] = rng.uniform(-limit, limit, shape).astype(np.float32)
            else:
                tensors[name] = np.full(
                    shape, name.endswith(("/gamma", "/variance")), np.float32
                )
        return tensors

    def pack(self, tensors: Tensors) -> np.ndarray:
        """Flatten all tensors into one vector."""
        return np.concatenate([tensors[name].ravel() for name in self.shapes()])

    def unpack(self, vector: np.ndarray) -> Tensors:
        """Return views into a packed vector, keyed by tensor name."""
        shapes = self.shapes()
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }


@dataclass(frozen=True)
class Model:
    """A network and its tensors. Computation uses the tensors' dtype."""

    network: Network
    tensors: Tensors

    @property
    def dtype(self) -> type:
        """The expected input dtype."""
        return next(iter(self.tensors.values())).dtype.type

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Run inference in micro-batches and return the raw outputs for all examples."""
        batch_outputs = []
        for start in range(0, len(inputs), self.network.pass_rows):
            activations = inputs[start : start + self.network.pass_rows]
            for layer in self.network.layers:
                activations = layer.forward(self.tensors, activations, None)[0]
            batch_outputs.append(activations)
        return np.concatenate(batch_outputs)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
