"""Dense and convolutional layers. Images use NCHW layout (batch, channel, height, width)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinoptic.models.network import Layer

_NORM_EPSILON = 0.001
_NORM_MOMENTUM = 0.9


@dataclass(frozen=True)
class Dense(Layer):
    """Computes ``inputs @ kernel + bias`` along the last axis. Skips the input gradient if ``is_first`` is set."""

    name: str
    n_inputs: int
    units: int
    relu: bool = False
    is_first: bool = False

    def shapes(self):
        return {
            f"{self.name}/kernel": (self.n_inputs, self.units),
            f"{self.name}/bias": (self.units,),
        }

    def forward(self, tensors, inputs, rng):
        kernel, bias = self.shapes()
        flat_inputs = inputs.reshape(-1, self.n_inputs)
        outputs = flat_inputs @ tensors[kernel]
        outputs += tensors[bias]
        if self.relu:
            outputs.clip(0, np.inf, out=outputs)

        def backward(gradient, gradients):
            gradient = gradient.reshape(outputs.shape)
            if self.relu:
                gradient = gradient * (outputs > 0)
            gradients[kernel] += flat_inputs.T @ gradient
            gradients[bias] += gradient.sum(axis=0)
            return (
                None
                if self.is_first
                else (gradient @ tensors[kernel].T).reshape(inputs.shape)
            )

        return outputs.reshape(*inputs.shape[:-1], self.units), backward


@dataclass(frozen=True)
class MultiHeadDense(Layer):
    """Applies several dense layers to the same inputs and concatenates their outputs."""

    heads: tuple[Dense, ...]

    def shapes(self):
        return {
            name: shape for head in self.heads for name, shape in head.shapes().items()
        }

    def forward(self, tensors, inputs, rng):
        outputs, backward_fns = zip(
            *(head.forward(tensors, inputs, rng) for head in self.heads)
        )

        def backward(gradient, gradients):
            head_grads = np.split(
                gradient, np.cumsum([head.units for head in self.heads])[:-1], axis=-1
            )
            return sum(
                backward_fn(head_grad, gradients)
                for backward_fn, head_grad in zip(backward_fns, head_grads)
            )

        return np.concatenate(outputs, axis=-1), backward


@dataclass(frozen=True)
class Dropout(Layer):
    """Inverted dropout: during training, zeroes each value with probability ``rate`` and scales up the rest."""

    rate: float

    def forward(self, tensors, inputs, rng):
        if rng is None or self.rate == 0:
            return inputs, lambda gradient, _: gradient
        scale = (rng.random(inputs.shape, np.float32) >= self.rate) / inputs.dtype.type(
            1 - self.rate
        )
        return inputs * scale, lambda gradient, _: gradient * scale


@dataclass(frozen=True)
class Conv(Layer):
    """A 3x3 convolution with zero padding, bias and ReLU.

    Skips the input gradient if ``is_first`` is set.
    """

    name: str
    n_inputs: int
    filters: int
    is_first: bool = False

    def shapes(self):
        return {
            f"{self.name}/kernel": (3, 3, self.n_inputs, self.filters),
            f"{self.name}/bias": (self.filters,),
        }

    def forward(self, tensors, inputs, rng):
        kernel, bias = self.shapes()
        outputs = _convolve(inputs, tensors[kernel])
        outputs += tensors[bias][:, None, None]
        outputs.clip(0, np.inf, out=outputs)

        def backward(gradient, gradients):
            gradient = gradient * (outputs > 0)
            gradients[bias] += gradient.sum(axis=(0, 2, 3))
            for image, grad_output in zip(inputs, gradient):
                grad_per_row = _im2col(image) @ grad_output.transpose(1, 2, 0)
                gradients[kernel] += grad_per_row.sum(axis=0).reshape(
                    tensors[kernel].shape
                )
            return (
                None
                if self.is_first
                else _convolve(gradient, tensors[kernel][::-1, ::-1].swapaxes(2, 3))
            )

        return outputs, backward


@dataclass(frozen=True)
class BatchNorm(Layer):
    """Standardises each channel, then scales it by ``gamma`` and shifts it by ``beta``.

    Training uses batch statistics and updates the running ``mean`` and ``variance``,
    unless the layer is ``frozen``, as is usual when fine-tuning a saved network.
    """

    name: str
    channels: int
    frozen: bool = False

    def shapes(self):
        return {
            f"{self.name}/{param}": (self.channels,)
            for param in ("gamma", "beta", "mean", "variance")
        }

    def forward(self, tensors, inputs, rng):
        gamma, beta, mean, variance = self.shapes()
        axes = (0, 2, 3)
        use_batch_stats = rng is not None and not self.frozen
        statistics = (
            {mean: inputs.mean(axes), variance: inputs.var(axes)}
            if use_batch_stats
            else tensors
        )
        if use_batch_stats:
            for name, value in statistics.items():
                tensors[name] += (1 - _NORM_MOMENTUM) * (value - tensors[name])
        mu = statistics[mean][:, None, None]
        sigma = np.sqrt(statistics[variance] + _NORM_EPSILON)[:, None, None]
        scale = tensors[gamma][:, None, None] / sigma
        outputs = inputs * scale
        outputs += tensors[beta][:, None, None] - mu * scale

        def backward(gradient, gradients):
            grad_beta = gradient.sum(axes)
            grad_gamma = (
                np.einsum("nchw,nchw->c", gradient, inputs) - mu.ravel() * grad_beta
            ) / sigma.ravel()
            gradients[gamma] += grad_gamma
            gradients[beta] += grad_beta
            if use_batch_stats:
                stats_correction = (inputs - mu) * (
                    grad_gamma[:, None, None] / sigma
                ) + grad_beta[:, None, None]
                gradient = gradient - stats_correction * (self.channels / inputs.size)
            return gradient * scale

        return outputs, backward


@dataclass(frozen=True)
class MaxPool(Layer):
    """2x2 max pooling. On ties, the gradient goes to the first maximum."""

    def forward(self, tensors, inputs, rng):
        row_max = np.maximum(inputs[:, :, ::2], inputs[:, :, 1::2])
        outputs = np.maximum(row_max[..., ::2], row_max[..., 1::2])

        def backward(gradient, _):
            grad_left = gradient * (row_max[..., ::2] == outputs)
            grad_row_max = np.stack([grad_left, gradient - grad_left], axis=-1).reshape(
                row_max.shape
            )
            grad_upper = grad_row_max * (inputs[:, :, ::2] == row_max)
            return np.stack([grad_upper, grad_row_max - grad_upper], axis=3).reshape(
                inputs.shape
            )

        return outputs, backward


@dataclass(frozen=True)
class GlobalMax(Layer):
    """Global max pooling per channel. Maxima tied within floating-point tolerance share the gradient equally."""

    def forward(self, tensors, inputs, rng):
        channel_max = inputs.max(axis=(2, 3), keepdims=True)

        def backward(gradient, _):
            tolerance = (
                16 * np.finfo(inputs.dtype).eps * np.maximum(np.abs(channel_max), 1)
            )
            is_max = (inputs >= channel_max - tolerance).astype(inputs.dtype)
            return is_max * (
                gradient[:, :, None, None] / is_max.sum(axis=(2, 3), keepdims=True)
            )

        return channel_max[:, :, 0, 0], backward


@dataclass(frozen=True)
class GlobalMean(Layer):
    """Global average pooling per channel."""

    def forward(self, tensors, inputs, rng):
        area = inputs.shape[2] * inputs.shape[3]

        def backward(gradient, _):
            return np.broadcast_to(gradient[:, :, None, None] / area, inputs.shape)

        return inputs.mean(axis=(2, 3)), backward


def _im2col(image: np.ndarray) -> np.ndarray:
    """Return one matrix per image row, whose columns are the 3x3 patches around that row's pixels.

    Only the three horizontal shifts are copied. The matrices of adjacent rows are views that overlap in memory.
    """
    channels, height, width = image.shape
    rows = image.swapaxes(0, 1)
    shifted = np.zeros((height + 2, 3, channels, width), image.dtype)
    shifted[1:-1, 0, :, 1:] = rows[..., :-1]
    shifted[1:-1, 1] = rows
    shifted[1:-1, 2, :, :-1] = rows[..., 1:]
    return sliding_window_view(shifted.reshape(-1, width), 9 * channels, axis=0)[
        :: 3 * channels
    ].swapaxes(1, 2)


def _convolve(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    filters = kernel.shape[-1]
    kernel_matrix = np.ascontiguousarray(kernel.reshape(-1, filters).T)
    outputs = np.empty((len(images), filters, *images.shape[2:]), images.dtype)
    for image, output in zip(images, outputs):
        np.matmul(kernel_matrix, _im2col(image), out=output.swapaxes(0, 1))
    return outputs
