"""Unoptimised reference implementations of the image transforms and networks, using (height, width, channel) layout."""

import colorsys
import math

import numpy as np

from tests.support import stored_table


def catalog(data_dir):
    """Return the valid catalog rows keyed by id, each with its ``image`` as an RGB array in the range 0-255."""
    rows = {}
    for row in stored_table(data_dir, "catalog_images").to_pylist():
        height, width, channels, pixels = (
            row[name] for name in ("height", "width", "channels", "pixels")
        )
        if (
            height > 0
            and width > 0
            and channels in (1, 3)
            and len(pixels or b"") == height * width * channels
        ):
            rows[row["image_id"]] = row | {"image": rgb(pixels, height, width)}
    return rows


def rgb(pixels, height, width):
    return np.frombuffer(pixels, np.uint8).reshape(height, width, -1) * np.ones(3)


def load_weights(data_dir):
    rows = stored_table(data_dir, "model_weights").to_pylist()
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"]) for row in rows
    }


def resize(image, height, width):
    def build_interpolation_matrix(old_size, new_size):
        matrix = np.zeros((new_size, old_size))
        for index in range(new_size):
            centre = (index + 0.5) * old_size / new_size - 0.5
            low = math.floor(centre)
            matrix[index, max(low, 0)] += 1 - (centre - low)
            matrix[index, min(low + 1, old_size - 1)] += centre - low
        return matrix

    row_weights = build_interpolation_matrix(image.shape[0], height)
    column_weights = build_interpolation_matrix(image.shape[1], width)
    return np.einsum(
        "ya,ab...,xb->yx...", row_weights, image, column_weights, optimize=True
    )


def letterbox(image, size):
    height, width = image.shape[:2]
    long_side = max(height, width)
    new_height = size * height // long_side
    new_width = size * width // long_side
    top = size // 2 * (long_side - height) // long_side
    left = size // 2 * (long_side - width) // long_side
    padded = np.zeros((size, size, 3))
    if new_height and new_width:
        padded[top : top + new_height, left : left + new_width] = resize(
            image / 255, new_height, new_width
        )
    return padded, new_height, new_width


def preprocess_fundus(image):
    width = image.shape[1]
    left = 270 * width // 4288
    return letterbox(image[:, left : left + 3418 * width // 4288], 256)


def block_means(image):
    block_size = len(image) // 4
    return image.reshape(4, block_size, 4, block_size, 3).mean(axis=(1, 3)).ravel()


def crop(image, scale_y, scale_x, top, left):
    height, width = image.shape[:2]
    crop_height = math.floor(scale_y * height)
    crop_width = math.floor(scale_x * width)
    top, left = int(top), int(left)
    assert 0 <= top <= height - crop_height and 0 <= left <= width - crop_width
    return resize(
        image[top : top + crop_height, left : left + crop_width], height, width
    )


def shear(image, shear_x, shear_y):
    sheared = np.zeros_like(image)
    for y, x in np.ndindex(image.shape[:2]):
        row = round(y + shear_y * x)
        column = round(x + shear_x * y)
        if 0 <= row < image.shape[0] and 0 <= column < image.shape[1]:
            sheared[y, x] = image[row, column]
    return sheared


def augment(image, params):
    image = np.rot90(image / 255, params.turns)
    image = np.flipud(image) if params.flip_ud else image
    image = np.fliplr(image) if params.flip_lr else image
    image = crop(
        image, params.scale_y, params.scale_x, params.crop_top, params.crop_left
    )
    image = shear(image, params.shear_x, params.shear_y) + params.brightness
    for y, x in np.ndindex(image.shape[:2]):
        pixel = image[y, x].tolist()
        hue, saturation, value = (
            colorsys.rgb_to_hsv(*pixel) if max(pixel) > 0 else (0, 0, max(pixel))
        )
        image[y, x] = colorsys.hsv_to_rgb(
            (hue + params.hue) % 1, min(saturation * params.saturation, 1), value
        )
    means = image.mean(axis=(0, 1))
    return (image - means) * params.contrast + means


def overlay(image, heatmap, threshold):
    intensity = resize(heatmap, *image.shape[:2])[..., None]
    colour = np.clip(1.5 - np.abs(4 * intensity - [3, 2, 1]), 0, 1)
    return (
        np.where(intensity > threshold, 0.4 * image + 0.6 * 255 * colour, image),
        intensity[..., 0],
    )


def softmax(logits):
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))


def dense(weights, layer, inputs):
    return inputs @ weights[f"{layer}/kernel"] + weights[f"{layer}/bias"]


def conv(weights, layer, image):
    height, width = image.shape[:2]
    padded = np.pad(image, ((1, 1), (1, 1), (0, 0)))
    kernel = weights[f"{layer}/kernel"]
    convolved = sum(
        padded[i : i + height, j : j + width] @ kernel[i, j]
        for i in range(3)
        for j in range(3)
    )
    return np.maximum(convolved + weights[f"{layer}/bias"], 0)


def max_pool(image):
    height, width, channels = image.shape
    return image.reshape(height // 2, 2, width // 2, 2, channels).max(axis=(1, 3))


def cnn_feature_maps(weights, image):
    for block in (1, 2, 3):
        mean, variance, gamma, beta = (
            weights[f"cnn/norm{block}/{name}"]
            for name in ("mean", "variance", "gamma", "beta")
        )
        image = max_pool(
            (conv(weights, f"cnn/conv{block}", image) - mean)
            / np.sqrt(variance + 0.001)
            * gamma
            + beta
        )
    return image


def cnn_heads(weights, image):
    hidden = np.maximum(
        dense(weights, "cnn/dense", cnn_feature_maps(weights, image).max(axis=(0, 1))),
        0,
    )
    return {
        head: dense(weights, f"cnn/{head}", hidden)
        for head in ("binary", "grades", "regression")
    }


def cnn_heatmap(weights, image, target):
    maps = cnn_feature_maps(weights, image)
    is_active = dense(weights, "cnn/dense", maps.max(axis=(0, 1))) > 0
    channel_gradients = weights["cnn/dense/kernel"] @ (
        weights["cnn/binary/kernel"][:, target] * is_active
    )
    is_max = maps == maps.max(axis=(0, 1))
    gradients = is_max / is_max.sum(axis=(0, 1)) * channel_gradients
    cam = np.maximum(
        1
        + (maps * (gradients * (maps > 0) * (gradients > 0)).mean(axis=(0, 1))).sum(
            axis=-1
        ),
        0,
    )
    return (cam - cam.min()) / np.ptp(cam) if np.ptp(cam) else None


def backbone(weights, image):
    for block in (1, 2, 3):
        image = max_pool(conv(weights, f"backbone/conv{block}", image))
    return image.mean(axis=(0, 1))


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def lstm(weights, layer, inputs):
    hidden = cell = np.zeros(len(weights[f"{layer}/recurrent"]))
    for step in inputs:
        i, f, g, o = np.split(
            dense(weights, layer, step) + hidden @ weights[f"{layer}/recurrent"], 4
        )
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
        yield hidden


def gru(weights, layer, inputs):
    hidden = np.zeros(len(weights[f"{layer}/recurrent"]))
    for step in inputs:
        input_proj = np.split(dense(weights, layer, step), 3)
        hidden_proj = np.split(
            hidden @ weights[f"{layer}/recurrent"] + weights[f"{layer}/recurrent_bias"],
            3,
        )
        z = sigmoid(input_proj[0] + hidden_proj[0])
        r = sigmoid(input_proj[1] + hidden_proj[1])
        hidden = z * hidden + (1 - z) * np.tanh(input_proj[2] + r * hidden_proj[2])
        yield hidden


def sequence_probabilities(weights, model, features):
    inputs = np.nan_to_num(np.array(features, float), nan=0, posinf=0, neginf=0)
    if model == "gru":
        states = np.array([*gru(weights, "gru/forward", inputs)])
    else:
        backward = [*lstm(weights, "bilstm/backward", inputs[::-1])][::-1]
        states = np.hstack([[*lstm(weights, "bilstm/forward", inputs)], backward])
    return softmax(
        dense(
            weights,
            f"{model}/output",
            np.maximum(dense(weights, f"{model}/dense", states), 0),
        )
    )
