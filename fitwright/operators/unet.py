"""Forward and backward passes of a small U-Net (Ronneberger, Fischer and Brox, 2015) on one image patch.

A patch is a (height, width, channels) array whose sides are multiples of ``STRIDE``. Its last channel is a mask that is
1 for valid pixels. Activations are zero elsewhere, so missing pixels, scene boundaries and padding are treated alike.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Channels at full, half and quarter resolution.
WIDTHS = (8, 16, 16)
STRIDE = 2 ** (len(WIDTHS) - 1)
# Input pixels beyond this distance do not affect an output pixel.
RECEPTIVE_RADIUS = 4 * STRIDE


def _layer_shapes(channels: int) -> list[tuple[int, int]]:
    """Return the weight matrix shapes of the encoder, decoder and output layers. Each matrix's last row is the bias."""
    encoder = zip((channels, *WIDTHS), WIDTHS)
    decoder = [(fine + coarse, fine) for fine, coarse in zip(WIDTHS, WIDTHS[1:])][::-1]
    return [
        *(
            (9 * in_channels + 1, out_channels)
            for in_channels, out_channels in (*encoder, *decoder)
        ),
        (WIDTHS[0] + channels + 1, 1),
    ]


def initial_weights(channels: int, seed: int) -> np.ndarray:
    """Initialize a flat weight vector. Only kernel centres are random, so neighbouring pixels contribute only if useful."""
    rng = np.random.default_rng(seed)
    layers = [np.zeros(shape, np.float32) for shape in _layer_shapes(channels)]
    for layer in layers[:-1]:
        centre = np.split(layer[:-1], 9)[4]
        centre[:] = rng.normal(0, np.sqrt(2 / len(centre)), centre.shape)
    return np.concatenate(layers, axis=None)


def _windows(image: np.ndarray) -> np.ndarray:
    """Flatten each pixel's zero-padded 3x3 neighbourhood into one row (im2col)."""
    height, width, channels = image.shape
    padded = np.zeros((height + 2, width + 2, channels), image.dtype)
    padded[1:-1, 1:-1] = image
    return sliding_window_view(padded, (3, 3, channels)).reshape(height * width, -1)


def _sum_pool(image: np.ndarray) -> np.ndarray:
    return image[::2, ::2] + image[::2, 1::2] + image[1::2, ::2] + image[1::2, 1::2]


def _upsample(image: np.ndarray) -> np.ndarray:
    return image.repeat(2, axis=0).repeat(2, axis=1)


def _convolve(
    layer: np.ndarray, image: np.ndarray, mask: np.ndarray, is_input: bool = False
) -> tuple[np.ndarray, Callable]:
    """Apply a masked convolution with ReLU, and return the activations and a backward function.

    That function maps the output gradient to input and weight gradients. The input layer's unused input gradient is None.
    """
    windows = _windows(image)
    activations = (windows @ layer[:-1]).reshape(*image.shape[:2], -1)
    activations += np.tile(
        layer[-1], (image.shape[1], 1)
    )  # Add the bias by row; NumPy is slow over a short last axis
    np.maximum(activations, 0, out=activations)
    activations *= mask

    def backward(grad):
        grad = grad * (activations > 0)
        flat_grad = grad.reshape(len(windows), -1)
        weight_grads = [(windows.T @ flat_grad).ravel(), flat_grad.sum(axis=0)]
        if is_input:
            return None, weight_grads
        flipped_kernel = (
            layer[:-1]
            .reshape(9, image.shape[2], -1)[::-1]
            .transpose(0, 2, 1)
            .reshape(-1, image.shape[2])
        )
        return (_windows(grad) @ flipped_kernel).reshape(image.shape), weight_grads

    return activations, backward


def _encode_and_decode(
    layers: list[np.ndarray], image: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Apply this level's encoder and decoder with a skip connection, recursing on inner layers at half resolution."""
    encoded, encoder_backward = _convolve(
        layers[0], image, mask, is_input=len(layers) == 2 * len(WIDTHS) - 1
    )
    if len(layers) == 1:
        return encoded, encoder_backward
    valid_counts = _sum_pool(mask)
    pool_scale = 1 / np.maximum(valid_counts, 1)
    coarse, coarse_backward = _encode_and_decode(
        layers[1:-1], _sum_pool(encoded) * pool_scale, np.minimum(valid_counts, 1)
    )
    decoded, decoder_backward = _convolve(
        layers[-1], np.dstack([encoded, _upsample(coarse)]), mask
    )

    def backward(grad):
        grad, decoder_grads = decoder_backward(grad)
        skip_grad, upsampled_grad = np.dsplit(grad, [encoded.shape[2]])
        grad, coarse_grads = coarse_backward(_sum_pool(upsampled_grad))
        grad, encoder_grads = encoder_backward(skip_grad + _upsample(grad * pool_scale))
        return grad, encoder_grads + coarse_grads + decoder_grads

    return decoded, backward


def forward(
    weights: np.ndarray, patch: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return each pixel's probability of class 1, and a function mapping labels to the gradient of the summed log loss.

    Pixels with a NaN label are excluded from the loss.
    """
    shapes = _layer_shapes(patch.shape[2])
    flat_layers = np.split(weights, np.cumsum(np.prod(shapes, axis=1))[:-1])
    *layers, output_layer = (
        flat_layer.reshape(shape) for flat_layer, shape in zip(flat_layers, shapes)
    )
    decoded, backward = _encode_and_decode(layers, patch, patch[..., -1:])
    features = np.dstack([decoded, patch]).reshape(-1, len(output_layer) - 1)
    probabilities = (
        1 + np.tanh((features @ output_layer[:-1] + output_layer[-1]) / 2)
    ) / 2

    def compute_gradient(labels):
        errors = np.nan_to_num(probabilities - labels.reshape(-1, 1))
        _, layer_grads = backward(
            (errors * output_layer[: WIDTHS[0], 0]).reshape(decoded.shape)
        )
        return np.concatenate(
            [*layer_grads, (features.T @ errors).ravel(), errors.sum(axis=0)]
        )

    return probabilities.reshape(patch.shape[:2]), compute_gradient
