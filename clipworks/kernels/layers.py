"""Neural network layers used by the models, with their backward passes for training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# "<layer>.w" has shape [outputs, inputs, *kernel], and "<layer>.b" holds one bias per output.
Weights = Mapping[str, np.ndarray]


def _build_winograd_transforms() -> tuple[np.ndarray, ...]:
    """Build the Winograd transforms for a 6x6 input tile, a 3x3 kernel and a 4x4 output tile (Lavin and Gray, 2016).

    They evaluate and interpolate polynomials at five small-magnitude points and at infinity.
    """
    points = np.array([0, 1, -1, 2, -0.5])
    scales = np.append((points[:, None] - points + np.eye(5)).prod(axis=1), 1)[:, None]
    v_in, v_kernel, v_out = (
        np.vstack([np.vander(points, n, increasing=True), np.eye(n)[-1]])
        for n in (6, 3, 4)
    )
    return tuple(
        np.kron(matrix, matrix)
        for matrix in (np.linalg.inv(v_in).T * scales, v_kernel / scales, v_out.T)
    )


_INPUT_TILE, _KERNEL_TILE, _OUTPUT_TILE = _build_winograd_transforms()
# Below this channel count, a separate matmul per tile is not worth the overhead.
_SMALL_CHANNEL_THRESHOLD = 8


def _apply_tile_transform(transform: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Apply a tile transform along the leading axes of ``x``, returning shape [positions, tiles, channels]."""
    return (transform.astype(x.dtype) @ x.reshape(transform.shape[1], -1)).reshape(
        len(transform), -1, x.shape[-1]
    )


def _extract_tiles(images: np.ndarray) -> np.ndarray:
    """Extract 6x6 tiles with stride 4, returning shape [tiles, positions, channels].

    Each tile is contiguous in memory, so it can be transformed within the L1 cache.
    """
    windows = sliding_window_view(images, (6, 6), axis=(1, 2))[:, ::4, ::4]
    return windows.transpose(0, 1, 2, 4, 5, 3).reshape(-1, 36, images.shape[-1])


def _overlap_add_tiles(tiles: np.ndarray) -> np.ndarray:
    """Reassemble images from tiles of shape [images, rows, columns, 6, 6, channels], summing the overlaps."""
    n, rows, columns, *_, channels = tiles.shape
    images = np.zeros((n, rows + 1, 4, columns + 1, 4, channels), tiles.dtype)
    for i, j in np.ndindex(2, 2):
        block = tiles[:, :, :, 4 * i : 4 * i + 4, 4 * j : 4 * j + 4].swapaxes(2, 3)
        images[
            :, i : i + rows, : block.shape[2], j : j + columns, : block.shape[4]
        ] += block
    return images.reshape(n, 4 * rows + 4, 4 * columns + 4, channels)


def _matmul_per_position(tiles: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply the channels at each position of [tiles, positions, channels] by that position's matrix."""
    products = np.empty((*tiles.shape[:2], matrices.shape[-1]), tiles.dtype)
    np.matmul(tiles.swapaxes(0, 1), matrices, out=products.swapaxes(0, 1))
    return products


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Layers:
    """Applies named layers sequentially to channels-last arrays.

    When ``learning`` is true, each layer records its backward function on a tape for backpropagation.
    """

    def __init__(
        self, weights: Weights, dtype: type | str = np.float64, learning: bool = False
    ):
        self.dtype, self.learning = dtype, learning
        self._shapes = {name: value.shape for name, value in weights.items()}
        self._values = {
            name: np.ascontiguousarray(self._as_matrix(value), dtype)
            for name, value in weights.items()
        }
        self._tiled_kernels: dict[str, np.ndarray] = {}
        self._sums: dict[str, np.ndarray] = defaultdict(float)
        self._way_back: list[Callable[[np.ndarray], np.ndarray | None]] = []

    @staticmethod
    def _as_matrix(value: np.ndarray) -> np.ndarray:
        """Reshape weights to [kernel positions * inputs, outputs]. Biases are returned unchanged."""
        return (
            value
            if value.ndim == 1
            else np.moveaxis(value, (0, 1), (-1, -2)).reshape(-1, len(value))
        )

    def _note(
        self,
        grad_fn: Callable[[np.ndarray], np.ndarray | None],
        has_weights: bool = False,
    ) -> None:
        """Record a backward function. Layers before the first trainable layer need no gradient and are skipped."""
        if self.learning and (has_weights or self._way_back):
            self._way_back.append(grad_fn)

    def backward(self, gradient: np.ndarray) -> None:
        """Backpropagate the gradient of the last output, accumulating the gradients of all weights."""
        gradient = gradient.astype(self.dtype)
        while self._way_back:
            gradient = self._way_back.pop()(gradient)

    def gradients(self) -> dict[str, np.ndarray]:
        """Return views of the accumulated gradients, shaped like the weights.

        Weights with the same memory layout as these views can be loaded without a copy.
        """
        grads = dict(self._sums)
        for name in (name for name in grads if name.endswith(".w")):
            n_out, n_in, *kernel = self._shapes[name]
            grads[name] = np.moveaxis(
                grads[name].reshape(*kernel, n_in, n_out), (-1, -2), (0, 1)
            )
        return grads

    def in_chunks(
        self,
        first_layers: Callable[[np.ndarray], np.ndarray],
        x: np.ndarray,
        chunk_size: int,
    ) -> np.ndarray:
        """Apply a model's first layers to ``chunk_size`` rows at a time to keep activations in the CPU cache."""
        split_indices = range(chunk_size, len(x), chunk_size)
        outputs = []
        tapes = []
        for chunk in np.split(x, split_indices):
            outputs.append(first_layers(chunk))
            tapes.append(self._way_back)
            self._way_back = []

        def grad_fn(dy: np.ndarray) -> None:
            for dy_chunk in reversed(np.split(dy, split_indices)):
                self._way_back = tapes.pop()
                self.backward(dy_chunk)

        self._note(grad_fn, has_weights=True)
        return np.concatenate(outputs)

    def _product(self, x: np.ndarray, layer: str) -> np.ndarray:
        weight = self._values[f"{layer}.w"]
        x_flat = x.reshape(-1, x.shape[-1])
        is_first_layer = not self._way_back

        def grad_fn(dy: np.ndarray) -> np.ndarray | None:
            dy = dy.reshape(len(x_flat), -1)
            d_weight = x_flat.T @ dy
            if f"{layer}.w" in self._sums:
                d_weight += self._sums[f"{layer}.w"]
            self._sums[f"{layer}.w"] = d_weight
            return None if is_first_layer else (dy @ weight.T).reshape(x.shape)

        self._note(grad_fn, has_weights=True)
        return (x_flat @ weight).reshape(*x.shape[:-1], -1)

    def _add_bias(self, x: np.ndarray, layer: str, relu: bool = False) -> np.ndarray:
        """Add the bias and optionally apply ReLU, modifying the layer's own output in place.

        For images, the bias is tiled to a full row because NumPy is slow on inner loops as short as one pixel.
        """
        bias = (
            np.tile(self._values[f"{layer}.b"], (x.shape[2], 1))
            if x.ndim == 4
            else self._values[f"{layer}.b"]
        )
        x += bias

        def grad_fn(dy: np.ndarray) -> np.ndarray:
            dy = dy * (x > 0) if relu else dy
            self._sums[f"{layer}.b"] += dy.reshape(-1, dy.shape[-1]).sum(axis=0)
            return dy

        self._note(grad_fn)
        return np.maximum(x, np.zeros_like(bias), out=x) if relu else x

    def linear(self, x: np.ndarray, layer: str, relu: bool = False) -> np.ndarray:
        return self._add_bias(self._product(x, layer), layer, relu)

    def _gray_conv(self, images: np.ndarray, layer: str, pad: int) -> np.ndarray:
        """Convolve single-channel images. This is a model's first layer, so it propagates no input gradient."""
        padded = np.pad(
            images[..., 0].astype(self.dtype), [(0, 0), (pad, pad), (pad, pad)]
        )
        height = padded.shape[1] - 2
        width = padded.shape[2] - 2
        patches = np.stack(
            [padded[:, i : i + height, j : j + width] for i, j in np.ndindex(3, 3)]
        )
        return self._product(np.moveaxis(patches, 0, -1), layer)

    def _tiled_conv(self, x: np.ndarray, layer: str, pad: int) -> np.ndarray:
        """Apply a multi-channel Winograd convolution in 4x4 tiles, at under half the FLOPs of direct convolution."""
        if layer not in self._tiled_kernels:
            self._tiled_kernels[layer] = _apply_tile_transform(
                _KERNEL_TILE, self._values[f"{layer}.w"].astype(float)
            ).astype(self.dtype)
        kernels = self._tiled_kernels[layer]
        n = len(x)
        height = x.shape[1] + 2 * pad - 2
        width = x.shape[2] + 2 * pad - 2
        rows, columns = -(-height // 4), -(-width // 4)
        interior = np.s_[:, pad : pad + x.shape[1], pad : pad + x.shape[2]]
        in_transform = _INPUT_TILE.astype(self.dtype, "C")
        out_transform = _OUTPUT_TILE.astype(self.dtype, "C")
        padded = np.zeros((n, 4 * rows + 2, 4 * columns + 2, x.shape[3]), self.dtype)
        padded[interior] = x
        if x.shape[3] < _SMALL_CHANNEL_THRESHOLD:
            tiles = _apply_tile_transform(
                in_transform, _extract_tiles(padded).swapaxes(0, 1)
            ).swapaxes(0, 1)
        else:
            tiles = in_transform @ _extract_tiles(padded)
        y = (
            (out_transform @ _matmul_per_position(tiles, kernels))
            .reshape(n, rows, columns, 4, 4, -1)
            .swapaxes(2, 3)
        )

        def grad_fn(dy: np.ndarray) -> np.ndarray:
            if height % 4 or width % 4:
                dy = np.pad(
                    dy,
                    [(0, 0), (0, 4 * rows - height), (0, 4 * columns - width), (0, 0)],
                )
            d_tiles = out_transform.T @ dy.reshape(n, rows, 4, columns, -1).swapaxes(
                2, 3
            ).reshape(len(tiles), 16, -1)
            d_kernels = tiles.transpose(1, 2, 0) @ d_tiles.swapaxes(0, 1)
            self._sums[f"{layer}.w"] += _apply_tile_transform(
                _KERNEL_TILE.T, d_kernels
            ).reshape(-1, dy.shape[-1])
            d_inputs = in_transform.T @ _matmul_per_position(d_tiles, kernels.mT)
            return _overlap_add_tiles(d_inputs.reshape(n, rows, columns, 6, 6, -1))[
                interior
            ]

        self._note(grad_fn, has_weights=True)
        return y.reshape(n, 4 * rows, 4 * columns, -1)[:, :height, :width]

    def _max_pool(self, x: np.ndarray, size: int) -> np.ndarray:
        """Max-pool, dropping incomplete windows. Return a copy when training, as the bias is then added in place."""
        rows = x.shape[1] // size
        columns = x.shape[2] // size

        def as_windows(images: np.ndarray) -> np.ndarray:
            return images[:, : rows * size, : columns * size].reshape(
                len(x), rows, size, columns, size, -1
            )

        if not self.learning:
            return reduce(
                np.maximum,
                np.moveaxis(reduce(np.maximum, np.moveaxis(as_windows(x), 2, 0)), 3, 0),
            )
        values_by_offset = (
            as_windows(x)
            .transpose(2, 4, 0, 1, 3, 5)
            .reshape(size * size, len(x), rows, columns, -1)
        )
        max_values = reduce(np.maximum, values_by_offset)

        def grad_fn(dy: np.ndarray) -> np.ndarray:
            """Route each window's gradient to its first maximum in row-major order."""
            dx = np.zeros(x.shape, x.dtype)
            for (i, j), values in zip(np.ndindex(size, size), values_by_offset):
                as_windows(dx)[:, :, i, :, j] = routed_grad = dy * (
                    values == max_values
                )
                dy = dy - routed_grad
            return dx

        self._note(grad_fn)
        return max_values.copy()

    def image_conv(self, x: np.ndarray, layer: str, pad: int, pool: int) -> np.ndarray:
        """Apply a 3x3 convolution, max pooling and ReLU. The bias is added after pooling, where it is cheaper."""
        x = (
            self._gray_conv(x, layer, pad)
            if x.shape[-1] == 1
            else self._tiled_conv(x, layer, pad)
        )
        return self._add_bias(
            self._max_pool(x, pool) if pool > 1 else x, layer, relu=True
        )

    def channel_means(self, x: np.ndarray) -> np.ndarray:
        self._note(lambda dy: dy[:, None, None] / (x.shape[1] * x.shape[2]))
        return x.mean(axis=(1, 2), dtype=np.float64).astype(self.dtype)

    def flatten(self, x: np.ndarray) -> np.ndarray:
        """Flatten each image to a vector in (channel, row, column) order."""
        channels_first = np.moveaxis(x, -1, 1)
        self._note(lambda dy: np.moveaxis(dy.reshape(channels_first.shape), 1, -1))
        return channels_first.reshape(len(x), -1)

    def repeat(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        self._note(lambda dy: np.add.reduceat(dy, counts.cumsum() - counts))
        return x.repeat(counts, axis=0)

    def scale(self, x: np.ndarray, factors: np.ndarray) -> np.ndarray:
        factors = factors.astype(self.dtype)
        self._note(lambda dy: dy * factors)
        return x * factors

    def sequence_sums(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum each of the sequences packed in ``x``."""
        self._note(lambda dy: dy.repeat(lengths, axis=0))
        return np.stack(
            [sequence.sum(axis=0) for sequence in np.split(x, lengths.cumsum()[:-1])]
        )

    def time_conv(self, x: np.ndarray, lengths: np.ndarray, layer: str) -> np.ndarray:
        """Apply a width-3 temporal convolution and ReLU to each sequence, with zero padding at both ends."""
        ends = lengths.cumsum()

        def mask_boundaries(taps: np.ndarray) -> np.ndarray:
            taps[ends - lengths, 0] = taps[ends - 1, 2] = 0
            return taps

        def grad_fn(dy: np.ndarray) -> np.ndarray:
            dy = mask_boundaries(dy.reshape(len(x), 3, -1))
            dx = dy[:, 1].copy()
            dx[:-1] += dy[1:, 0]
            dx[1:] += dy[:-1, 2]
            return dx

        self._note(grad_fn)
        windows = mask_boundaries(
            x.take(np.arange(len(x))[:, None] + (-1, 0, 1), axis=0, mode="wrap")
        )
        return self.linear(windows.reshape(len(x), -1), layer, relu=True)

    def lstm(
        self, x: np.ndarray, lengths: np.ndarray, state: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the final LSTM state ``[h, c]`` of each sequence, starting from ``state`` or zeros.

        The backward pass takes the gradient with respect to ``h`` only.
        """
        input_proj = self._add_bias(self.linear(x, "lstm.input"), "lstm.hidden")
        w_hidden = self._values["lstm.hidden.w"]
        # BLAS repacks a large matrix on every matmul, even for few rows. Per-gate matrices are small enough to avoid it.
        gate_weights = np.stack(np.split(w_hidden, 4, axis=1))
        state = (
            np.zeros((2, len(lengths), len(w_hidden)), self.dtype)
            if state is None
            else state.copy()
        )
        (h, c), starts, step_cache = state, lengths.cumsum() - lengths, []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            indices, h_prev, c_prev = starts[active] + step, h[active], c[active]
            i, f, g, o = (
                input_proj[indices].reshape(len(active), 4, -1).swapaxes(0, 1)
                + h_prev @ gate_weights
            )
            i, f, g, o = _sigmoid(i), _sigmoid(f), np.tanh(g), _sigmoid(o)
            c[active] = f * c_prev + i * g
            tanh_c = np.tanh(c[active])
            h[active] = o * tanh_c
            if self.learning:
                step_cache.append((active, indices, h_prev, c_prev, i, f, g, o, tanh_c))

        def grad_fn(dh: np.ndarray) -> np.ndarray:
            dc = np.zeros_like(dh)
            d_gates = np.empty_like(input_proj)
            all_h_prev = np.empty((len(x), len(w_hidden)), self.dtype)
            for active, indices, h_prev, c_prev, i, f, g, o, tanh_c in reversed(
                step_cache
            ):
                d_tanh_c = dh[active] * o
                d_cell = dc[active] + d_tanh_c * (1 - tanh_c**2)
                dg, dc_prev = d_cell * i, d_cell * f
                d_gates[indices] = np.hstack(
                    [
                        dg * g * (1 - i),
                        dc_prev * c_prev * (1 - f),
                        dg * (1 - g**2),
                        d_tanh_c * tanh_c * (1 - o),
                    ]
                )
                dh[active], dc[active], all_h_prev[indices] = (
                    (w_hidden @ d_gates[indices].T).T,
                    dc_prev,
                    h_prev,
                )
            self._sums["lstm.hidden.w"] += all_h_prev.T @ d_gates
            return d_gates

        self._note(grad_fn)
        return state


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-example cross-entropy loss and its gradient with respect to the logits."""
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    log_probabilities = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    one_hot = np.arange(logits.shape[1]) == labels[:, None]
    return -log_probabilities[one_hot], np.exp(log_probabilities) - one_hot
