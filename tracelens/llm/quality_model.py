"""A small convolutional network over bytes, in numpy.

Every byte value has a learned vector. A text is cut into chunks that overlap by the width of a filter, so every stretch of that
width lies whole in some chunk. Learned filters slide over each chunk; the strongest response
of each filter in a chunk is kept, and the average over all chunks of the text gives one
probability. Work and memory grow with the length of the text and no part of it is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, STEP, CHUNK = 16, 4, 64
OVERLAP = WIDTH - STEP
DEPTH = 10  # numbers in a byte's vector
BLOCK = 4096  # chunks handled at once


def _first_vectors(rng: np.random.Generator) -> np.ndarray:
    """Vectors to start from: bytes of one kind (letters, digits, ...) lie close together."""
    kind = np.full(256, 6)  # other symbols
    for k, chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'"]):
        kind[list(chars)] = k
    kind[0x80:0xA0], kind[0xA0:0xC0], kind[0xC0:] = 7, 8, 9
    vectors = np.eye(DEPTH)[kind] + rng.normal(0, 0.1, (256, DEPTH))
    vectors[0] = 0  # padding
    return vectors.astype(np.float32)


def chunks(text: bytes) -> np.ndarray:
    """All chunks of a text as rows of bytes, the last one padded; an empty text has one of padding."""
    n = max(1, -(-(len(text) - OVERLAP) // CHUNK))
    padded = np.zeros(n * CHUNK + OVERLAP, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + OVERLAP)[::CHUNK]


@dataclass
class ByteNetwork:
    """Vectors of all bytes, filters (width x depth, filter), their offsets, and the weights that combine them."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk and filter, the window with the strongest response, and that response."""
        seen = self.vectors[rows].reshape(len(rows), -1)
        wide = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, :: STEP * DEPTH]
        response = np.ascontiguousarray(wide) @ self.filters
        best = response.argmax(axis=1)
        return best, np.take_along_axis(response, best[:, None, :], 1)[:, 0] + self.offsets

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk, or 0 if it is negative."""
        return np.maximum(self.strongest(rows)[1], 0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for every text."""
        logits = np.empty(len(texts))
        parts, owners, waiting = [], [], 0
        sums, counts = np.zeros((len(texts), len(self.weights))), np.zeros(len(texts))

        def flush() -> None:
            rows, who = np.concatenate(parts), np.concatenate(owners)
            for i in range(0, len(rows), BLOCK):
                np.add.at(sums, who[i : i + BLOCK], self.pooled(rows[i : i + BLOCK]))

        for i, text in enumerate(texts):
            rows = chunks(text)
            counts[i] = len(rows)
            parts.append(rows)
            owners.append(np.full(len(rows), i))
            waiting += len(rows)
            if waiting >= BLOCK:
                flush()
                parts, owners, waiting = [], [], 0
        if parts:
            flush()
        logits = (sums / np.maximum(counts, 1)[:, None]) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _byte_places(rows: np.ndarray, best: np.ndarray, back: np.ndarray) -> np.ndarray:
    """For one filter, how much each byte at each place of the strongest windows adds to the error."""
    places = np.arange(WIDTH)
    found = rows[np.arange(len(rows))[:, None], best[:, None] * STEP + places].astype(np.int64)
    return np.bincount((found * WIDTH + places).ravel(), np.repeat(back, WIDTH), 256 * WIDTH).reshape(256, WIDTH)


def train(texts: list[bytes], labels: np.ndarray, filters: int = 16, epochs: int = 10, seed: int = 7) -> ByteNetwork:
    """Fits a network by stochastic gradient descent (Adam) on whole labelled texts.

    Both labels weigh the same in the fit; the bias is then moved so that scores are
    probabilities at the observed share of good texts.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        _first_vectors(rng),
        rng.normal(0, 0.15, (WIDTH * DEPTH, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        rng.normal(0, 0.3, filters),
        0.0,
    )
    labels = np.asarray(labels, float)
    good = labels.mean() if len(labels) else 0.5
    if len(labels) == 0 or good in (0.0, 1.0):
        net.weights[:] = 0
        net.bias = 6.0 * (2 * good - 1)
        return net
    balance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    rows_of = [chunks(t) for t in texts]
    moments = [[0.0, 0.0] for _ in range(5)]
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
            step += 1
            sizes = np.array([len(rows_of[i]) for i in batch])
            rows, who = np.concatenate([rows_of[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            parts = [net.strongest(rows[i : i + BLOCK]) for i in range(0, len(rows), BLOCK)]
            best, top = (np.concatenate(c) for c in zip(*parts))
            mean = np.zeros((len(batch), filters))
            np.add.at(mean, who, np.maximum(top, 0))
            mean /= sizes[:, None]
            p = 1 / (1 + np.exp(-(mean @ net.weights + net.bias)))
            error = (p - labels[batch]) * balance[batch] / len(batch)
            back = (error / sizes)[who][:, None] * net.weights * (top > 0)
            shares = [_byte_places(rows, best[:, f], back[:, f]) for f in range(filters)]
            by_place = net.filters.reshape(WIDTH, DEPTH, filters)
            grad_vectors = sum(share @ by_place[:, :, f] for f, share in enumerate(shares))
            grad_vectors[0] = 0
            grads = [
                grad_vectors,
                np.stack([(share.T @ net.vectors).ravel() for share in shares], 1),
                back.sum(0),
                mean.T @ error + 1e-4 * net.weights,
                error.sum(),
            ]
            values = [net.vectors, net.filters, net.offsets, net.weights, net.bias]
            for k, (value, grad) in enumerate(zip(values, grads)):
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * grad, 0.99 * m[1] + 0.01 * grad**2
                values[k] = value - rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
            net = ByteNetwork(*(v.astype(np.float32) for v in values[:3]), values[3], float(values[4]))
    net.bias += float(np.log(good / (1 - good)))
    return net
