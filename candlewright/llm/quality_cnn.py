"""Text quality by a small convolutional network over raw bytes.

Learned filters look at overlapping chunks of bytes over the whole text. Beside them, echo
filters respond where a stretch of text equals the text a fixed number of bytes before it, as in
words repeated over and over. Every filter's strongest response and its mean response over the
text feed one logistic unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from candlewright.llm.words import byte_buffer, row_blocks

CHUNK, STRIDE = 6, 3
LAGS = range(2, 34)
ECHO_SPAN = 48
_BLOCK_BYTES = 1 << 20


class ByteCnn:
    """Probability that a text is good, from max-pooled byte filters."""

    def __init__(self, filters: int = 12, seed: int = 11):
        random = np.random.default_rng(seed)
        #: Weight of each byte value at each place of a chunk, for each filter.
        self.filters = random.normal(0, 0.1, (CHUNK, 256, filters)).astype(np.float32)
        self.weights = random.normal(0, 0.3, filters + 1).astype(np.float32)
        self.bias = np.float32(0)

    @staticmethod
    def echoes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Strongest echo of each row: 1 if a whole stretch repeats what stands before it."""
        spans = np.arange(0, max(len(data), 1), ECHO_SPAN)
        best = np.zeros(len(spans), np.float32)
        for lag in LAGS:
            same = np.zeros(len(data), np.uint8)
            same[lag:] = data[lag:] == data[:-lag]
            if len(data):
                np.maximum(best, np.add.reduceat(same, spans, dtype=np.float32), out=best)
        # Only stretches that lie in one row count, with the lag before them.
        row = np.searchsorted(bounds, spans, side="right") - 1
        inside = (spans - max(LAGS) >= bounds[row]) & (spans + ECHO_SPAN <= bounds[np.minimum(row + 1, len(bounds) - 1)])
        out = np.zeros(len(bounds) - 1, np.float32)
        np.maximum.at(out, row[inside], best[inside] / ECHO_SPAN)
        return out

    @staticmethod
    def chunks(size: int) -> int:
        return 1 + max(0, -(-(size - CHUNK) // STRIDE)) if size else 0

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Every filter's response to every chunk of one block; chunks begin ``STRIDE`` bytes apart."""
        count = -(-len(data) // STRIDE)
        padded = np.append(data, np.zeros(CHUNK + STRIDE, np.uint8))
        total = self.filters[0][padded[:count * STRIDE:STRIDE]]
        for k in range(1, CHUNK):
            total += self.filters[k][padded[k:k + count * STRIDE:STRIDE]]
        return total

    def fit(self, column: pa.Array, labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.5,
            seed: int = 13) -> "ByteCnn":
        """Gradient descent; each filter learns from the chunk that it responded to most."""
        data, bounds = byte_buffer(column)
        random = np.random.default_rng(seed)
        texts = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        echo = self.echoes(data, bounds)
        rows = np.flatnonzero(np.diff(bounds))
        every = np.arange(self.filters.shape[2])
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            random.shuffle(rows)
            for first in range(0, len(rows), batch):
                turn, up = np.zeros_like(self.weights), np.float32(0)
                moves = []
                for row in rows[first:first + batch]:
                    response = self.responses(texts[row])
                    at = response.argmax(0)
                    pooled = np.append(np.tanh(response[at, every]), echo[row])
                    miss = np.float32(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))
                                      - labels[row])
                    turn += miss * pooled
                    up += miss
                    moves.append((row, at, miss * self.weights[:-1] * (1 - pooled[:-1] ** 2)))
                for row, at, move in moves:
                    text = np.append(texts[row], np.zeros(CHUNK + STRIDE, np.uint8))
                    for k in range(CHUNK):
                        self.filters[k, text[at * STRIDE + k], every] -= step * move
                self.weights -= step * turn / batch * 4
                self.bias -= step * up / batch * 4
        return self

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of good text for every row; an empty text has no response to any filter."""
        data, bounds = byte_buffer(column)
        out = np.full(len(column), self.bias, np.float64)
        for first, last in row_blocks(bounds, _BLOCK_BYTES):
            block, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            echo = self.echoes(block, edges)
            for row in np.flatnonzero(np.diff(edges)):
                pooled = np.tanh(self.responses(block[edges[row]:edges[row + 1]]).max(0))
                out[first + row] += pooled @ self.weights[:-1] + echo[row] * self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fitted(sample, epochs: int = 8) -> ByteCnn:
    """Network fitted on a frame with the columns text and label; without rows it stays untrained."""
    return ByteCnn().fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(), epochs=epochs)
