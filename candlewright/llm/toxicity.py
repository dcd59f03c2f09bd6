"""Toxic text by subword-bag embeddings under a linear softmax.

A window of text is the average of the embeddings of its character n-grams, hashed into a fixed
table. Embeddings and the softmax over them are trained together, so a misspelt word shares most
of its n-grams' vectors with the word it is made from. Windows overlap and cover the whole text;
a text is as toxic as its worst window, so a single insult counts alike in short and long texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from candlewright.llm.words import IS_SPACE, LOWER, byte_buffer, row_blocks

SIZES = (3, 4, 5)
TABLE = 1 << 18
WINDOW, STRIDE = 48, 16
_BLOCK_BYTES = 1 << 20


class SubwordSoftmax:
    """Two-class model over windows of ``WINDOW`` bytes."""

    def __init__(self, width: int = 8, seed: int = 3):
        random = np.random.default_rng(seed)
        self.vectors = (random.normal(0, 0.01, (TABLE, width))).astype(np.float32)
        self.weights = random.normal(0, 0.5, (width, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    @staticmethod
    def grams(data: np.ndarray) -> list[np.ndarray]:
        """Table entry of the n-gram that begins at each byte, for each size."""
        letters = np.where(IS_SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
        padded = np.append(letters, np.full(max(SIZES), 32, np.uint32))
        value, out = np.zeros(len(data), np.uint32), []
        for k in range(max(SIZES)):
            value = value * np.uint32(0x01000193) + padded[k:k + len(data)] + np.uint32(1)
            if k + 1 in SIZES:
                out.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int32))
        return out

    @staticmethod
    def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of the windows of every row; an empty row has none."""
        sizes = np.diff(bounds)
        each = np.where(sizes > 0, 1 + -(-np.maximum(sizes - WINDOW, 0) // STRIDE), 0)
        owner = np.repeat(np.arange(len(sizes)), each)
        start = bounds[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
        return start, np.minimum(start + WINDOW, bounds[1:][owner]), owner

    def margins(self, gram_values: np.ndarray, grams: list[np.ndarray], start, end) -> np.ndarray:
        """Toxic minus clean logit of each window: the softmax is linear in the average vector."""
        total = sum(gram_values[g] for g in grams)
        running = np.append(0, np.cumsum(total, dtype=np.float64))
        return (running[end] - running[start]) / (len(SIZES) * np.maximum(end - start, 1)) + self.offset

    @property
    def offset(self) -> float:
        return float(self.bias[1] - self.bias[0])

    def fit(self, column: pa.Array, labels: np.ndarray, epochs: int = 30, batch: int = 16, rate: float = 2.0,
            seed: int = 5) -> "SubwordSoftmax":
        """Gradient descent on one window of each text.

        For a clean text that is its worst window; for a toxic one any window already taken for
        toxic, so that all insults in a text are learned, not the plainest alone.
        """
        data, bounds = byte_buffer(column)
        grams, random = self.grams(data), np.random.default_rng(seed)
        rows = np.flatnonzero(np.diff(bounds))
        spans = [self.windows(bounds[r:r + 2])[:2] for r in range(len(bounds) - 1)]
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            random.shuffle(rows)
            for first in range(0, len(rows), batch):
                direction = self.weights[:, 1] - self.weights[:, 0]
                values = self.vectors @ direction
                up = np.zeros(2, np.float32)
                turn = np.zeros_like(self.weights)
                for row in rows[first:first + batch]:
                    low, high = bounds[row], bounds[row + 1]
                    start, end = spans[row]
                    margin = self.margins(values, [g[low:high] for g in grams], start - low, end - low)
                    found = np.flatnonzero(margin > 0) if labels[row] else ()
                    worst = random.choice(found) if len(found) else int(margin.argmax())
                    entries = np.concatenate([g[start[worst]:end[worst]] for g in grams])
                    miss = np.float32(1 / (1 + np.exp(-np.clip(margin[worst], -30, 30))) - labels[row])
                    mean = self.vectors[entries].mean(0)
                    turn += np.outer(mean, [-miss, miss])
                    up += [-miss, miss]
                    np.subtract.at(self.vectors, entries, step * miss * direction / len(entries) * 4)
                self.weights -= step * turn / batch
                self.bias -= 0.2 * step * up / batch
        self.table = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        return self

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxic text for every row; an empty text has that of an empty window."""
        data, bounds = byte_buffer(column)
        out = np.full(len(column), self.offset)
        for first, last in row_blocks(bounds, _BLOCK_BYTES):
            block, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            start, end, owner = self.windows(edges)
            if len(owner):
                margin = self.margins(self.table, self.grams(block), start, end)
                rows, begin = np.unique(owner, return_index=True)
                out[first + rows] = np.maximum.reduceat(margin, begin)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fitted(sample, epochs: int = 12) -> SubwordSoftmax:
    """Model fitted on a frame with the columns text and label; without rows it stays untrained."""
    return SubwordSoftmax().fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(), epochs=epochs)
