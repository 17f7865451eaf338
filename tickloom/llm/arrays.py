"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Callable

import numpy as np

# 2**64 divided by the golden ratio. It is odd, so invertible modulo 2**64, and mixes bits well.
_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of equal, nonzero labels."""
    padded = np.pad(labels, 1)
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, by window doubling.

    ``combine`` must tolerate operands that cover overlapping ranges.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(_MULTIPLIER)
    values ^= values >> np.uint64(29)
    values *= np.uint64(_MULTIPLIER)
    return values


class SpanHasher:
    """Constant-time polynomial hash of any span of ``symbols``, consistent across tasks."""

    def __init__(self, symbols: np.ndarray):
        self._sums = self._powers(_MULTIPLIER, len(symbols) + 1)
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._shifts = self._powers(pow(_MULTIPLIER, -1, 2**64), len(symbols) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def __call__(
        self, starts: np.ndarray, stops: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        """Return the 64-bit hash of each span. A different ``salt`` gives unrelated hashes."""
        unsalted = (self._sums[stops] - self._sums[starts]) * self._shifts[starts]
        return mix64(unsalted ^ np.uint64(salt))
