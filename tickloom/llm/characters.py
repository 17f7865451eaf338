"""Represent texts as code point arrays for vectorized word splitting and hashing."""

import unicodedata

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import SpanHasher, lengths_to_offsets

BLANK, LETTER, DIGIT, SYMBOL = range(4)

# Keyed by major Unicode category. Combining marks count as part of the letter they modify.
_KIND_BY_UNICODE_CATEGORY = {
    "L": LETTER,
    "M": LETTER,
    "N": DIGIT,
    "P": SYMBOL,
    "S": SYMBOL,
}


class Characters:
    """The concatenated code points of non-null ``texts``, with a newline before and after each.

    Attributes:
        offsets: The start offset of each text, followed by the total length.
        kinds: The class of each character: blank, letter, digit or symbol.
        hash: A case-insensitive span hasher.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        joined = "\n".join(["", *strings, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(joined, "<u4").astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        self.offsets = 1 + lengths_to_offsets(
            np.array([len(string) + 1 for string in strings])
        )
        self.kinds = self.map(
            lambda char: _KIND_BY_UNICODE_CATEGORY.get(
                unicodedata.category(char)[0], BLANK
            )
        )
        self.hash = SpanHasher(self.map(lambda char: ord(char.lower()[0]), np.uint32))

    def map(
        self, func, dtype: type = np.uint8, positions: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply ``func`` to every character, or only to those at ``positions``.

        ``func`` is called once per distinct character.
        """
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self._codes if positions is None else self._codes[positions])

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``positions`` fall within each text."""
        return np.diff(np.searchsorted(positions, self.offsets))
