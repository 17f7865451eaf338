"""Batch tokenization that encodes each distinct word only once."""

import re
import sys
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tickloom.llm.arrays import SpanHasher, lengths_to_offsets
from tickloom.llm.batches import make_binary_array, get_bytes_and_offsets

# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_MEMO_BYTES, _SLOT_BITS = 2**25, 22
_WORDS_PER_CALL, _PARTS_PER_CALL = 512, 48
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_MASK = np.isin(np.arange(256), [*range(0x21), *range(0x7F, 0xA1), 0xAD])
_ALPHABET = np.where(
    _NON_PRINTABLE_MASK, 255 + np.cumsum(_NON_PRINTABLE_MASK), np.arange(256)
).astype("<u2")
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
# One sample per character class: letter, digit, symbol and whitespace. Class IDs start at 1.
_SPECIMENS, _BLANK = "x0!\t", 4


def load_byte_level_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON file, which must be plain byte-level BPE."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and not tokenizer.normalizer
    )
    if not is_plain or pre_tokenizer.add_prefix_space or not pre_tokenizer.use_regex:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    """Return the smallest unsigned dtype that can hold every token ID."""
    return np.min_scalar_type(tokenizer.get_vocab_size() - 1)


def _uses_only_merges(model: models.Model) -> bool:
    """Return whether ``model`` tokenizes words using BPE merge rules alone."""
    if not isinstance(model, models.BPE):
        return False
    return not (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )


class _BpeWordEncoder:
    """Encodes words directly with the BPE model, bypassing the much slower pre-tokenizer.

    Words are split at character class boundaries by inserting a separator byte that never merges.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._splitter = tokenizer.pre_tokenizer
        self._merges = Tokenizer(tokenizer.model)
        self._barrier = self._merges.token_to_id(chr(_SEPARATOR_BYTE))
        separator_tokens = [
            token for token in self._merges.get_vocab() if chr(_SEPARATOR_BYTE) in token
        ]
        self._usable = separator_tokens == [chr(_SEPARATOR_BYTE)] and _uses_only_merges(
            tokenizer.model
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = "|".join(
            re.escape(text) for text in ["'", *(t.content for t in added_tokens)]
        )
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a mask of supported words. Contractions and added tokens need the full tokenizer."""
        is_special = pc.match_substring_regex(words.cast(pa.string()), self._special)
        return ~is_special.to_numpy(zero_copy_only=False) & self._usable

    def ids(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token IDs of ``words``."""
        data, offsets = get_bytes_and_offsets(words)
        starts = self._part_starts(data, offsets)
        text = (
            _ALPHABET.take(np.insert(data, starts, _SEPARATOR_BYTE))
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_starts = (starts + np.arange(len(starts)))[::_PARTS_PER_CALL]
        ids = array("I")
        for start, stop in pairwise([*chunk_starts.tolist(), len(text)]):
            ids.fromlist(self._merges.encode_batch_fast([text[start:stop]])[0].ids)
        ids = np.asarray(ids)
        return ids[ids != self._barrier]

    def _part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == 0]
        ).tolist():
            self._kinds[code_point] = self._kind(chr(code_point))
        classes = self._kinds.take(code_points)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        is_start = is_start.take(char_offsets)
        # Split off the last whitespace character before other text. A space becomes its prefix.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_start[1:]
        )
        is_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-1] |= is_last_whitespace
        return char_offsets[is_start]

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizer, whose Unicode tables may differ from Python's."""
        part_counts = [
            len(self._splitter.pre_tokenize_str(sample + character))
            for sample in _SPECIMENS
        ]
        return 1 + part_counts.index(1)


class WordwiseEncoder:
    """Produces the same token IDs as running ``tokenizer`` on whole texts, several times faster.

    A byte-level tokenizer always starts a new token at a space followed by non-whitespace, so texts
    are split at those boundaries and the token IDs are cached per word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._dtype = token_id_dtype(tokenizer)
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), int)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._opens_word = np.ones(256, bool)
        self._opens_word[list(_WHITESPACE_LEAD_BYTES)] = False
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._opens_word[added_token.content.encode()[0]] = False
        self._merger = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null ``texts`` and the per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        np.equal(data[:-1], ord(" "), out=is_boundary[:-2])
        spaces = np.flatnonzero(is_boundary)
        is_boundary[spaces[~self._opens_word.take(data[1:].take(spaces))]] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = make_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self._dtype),
            id_offsets[np.searchsorted(word_offsets, offsets)] // self._dtype.itemsize,
        )

    def _forget(self) -> None:
        """Reset the cache so that every hash slot points to the empty word."""
        self._words = self._ids = pa.array([b""])
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes. Words evicted by a hash collision are re-encoded."""
        if not self._merger:
            # Initialize lazily: a pickled encoder would hold a second copy of the BPE merges.
            self._merger = _BpeWordEncoder(self._tokenizer)
            self._forget()
        elif self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        data, offsets = get_bytes_and_offsets(words)
        slots = (
            SpanHasher(data)(offsets[:-1], offsets[1:]) >> (64 - _SLOT_BITS)
        ).astype(int)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        use_fast_path = self._merger.takes(words.take(misses))
        ids = self._merger.ids(words.take(misses[use_fast_path])), self._tokenize(
            words.take(misses[~use_fast_path])
        )
        ids = np.concatenate(ids).astype(self._dtype)
        misses = np.append(misses[use_fast_path], misses[~use_fast_path])
        id_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets(np.diff(offsets)[misses])
        )
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, make_binary_array(ids, id_offsets)])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._slots[slots[misses]] = entries[misses]
        return self._ids.take(entries)

    def _tokenize(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token IDs of ``words``, encoding space-prefixed words in chunks."""
        data, offsets = get_bytes_and_offsets(words)
        padded = np.pad(data, (0, 1))
        starts = offsets[:-1]
        continues_chunk = (padded[starts] == ord(" ")) & self._opens_word[
            padded[starts + 1]
        ]
        continues_chunk &= np.diff(offsets) > 1
        continues_chunk[::_WORDS_PER_CALL] = False
        ids = [np.empty(0, self._dtype)]
        for chunk in np.split(data, starts[~continues_chunk])[1:]:
            text = chunk.tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._dtype))
        return np.concatenate(ids)
