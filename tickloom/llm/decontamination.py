"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Texts are normalized into templates, in which such values are typed slots. Sliding windows over the
templates are hashed and joined. Aligned windows must have consistent slot bindings: the item's
values have to map one-to-one to the document's values. That holds for a re-parameterised question,
but not for a text that merely shares its phrasing.

A fixed-size bitmap filters out nearly all document windows before the join.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from tickloom.llm.batches import broadcast_model, slice_batches
from tickloom.llm.characters import BLANK, DIGIT, LETTER, SYMBOL, Characters
from tickloom.llm.corpus import (
    select_texts_by_id,
    deduplicate_by_key,
    text_or_empty,
    exclude_doc_ids,
)
from tickloom.operators.joins import join_summary
from tickloom.storage.scratch import materialize

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_CONSISTENCY = 0.75
# Items below both thresholds are treated as common phrases and excluded from matching.
MIN_ITEM_TOKENS = 5
MIN_ITEM_CHARACTERS = 20

# Words that are always classified as numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion half dozen"""
# Words classified as units when they follow a number, and symbols that are always units.
UNIT_WORDS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch
    inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound
    pounds lb lbs ton tons ml l liter liters litre litres cup cups gallon gallons second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars
    euro euros percent degree degrees mph kph"""
UNIT_SIGNS = "$€£¥%°"
# Words that are never classified as names, even when capitalized.
COMMON_WORDS = """a after all an and are as at before but by calculate each every find for from he
    her his how if in is it of on or she so that the their then there these they this to we what
    when where which while who why with you"""

# Unicode name prefixes for letters in scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    *("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA"),
    *("THAI", "LAO", "KHMER", "MYANMAR"),
)

_VIEWS = range(3)
_WORD, _NUMBER, _UNIT, _NAME = range(4)
# A window with fewer plain words is too generic to match as a template. It must match literally,
# unless it extends the alignment of an *anchor* (a window with enough plain words).
_MIN_PLAIN_WORDS = 3
_ANCHOR, _LITERAL, _EXTENSION = range(3)
_BITMAP_BITS = 26
_WINDOW_SCHEMA = "id long, view int, tokens int, position int, template long, slots array<long>, role int"


@dataclass(frozen=True)
class _Template:
    """Flattened token types and hashes for a batch of texts, with the token count of each text.

    ``sought`` flags the texts that are eligible for matching as benchmark items in this view.
    """

    types: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sought: np.ndarray

    def windows(self, width: int, bitmap: np.ndarray | None) -> Iterator[tuple]:
        """Yield ``(role, starts, hashes)`` for the batch's windows that pass the ``bitmap`` filter."""

        def hash_windows(values: np.ndarray) -> np.ndarray:
            return (
                sliding_reduce(
                    values, width, lambda left, right: mix64(mix64(left) + right)
                )
                ^ width
            )

        def probe_bitmap(hashes: np.ndarray) -> np.ndarray:
            if bitmap is None:
                return np.arange(len(hashes))
            bit = (hashes >> (64 - _BITMAP_BITS)).view(np.int64)
            return np.flatnonzero(bitmap.take(bit >> 6) >> (bit & 63) & 1)

        is_word = self.types == _WORD
        hashes, word_cumsum = hash_windows(
            np.where(is_word, self.values, self.types)
        ), lengths_to_offsets(is_word)
        is_generic = word_cumsum[width:] - word_cumsum[:-width] < min(
            _MIN_PLAIN_WORDS, width
        )
        starts = probe_bitmap(hashes)
        anchors = starts[~is_generic[starts]]
        run_ids = starts - np.arange(len(starts))
        yield _ANCHOR, anchors, hashes[anchors]
        extensions = starts[
            is_generic[starts] & np.isin(run_ids, run_ids[~is_generic[starts]])
        ]
        yield _EXTENSION, extensions, hashes[extensions]
        starts = np.flatnonzero(is_generic)
        hashes = hash_windows(self.values[starts + np.arange(width)[:, None]])[0]
        hits = probe_bitmap(hashes)
        yield _LITERAL, starts[hits], hashes[hits]


def _is_unspaced_script(char: str) -> bool:
    return unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)


def _tokenize(characters: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Split into runs of one character kind, or single letters with their marks in unspaced scripts."""
    labels = characters.kinds.copy()
    unspaced = np.flatnonzero(
        characters.map(_is_unspaced_script, bool) & (labels == LETTER)
    )
    labels[unspaced] = (
        SYMBOL + 1 + np.cumsum(characters.map(str.isalpha, bool, unspaced)) % 2
    )
    return find_runs(labels)


class _Canonicalizer:
    """Converts texts into templates."""

    def __init__(self):
        self._numbers, self._units, self._common = map(
            self._hashes, (NUMBER_WORDS, UNIT_WORDS, COMMON_WORDS)
        )

    @staticmethod
    def _hashes(words: str) -> np.ndarray:
        characters = Characters(pa.array([words]))
        return characters.hash(*find_runs(characters.kinds))

    def views(self, texts: pa.Array, min_tokens: int) -> Iterator[_Template]:
        """Yield three templates: a case-insensitive one without name slots, one with name slots, and
        a literal one for items that have fewer than ``min_tokens`` tokens in the first.
        """
        characters = Characters(texts)
        kinds = characters.kinds
        symbol_indices = np.flatnonzero(kinds == SYMBOL)
        in_number = characters.map(lambda char: char in ".,/", bool, symbol_indices)
        in_number &= (kinds[symbol_indices - 1] == DIGIT) & (
            kinds[symbol_indices + 1] == DIGIT
        )
        is_unit = characters.map(lambda char: char in UNIT_SIGNS, bool, symbol_indices)
        kinds[symbol_indices] = np.where(is_unit, SYMBOL, BLANK)
        kinds[symbol_indices[in_number]] = DIGIT
        starts, stops = _tokenize(characters)
        values = characters.hash(starts, stops)
        first_char_kinds = kinds[starts]

        types = np.zeros(len(starts), np.uint8)
        types[(first_char_kinds == DIGIT) | np.isin(values, self._numbers)] = _NUMBER
        unit_candidates = np.flatnonzero(types[:-1] == _NUMBER) + 1
        types[unit_candidates[np.isin(values[unit_candidates], self._units)]] = _UNIT
        types[first_char_kinds == SYMBOL] = _UNIT
        caseless_template = self._join_slots(
            characters, starts, stops, types, values, min_tokens
        )
        yield caseless_template

        name_candidates = np.flatnonzero(
            characters.map(str.isupper, bool, starts) & (types == _WORD)
        )
        name_candidates = name_candidates[
            characters.map(str.islower, bool, starts[name_candidates] + 1)
        ]
        types[name_candidates[~np.isin(values[name_candidates], self._common)]] = _NAME
        yield self._join_slots(characters, starts, stops, types, values, min_tokens)

        lengths = characters.per_text(starts)
        char_counts = np.diff(
            lengths_to_offsets(stops - starts)[lengths_to_offsets(lengths)]
        )
        meets_min_length = (lengths >= min_tokens) | (
            char_counts >= MIN_ITEM_CHARACTERS
        )
        yield _Template(
            np.full_like(types, _WORD),
            values,
            lengths,
            meets_min_length & ~caseless_template.sought,
        )

    @staticmethod
    def _join_slots(
        characters: Characters,
        starts: np.ndarray,
        stops: np.ndarray,
        types: np.ndarray,
        values: np.ndarray,
        min_tokens: int,
    ) -> _Template:
        """Merge adjacent slots of the same type, as in "twenty-five" or "Mary Ann"."""
        continuations = (
            np.flatnonzero((types[1:] != _WORD) & (types[1:] == types[:-1])) + 1
        )
        continuations = continuations[
            starts[continuations] == stops[continuations - 1] + 1
        ]
        is_merged = np.zeros(len(types), bool)
        is_merged[continuations] = characters.map(
            lambda char: char in " -", bool, starts[continuations] - 1
        )
        run_starts, run_stops = find_runs(is_merged)
        values = values.copy()
        values[run_starts - 1] = characters.hash(
            starts[run_starts - 1], stops[run_stops - 1]
        )
        lengths = characters.per_text(starts[~is_merged])
        return _Template(
            types[~is_merged], values[~is_merged], lengths, lengths >= min_tokens
        )


def _generate_windows(
    batches: Iterator[pa.RecordBatch],
    view_widths: Sequence[Sequence[int]],
    min_tokens: int = MIN_ITEM_TOKENS,
    bitmap: Callable[[], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that pass ``bitmap``, or each text's widest windows if no bitmap is given."""
    canonicalizer = _Canonicalizer()
    loaded_bitmap = bitmap and bitmap()
    for batch in slice_batches(batches):
        templates = canonicalizer.views(batch["text"], min_tokens)
        for view, widths, template in zip(_VIEWS, view_widths, templates):
            offsets = lengths_to_offsets(template.lengths)
            window_groups = (
                (width, *group)
                for width in widths
                for group in template.windows(width, loaded_bitmap)
            )
            for width, role, starts, hashes in window_groups:
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                is_valid = starts + width <= offsets[row_indices + 1]
                if not bitmap:
                    is_valid &= (
                        np.minimum(template.lengths[row_indices], max(widths)) == width
                    )
                    is_valid &= template.sought[row_indices]
                starts = starts[is_valid]
                row_indices = row_indices[is_valid]
                token_indices = concat_ranges(starts, np.full(len(starts), width))
                slots = pa.array(
                    template.values[token_indices].view(np.int64),
                    mask=template.types[token_indices] == _WORD,
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "view": np.full(len(starts), view, np.int32),
                        "tokens": template.lengths[row_indices].astype(np.int32),
                        "position": (starts - offsets[row_indices]).astype(np.int32),
                        "template": hashes[is_valid].view(np.int64),
                        "slots": pa.ListArray.from_arrays(
                            width * np.arange(len(starts) + 1), slots
                        ),
                        "role": np.full(len(starts), role, np.int32),
                    }
                )


def _build_windows_df(texts: DataFrame, id_col: str, **options) -> DataFrame:
    texts = texts.select(
        col(id_col).cast("long").alias("id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return materialize(
        texts.mapInArrow(partial(_generate_windows, **options), _WINDOW_SCHEMA)
    )


def _build_hash_bitmap(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap of the item windows' hash prefixes. It takes 8 MiB regardless of item count."""
    prefixes = item_windows.selectExpr(
        f"int(shiftrightunsigned(template, {64 - _BITMAP_BITS})) AS bit"
    )
    bitmap_words = prefixes.groupBy(shiftright("bit", 6)).agg(
        expr("bit_or(shiftleft(1L, bit & 63))")
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(2 ** (_BITMAP_BITS - 6), np.int64)
    bitmap[indices] = values
    return bitmap


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join equal document and item windows. Extensions match only at an anchor match's offset."""
    doc_windows = doc_windows.drop("tokens").toDF(
        "doc_id", "view", "at", "template", "filled", "role"
    )
    item_windows = item_windows.withColumnRenamed("id", "item_id")
    join_keys = ["view", "template", "role"]
    is_extension = col("role") == _EXTENSION
    direct_matches = join_summary(
        doc_windows.filter(~is_extension), item_windows.filter(~is_extension), join_keys
    )
    direct_matches = direct_matches.withColumn("shift", col("at") - col("position"))
    anchor_offsets = direct_matches.filter(col("role") == _ANCHOR).select(
        "doc_id", "item_id", "view", "shift"
    )
    extension_candidates = join_summary(
        anchor_offsets.distinct(),
        item_windows.filter(is_extension),
        ["item_id", "view"],
    )
    extension_candidates = extension_candidates.withColumn(
        "at", col("position") + col("shift")
    )
    return direct_matches.unionByName(
        extension_candidates.join(
            doc_windows.filter(is_extension), ["doc_id", "at", *join_keys]
        )
    )


def _aggregate_alignment(alias: str, condition: str) -> Column:
    """Aggregate coverage and slot bindings over the aligned tokens that satisfy ``condition``."""

    def collect_distinct(expression: str) -> Column:
        return collect_set(when(expr(condition), expr(expression)))

    return struct(
        collect_distinct("position + step").alias("covered"),
        least(
            size(collect_distinct("original")), size(collect_distinct("value"))
        ).alias("variables"),
        size(collect_distinct("nvl2(value, array(original, value), NULL)")).alias(
            "bindings"
        ),
        expr(f"coalesce(bool_or({condition} AND value != original), false) AS changed"),
    ).alias(alias)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_matched_tokens: int = MIN_MATCHED_TOKENS,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Matching ignores case, punctuation and spacing. Windows that match at the same offset form an
    alignment. Its consistency is 1 if slot values map one-to-one, and decreases with one-to-many or
    many-to-one mappings. A document contains an item if alignments with at least ``min_consistency``
    cover ``min_matched_tokens`` of the item's tokens, or all of them. Null and empty texts never
    match, items are deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`, and other
    columns are ignored. If either input is empty, the result is empty.

    A window with fewer than three plain words matches on its literal values. It also matches as a
    template if it extends the alignment of a window with three or more and the alignment stays
    consistent. An item without such an anchor window therefore matches only if its values are
    unchanged.

    A token is a word, a slot, or one letter of a script without spaces. An item with fewer than
    ``MIN_ITEM_TOKENS`` tokens is matched verbatim, with each number as a separate token. It is
    skipped only if it is still below that minimum and its tokens total fewer than
    ``MIN_ITEM_CHARACTERS`` characters.

    Returns:
        ``doc_id``, ``item_id``, the ``coverage`` of the item from 0 to 1, and ``reparameterised``:
        whether any slot value differs from the item's.
    """
    widths = [range(1, window_tokens + 1)] * len(_VIEWS)
    min_tokens = min(MIN_ITEM_TOKENS, window_tokens)
    benchmark = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    item_windows = _build_windows_df(
        benchmark, "item_id", view_widths=widths, min_tokens=min_tokens
    )
    used_widths = item_windows.select("view", size("slots")).distinct().collect()
    widths = [
        [width for item_view, width in used_widths if item_view == view]
        for view in _VIEWS
    ]
    doc_windows = _build_windows_df(
        documents,
        "doc_id",
        view_widths=widths,
        bitmap=broadcast_model(_build_hash_bitmap(item_windows)),
    )

    pair_keys = ("doc_id", "item_id")
    aligned_tokens = (
        _match_windows(doc_windows, item_windows)
        .repartition(*pair_keys)
        .selectExpr("*", "posexplode(slots) AS (step, original)")
        .withColumn("value", col("filled")[col("step")])
    )
    alignments = aligned_tokens.groupBy(*pair_keys, "view", "tokens", "shift").agg(
        _aggregate_alignment("extended", "true"),
        _aggregate_alignment("direct", f"role != {_EXTENSION}"),
    )
    consistent_alignments = [
        when(
            alignment["variables"] >= min_consistency * alignment["bindings"], alignment
        )
        for alignment in map(col, ("extended", "direct"))
    ]
    matches = (
        alignments.withColumn("alignment", coalesce(*consistent_alignments))
        .select(*pair_keys, "view", "tokens", "alignment.*")
        .select(
            *pair_keys, "view", "tokens", "changed", explode("covered").alias("token")
        )
        .groupBy(*pair_keys, "view", "tokens")
        .agg(
            count_distinct("token").alias("matched"),
            bool_or("changed").alias("changed"),
        )
        .filter(col("matched") >= least("tokens", lit(min_matched_tokens)))
    )
    return matches.groupBy(*pair_keys).agg(
        expr("max(matched / tokens) AS coverage"),
        bool_or("changed").alias("reparameterised"),
    )


def summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Aggregate the results of :func:`find_leaks` into one row per document.

    Documents are deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`.

    Returns:
        ``doc_id``, ``contaminated``, the sorted ``item_ids``, their maximum ``coverage`` or 0, and
        whether any is ``reparameterised``.
    """
    texts = select_texts_by_id(documents)
    leaks = find_leaks(texts, benchmark, **thresholds).groupBy("doc_id")
    leaks = leaks.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return join_summary(texts.select("doc_id"), leaks, ["doc_id"], "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`.

    Documents are first deduplicated with :func:`~tickloom.llm.corpus.deduplicate_by_key`.
    """
    documents = deduplicate_by_key(documents)
    contaminated_ids = (
        find_leaks(documents, benchmark, **thresholds).select("doc_id").distinct()
    )
    return exclude_doc_ids(documents, contaminated_ids)
