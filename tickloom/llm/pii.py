"""PII detection and redaction using only built-in Spark expressions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
raise or lower the confidence score. Detection is row-local, so there is no shuffle, duplicate rows
get identical results, and other columns are ignored. Null text is treated as empty.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tickloom.llm.corpus import text_or_empty
from tickloom.llm.expressions import let, prefix_scan, splice

MIN_SCORE = 0.5

# Context size in characters before and after a span, and the score adjustments for keywords in it.
_BEFORE, _AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.25

_SPAN_ARRAY_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double,bytes:array<int>>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def passes_luhn(match: Column) -> Column:
    """Check that a payment card number has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(match), is_valid)


def passes_mod_97(match: Column) -> Column:
    """Check that an IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10)
        return concat(acc.cast("string"), value).cast("int") % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
        remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
        return F.length(iban).between(15, 34) & (remainder == 1)

    return let(replace(match, lit(" ")), is_valid)


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: PII type name used in spans and placeholders.
        pattern: Regex for leftmost, non-overlapping candidates. Must not match the empty string.
        score: Base confidence score of a validated span with no context keywords.
        confirm: Validator for a candidate. A failing span is dropped and no part of it is retried.
        support: Regex of context keywords that raise the score.
        doubt: Regex of context keywords that lower the score.
        cue: Cheap prefilter regex found in every span; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    support: str = ""
    doubt: str = ""
    cue: str = "[0-9]"


# Quantifiers are possessive and anchored to the start of a run. This finds the same spans as the
# plain patterns, but in linear time and without a stack frame per repetition. The first five types
# score above MIN_SCORE in any context; the others reach it only with a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        support="e-?mail|contact|write to",
        doubt="no-?reply|git clone",
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        _is_ipv4_address,
        support="ip|address|host|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        passes_luhn,
        support="card|credit|debit|visa|mastercard|amex|cvv|expires",
        doubt="order|invoice|tracking|serial|isbn",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _is_phone_number,
        support="phone|tel|telephone|mobile|call|fax",
        doubt="total|sum|offset",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.9,
        passes_mod_97,
        support="iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        _is_valid_ssn,
        support="ssn|social security",
        doubt="order|part|serial",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        0.3,
        _is_phone_number,
        support="phone|tel|telephone|mobile|call|fax",
        doubt="order|part|serial",
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[0-3]?\d[./][0-3]?\d[./](?:19|20)\d\d|(?:19|20)\d\d-[01]\d-[0-3]\d)\b",
        0.2,
        support="born|birth|birthday|dob",
    ),
)


def _confidence_score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for keywords, delta in (
        (recognizer.support, _SUPPORT),
        (recognizer.doubt, -_DOUBT),
    ):
        if keywords:
            score += when(context.rlike(rf"(?i)\b(?:{keywords})\b"), delta).otherwise(
                0.0
            )
    return F.round(least(score, lit(1.0)), 2)


def _find_candidate_spans(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Return one recognizer's candidate spans, with a null score for those that fail validation.

    Spark returns regex matches without offsets, so these are derived from the cumulative lengths
    of the matches and the gaps between them. The gaps also provide the context.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return prefix_scan(lengths, lambda acc, length: acc + length)

        def build_span(
            match: Column, i: Column, end: Column, byte_end: Column
        ) -> Column:
            before = right(concat_ws(" ", get(gaps, i - 1), gaps[i]), lit(_BEFORE))
            context = concat_ws(" ", before, left(gaps[i + 1], lit(_AFTER)))
            is_valid = recognizer.confirm(match) if recognizer.confirm else lit(True)
            score = when(
                is_valid, let(context, lambda ctx: _confidence_score(recognizer, ctx))
            )
            return struct(
                (end - F.length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                score.alias("score"),
                array(byte_end - octet_length(match), byte_end).alias("bytes"),
            )

        return let(
            array(compute_end_offsets(F.length), compute_end_offsets(octet_length)),
            lambda ends: transform(
                matches, lambda m, i: build_span(m, i, ends[0][i], ends[1][i])
            ),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    parts = struct(
        matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
    )
    return when(text.rlike(recognizer.pattern), let(parts, build_spans))


def _concat_spans(span_lists: Sequence[Column]) -> Column:
    return concat(
        *(coalesce(spans, array().cast(_SPAN_ARRAY_TYPE)) for spans in span_lists)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_cue: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_cue.setdefault(recognizer.cue, []).append(
            _find_candidate_spans(text, rank, recognizer)
        )
    candidates = _concat_spans(
        [
            when(text.rlike(cue), _concat_spans(spans))
            for cue, spans in spans_by_cue.items()
        ]
    )
    return sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans in a text as an array of ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code point positions with an exclusive end. Spans of different types may
    overlap. They are sorted by start offset, then by the order of ``recognizers``.
    """
    valid_text = make_valid_utf8(text_or_empty(text))
    spans = let(
        valid_text, lambda bound_text: _detect_spans(bound_text, recognizers, min_score)
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def redact(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span found by :func:`pii_spans` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text stays null.
    """

    def build_edits(spans: Column) -> Column:
        def to_edit(span: Column, previous_end: Column, end: Column) -> Column:
            start = span["bytes"][0]
            placeholder = format_string("[%s]", upper(span["kind"]))
            return struct(
                greatest(start, previous_end).alias("start"),
                end.alias("end"),
                when(start < previous_end, "").otherwise(placeholder).alias("insert"),
            )

        return let(
            prefix_scan(transform(spans, lambda span: span["bytes"][1]), greatest),
            lambda ends: transform(
                spans, lambda s, i: to_edit(s, get(ends, i - 1), ends[i])
            ),
        )

    def apply_redactions(bound_text: Column) -> Column:
        return splice(
            bound_text,
            let(_detect_spans(bound_text, recognizers, min_score), build_edits),
        )

    return let(make_valid_utf8(text), apply_redactions).cast("string")
