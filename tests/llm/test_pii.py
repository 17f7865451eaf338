"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit, regexp_count, size

from tests.llm.support import collect_by_id, make_documents_df, read_rows
from tickloom.llm.pii import pii_spans, redact
from tickloom.llm.queries import BASE_KINDS, personal_data


def _passes_luhn_check(digits: str) -> bool:
    terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: _passes_luhn_check(re.sub("[ -]", "", value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def apply(spark, column_fn, texts):
    rows_by_id = collect_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", column_fn("text").alias("result")
        )
    )
    return [rows_by_id[doc_id].result for doc_id in range(len(texts))]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        "a@b.cd",
        "@",
        ".",
        "-",
        "_",
        " ",
        "é",
        "😀",
        "\n",
        "x",
        "+1 (555) 010-9999",
        "+",
        "0",
    ]
    parts += [
        "10.0.0.1",
        "256",
        "0000001",
        "4111111111111111",
        "4111-1111 1111-1111",
        "12",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    for text, spans in zip(texts, apply(spark, pii_spans, texts)):
        assert [
            span[:3] for span in spans if span.kind in BASE_KINDS
        ] == find_reference_spans(text), text


def test_query_span_hashes_and_counts_match_reference(spark, sample_corpus):
    results_by_id = collect_by_id(personal_data(spark, sample_corpus))
    for row in read_rows(sample_corpus, "documents"):
        spans, result = find_reference_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            result.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert set(serialized_spans.split(",")) <= {"", *result.spans.split(",")}


def test_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.9)],
        "pay to GB82 WEST 1234 5698 7654 33 today": [],
        "4111 1111 1111 1112": [],
        "visa 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.55)],
        "since version 1.2.3.4": [("ip", 0.55)],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "123-45-6789 is my social security number": [("ssn", 0.65)],
        "SSN: 000-45-6789": [],
        "123-45-6789": [],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "call (555) 010-9999": [("local_phone", 0.65)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "born on 1990-04-01": [("birth_date", 0.55)],
        "built on 1990-04-01": [],
    }
    actual = apply(spark, pii_spans, list(cases))
    assert (
        dict(zip(cases, ([(s.kind, s.score) for s in spans] for spans in actual)))
        == cases
    )


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        None: None,
        "": "",
        "nothing 12 here": "nothing 12 here",
        "é😀 a@b.cd, 10.0.0.1 ü": "é😀 [EMAIL], [IP] ü",
        "me@10.0.0.1.example.org!": "[EMAIL]!",
        "+411111111117 x": "[PHONE] x",
    }
    assert apply(spark, redact, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    ("unit", "spans"),
    [("1", 0), ("1 ", 0), ("a", 0), (".a", 1), ("é a@b.cd ", 100_000)],
)
def test_long_texts_do_not_cause_stack_overflow(spark, unit, spans):
    docs_df = make_documents_df(spark, ["x@y" + unit * 100_000 + " @"])
    assert docs_df.select(size(pii_spans("text"))).first()[0] == spans
    assert (
        docs_df.select(regexp_count(redact("text"), lit("EMAIL"))).first()[0] == spans
    )


def test_query_plan_has_no_python_udfs_or_shuffles(spark, sample_corpus, capsys):
    personal_data(spark, sample_corpus).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
