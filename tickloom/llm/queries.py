"""Queries that take ``(spark, folder)`` and run each corpus operator with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tickloom.llm.corpus import assign_fold, read_corpus_table
from tickloom.llm.decontamination import summarize_contamination
from tickloom.llm.html_text import main_text
from tickloom.llm.language import fit_language_tagger, identify_language
from tickloom.llm.language_model import score_documents
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import pii_spans
from tickloom.llm.repeats import remove_repeated_substrings
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.toxicity import (
    THRESHOLD,
    ClassifierChain,
    category_probabilities,
    fit_classifier_chain,
)

# PII types that are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fit_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels: first ``low_quality``, then ``toxic``."""
    labels = read_corpus_table(spark, folder, "labels")
    labels = labels.selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    documents = read_corpus_table(spark, folder, "documents")
    return fit_classifier_chain(documents, labels, ["low_quality", "toxic"])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the base types, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    documents = read_corpus_table(spark, folder, "documents")
    return documents.select("doc_id", pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("found").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    prediction = identify_language(
        "text", fit_language_tagger(documents.filter(~held_out))
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "bigint(size(found.segments)) AS n_segments",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, holding out a tenth of the corpus from training."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), assign_fold("doc_id", 10) == 0
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, folder, "documents"), default_tokenizer_path()
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add the CRC-32 of the token ids to each of the packed ``chunks``."""
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ("doc_tokens", "sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, *position_columns, "ids"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and classifier chain probabilities."""
    probabilities = category_probabilities("text", fit_toxicity_chain(spark, folder))
    scored = read_corpus_table(spark, folder, "documents").select(
        "doc_id", probabilities.alias("found")
    )
    return scored.select(
        "doc_id",
        (col("found.toxic") >= THRESHOLD).alias("toxic"),
        col("found.toxic").alias("score"),
        col("found.low_quality").alias("low_quality_score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing repeated substrings of at least 400 bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    documents = read_corpus_table(spark, folder, "documents")
    return summarize_contamination(
        documents, read_corpus_table(spark, folder, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each id divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)
