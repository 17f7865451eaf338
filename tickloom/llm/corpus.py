"""Corpus table schemas, and helpers for reading, deduplicating, filtering and sampling rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickloom.operators.joins import join_summary
from tickloom.sources.capture import table_path
from tickloom.storage.scratch import materialize

# Column types per table. Embeddings are not cast, so they keep their stored precision.
COLUMNS = {
    "documents": dict(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
    "pages": dict(page_id="long", url="string", html="string"),
    "labels": dict(doc_id="long", quality="int", toxic="int"),
    "benchmark": dict(item_id="long", text="string"),
    "embeddings": dict(vec_id="long", embedding=None),
}

# Samples use a fixed number of partitions, so their row order is the same on any cluster.
_SAMPLE_TASKS = 12


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from ``folder``, casting declared columns and keeping any extra ones."""
    casts = {
        name: col(name).cast(dtype) for name, dtype in COLUMNS[table].items() if dtype
    }
    return spark.read.parquet(table_path(folder, table)).withColumns(casts)


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast ``text`` to a string, replacing null with an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def assign_fold(key: str, n_folds: int) -> Column:
    """Return each row's fold: the CRC-32 of its ``key`` as a string, modulo ``n_folds``."""
    return crc32(col(key).cast("string")) % n_folds


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping a row with the greatest ``order_col``.

    Rows with a null key are dropped. Only keys are shuffled to find duplicates, and full rows are
    shuffled only for duplicated keys.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col])).alias("row")
    deduped = (
        join_summary(packed, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return (
        join_summary(packed, duplicate_keys, [key], "left_anti")
        .union(deduped)
        .select("row.*")
    )


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the ``documents`` whose ``doc_id`` is in ``excluded``, preserving all columns."""
    packed = documents.select("doc_id", struct("*").alias("row"))
    return join_summary(
        packed, excluded.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")


def select_texts_by_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null text as an empty string."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def sample_lowest_draws(df: DataFrame, draw: Column, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``draw``, which must grow by about one per row.

    The pre-filter keeps the number of rows merged in a single task close to ``limit``, regardless
    of the number of partitions.
    """
    return df.filter(draw < 2 * limit).orderBy(draw, key).limit(limit)


def draw_stratified_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic random sample of ``doc_id, text, label``, balanced across strata.

    ``labels`` has ``doc_id``, ``label`` and ``stratum``. It is sampled first, so unsampled texts
    are never shuffled. The sample has at most ``max_documents`` rows, and all texts but the last
    fit in ``max_bytes``; oversized texts are ordered last so they do not displace the others. Rows
    with a null id, text or stratum are excluded, and the greatest row is kept for a duplicate id.
    """
    labels = labels.dropna(subset=["doc_id", "stratum"])
    stratum_counts = labels.groupBy("stratum").count()
    candidates = join_summary(labels, stratum_counts, ["stratum"], counted_by="count")
    candidates = candidates.withColumn("draw", uniform("doc_id") * col("count"))
    sampled = materialize(
        sample_lowest_draws(candidates, col("draw"), "doc_id", max_documents)
    )

    texts = (
        documents.select("doc_id", "text").dropna().join(broadcast(sampled), "doc_id")
    )
    texts = texts.groupBy("doc_id").agg(
        F.max(struct("text", "label", "draw")).alias("row")
    )
    texts = materialize(
        texts.select("doc_id", "row.*", octet_length("row.text").alias("bytes"))
    )
    window = Window.orderBy(col("bytes") > max_bytes / 32, "draw", "doc_id")
    preceding_bytes = (F.sum("bytes").over(window) - col("bytes")).alias("before")
    within_budget = texts.select("doc_id", preceding_bytes).filter(
        col("before") < max_bytes
    )
    sample = texts.join(broadcast(within_budget), "doc_id").select(
        "doc_id", "text", "label"
    )
    return sample.repartition(_SAMPLE_TASKS, "doc_id").sortWithinPartitions("doc_id")
