"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_ID, _TEXT = pa.int64(), pa.string()
_COLUMNS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}

# Column names used by the operators themselves, for testing name collisions.
CLASHING_COLUMNS = (
    """count row score label bytes found held_out fingerprint component_id item_id spans
    length start tokens leaf cell rank batch first last""".split()
)


def prose(seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], tasks: int = 3
) -> DataFrame:
    """Build a DataFrame of ``texts`` with IDs from 0, ``tasks`` partitions and clashing columns."""
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)), _ID), "text": pa.array(texts, _TEXT)}
    )
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(tasks, "doc_id")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    missing_names = [name for name in CLASHING_COLUMNS if name not in df.columns]
    edge_case_columns = {"a.b": lit(1), "_salt": create_map(lit("key"), lit(1))}
    return df.withColumns(
        dict.fromkeys(missing_names, lit("unrelated")) | edge_case_columns
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_rows(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def write_corpus(corpus_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a corpus as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    texts = [None, "", " \t\n", "x", "😀 ́", "1 2 3", prose(0, 150_000), "a" * 200_000]
    texts += [prose(1, 200), prose(1, 200), prose(2, 90)]
    rows = [
        (i, text, ("en", None, "de")[i % 3], None, None) for i, text in enumerate(texts)
    ]
    vectors = [
        [1, 0],
        [1, 0],
        [0, 0],
        None,
        [],
        [None, 1],
        [float("nan"), 1],
        [1, 2, 3],
        [0, 1],
    ]
    return {
        "documents": [
            *rows,
            rows[-1],
            (3, "y", "en", "s", 1),
            (None, prose(3, 20), "en", "s", 9),
        ],
        "pages": [
            (0, None, None),
            (1, "u", ""),
            (1, "u", ""),
            (None, "u", "<p>a"),
            (2, "u", "<"),
        ],
        "labels": [
            (0, 1, 1),
            (1, None, 0),
            (8, 1, 0),
            (8, 1, 0),
            (9, 0, None),
            (None, 1, 1),
        ],
        "benchmark": [
            (0, None),
            (1, ""),
            (2, prose(2, 30)),
            (2, prose(2, 30)),
            (None, "a b"),
        ],
        "embeddings": [*enumerate(vectors), (0, [1, 0]), (None, [1, 1])],
    }
