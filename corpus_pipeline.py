"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last preserve the document schema. Usage::

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tickloom.llm.corpus import read_corpus_table
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import redact
from tickloom.llm.queries import (
    default_tokenizer_path,
    fit_toxicity_chain,
    with_checksums,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import build_session
from tickloom.storage.scratch import materialize, scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the corpus labels."""
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir), "toxic")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the modified documents."""
    redacted_df = docs.select(
        struct("*").alias("row"), redact("text").alias("redacted")
    )
    n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    row = when(col("redacted") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token IDs."""
    return with_checksums(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    """Run the pipeline on the corpus given on the command line and write the result."""
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
