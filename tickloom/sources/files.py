"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.layout import partition_by_range, estimate_scan_tasks
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.scratch import materialize, scratch_folder

# Split a backlog into micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 256 * 2**30

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_files: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving files from ``path``, oldest first.

    Each micro-batch is limited to ``batch_files`` files if set, otherwise to ``batch_bytes`` bytes.
    Remaining files are processed in later micro-batches.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "json":
        reader = reader.options(**JSON_OPTIONS)
    if batch_files is not None:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if FileSystem(spark, path).is_file(path):
        # Spark only streams directories and globs, so convert a single file path to a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.load(path)


def replay_in_order(df: DataFrame, time_col: str, **limits: int) -> DataFrame:
    """Replay an unordered backlog as micro-batches in ``time_col`` order, for watermarked jobs.

    ``limits`` are passed to :func:`stream_files`.
    """
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "ordered")
    materialize(partition_by_range(df, [time_col], estimate_scan_tasks(df)), replay_dir)
    # File names follow range partition order, but the file source orders by modification time.
    fs = FileSystem(spark, replay_dir)
    for mtime, filename in enumerate(fs.names(replay_dir), 1):
        fs.set_time(f"{replay_dir}/{filename}", mtime)
    return stream_files(spark, replay_dir, df.schema, **limits)
