"""Line-based text file readers and quarantine for rejected input."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    left,
    length,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from presslens import folders


def read_lines(spark: SparkSession, pattern: str, crlf: bool = True) -> DataFrame:
    """Read the files matching a glob pattern as `line_id`, `file_name` and `line`.

    Lines are split on LF. If `crlf` is set, one trailing CR is also stripped, so files may mix LF
    and CRLF endings. All other carriage returns are preserved.
    """
    return with_line_id(_select_lines(spark.read.text(pattern, lineSep="\n"), crlf))


def stream_lines(
    spark: SparkSession, pattern: str, files_per_batch: int = 1000, crlf: bool = True
) -> DataFrame:
    """Stream text files as `file_name` and `line`, handling line endings as in `read_lines`."""
    return _select_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            pattern, lineSep="\n"
        ),
        crlf,
    )


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add a unique `line_id` to distinguish duplicate lines. Call this directly after the scan.

    The ID is based on the line's position in its file split. A retried task reads the same split
    in the same order, so it assigns the same IDs.
    """
    return lines.select(monotonically_increasing_id().alias("line_id"), "*")


def compute_delivery_key(df: DataFrame) -> str:
    """Compute a content fingerprint for a delivery, independent of row order and partitioning."""
    row_hash = xxhash64(*df.drop("line_id").columns).cast("decimal(38, 0)")
    count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"n{count}-{int(hash_sum or 0) % 2**64:016x}"


def quarantine(
    rejected: DataFrame, folder: str, delivery_key: str | None = None
) -> None:
    """Append rejected rows to a Parquet folder with a `rejected_at` timestamp.

    The write is atomic and is skipped if `delivery_key` has already been written.
    """
    spark = rejected.sparkSession
    attempt_id = f"r{uuid.uuid4().hex}"
    target_path = f"{folder}/delivery={delivery_key or attempt_id}"
    staging_path = f"{folder}/_{attempt_id}"
    if not folders.exists(spark, target_path):
        rejected.withColumn("rejected_at", current_timestamp()).write.parquet(
            staging_path
        )
        folders.commit_path(spark, staging_path, target_path)


def default_quarantine_path(output_path: str) -> str:
    """Return the default quarantine path, a sibling of the job's output path."""
    return f"{output_path.rstrip('/')}_rejected"


def _select_lines(df: DataFrame, crlf: bool) -> DataFrame:
    line = col("value")
    if crlf:
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return df.select(col("_metadata.file_name").alias("file_name"), line.alias("line"))
