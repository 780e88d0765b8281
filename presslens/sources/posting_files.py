"""Read and write postings as text lines and CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    get,
    left,
    length,
    posexplode,
    split,
    struct,
    when,
)

from presslens.functions.records import (
    FIELD_SEPARATOR,
    POSTING_KEY,
    format_posting,
    posting_suffix,
)
from presslens.functions.times import published_time
from presslens.scaling import replicate_rows, with_column_no_pushdown
from presslens.sources.tables import SCHEMAS

# RFC 4180 without whitespace trimming. Nulls are written as empty fields and empty strings as "".
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may span lines, so the CSV files are not splittable and each is read by a single task.
_CSV_RECORDS_PER_FILE = 5_000_000


def posting_lines(postings: DataFrame) -> DataFrame:
    """Format each posting as a text `line`."""
    return postings.select(format_posting(*map(col, POSTING_KEY)).alias("line"))


def write_posting_lines(postings: DataFrame, folder: str) -> None:
    """Write one line per posting into a new folder."""
    posting_lines(postings).write.text(folder)


def write_postings_csv(postings: DataFrame, folder: str) -> None:
    """Write entity, title hash and publication time as headerless CSV into a new folder."""
    writer = postings.select(*POSTING_KEY).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    )
    # Readers strip a byte order mark (BOM) at the start of a file. Setting it as the comment
    # character makes the writer quote any entity that starts with a BOM, which preserves it.
    writer.option("comment", "\ufeff").csv(folder)


def read_postings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read postings written by `write_postings_csv`. The round trip is lossless."""
    # Spark always reads an unquoted empty field as null. It only preserves "" as an empty string if
    # nullValue is set to something else, so use a random sentinel that appears in no file.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(SCHEMAS["posting_archive"]).csv(folder)


def flatten_records(lines: DataFrame) -> DataFrame:
    """Explode each `line` into its non-empty tab-separated records, as `record_idx` and `record`."""
    records = array_remove(split("line", "\t"), "")
    return lines.select("*", posexplode(records).alias("record_idx", "record")).drop(
        "line"
    )


def parse_postings(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per record, with a `valid` flag, the posting fields and `published_at`.

    A valid record has an entity, a 32-bit hash and a 12-digit timestamp, which need not be a real date
    and time. The posting fields are null for invalid records.
    """
    records = flatten_records(lines)
    record, suffix = col("record"), col("tail")
    suffix_fields = split(suffix, FIELD_SEPARATOR)
    fields = struct(
        left(record, length(record) - length(suffix)).alias("entity"),
        get(suffix_fields, 1).try_cast("int").alias("title_hash"),
        get(suffix_fields, 2).alias("published"),
    )
    parsed = with_column_no_pushdown(
        records.withColumn("tail", posting_suffix(record)), "fields", fields
    )

    is_valid = (col("fields.entity") != "") & col("fields.title_hash").isNotNull()
    values = [when(is_valid, col("fields")[name]).alias(name) for name in POSTING_KEY]
    validated = parsed.select(*records.columns, is_valid.alias("valid"), *values)
    return validated.withColumn("published_at", published_time(col("published")))


def select_valid_postings(parsed: DataFrame) -> DataFrame:
    """Return the posting fields of valid parsed records."""
    return parsed.filter("valid").select(*POSTING_KEY)


def count_records(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct record as `copies`, in a single pass.

    For invalid records, the posting fields are null and `rejected` holds the raw record and its source file.
    """
    parsed = parse_postings(lines.drop("line_id"))
    rejected = when(
        ~col("valid"), struct(*lines.drop("line_id", "line").columns, "record")
    )
    return parsed.groupBy(*POSTING_KEY, rejected.alias("rejected")).agg(
        count("*").alias("copies")
    )


def select_invalid_records(record_counts: DataFrame) -> DataFrame:
    """Return the rejected records from the output of `count_records`, one row per occurrence."""
    return replicate_rows(
        record_counts.filter("rejected is not null"), col("copies"), "copy"
    ).select("rejected.*")
