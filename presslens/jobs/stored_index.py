"""Jobs for the persistent index: monthly compaction, incremental merges, expiration and inversion for lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from presslens.folders import require_absent
from presslens.functions.records import ARTICLE_KEY
from presslens.functions.times import PERIOD_DIGITS
from presslens.operators.archive import count_copies, posting_count, with_month
from presslens.operators.grouping import build_posting_list_segments
from presslens.scaling import materialize_lookup, materialize
from presslens.sources.lines import (
    compute_delivery_key,
    quarantine,
    default_quarantine_path,
    read_lines,
)
from presslens.sources.posting_files import count_records, select_invalid_records
from presslens.sources.snapshot_table import SnapshotTable

SCHEMA = "entity string, title_hash int, published string, month string, copies bigint"


def index_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the index table: one row per distinct posting, with its occurrence count in `copies`."""
    return SnapshotTable(spark, path, SCHEMA, "month", sort_by=["entity"])


def compact(postings: DataFrame, path: str) -> SnapshotTable:
    """Compact postings into a new index, committing only if the written occurrence count matches the input."""
    table = index_table(postings.sparkSession, path)
    base_snapshot = table.snapshot()
    if base_snapshot.version:
        raise FileExistsError(f"an index is already stored at {path}")

    staged_snapshot = table.stage(with_month(count_copies(postings)), base_snapshot)
    input_count = _count_occurrences(postings)
    written_count = _count_occurrences(table.read(snapshot=staged_snapshot))
    if written_count != input_count:
        raise RuntimeError(
            f"compaction wrote {written_count} postings of {input_count}, and was not committed"
        )
    table.commit(staged_snapshot)
    return table


def merge_posting_lines(
    lines: DataFrame, path: str, rejected: str | None = None
) -> SnapshotTable:
    """Merge posting lines into the index, replacing all existing postings for the articles they reference.

    Only the affected month partitions are rewritten. The merge is atomic and idempotent, so it is safe to
    rerun after an interrupted or completed run. Invalid records are quarantined only once.
    """
    records = materialize(count_records(lines))
    valid_records = with_month(records.filter("rejected is null").drop("rejected"))
    article_keys = materialize_lookup(valid_records.select(*ARTICLE_KEY).distinct())

    def replace_articles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(article_keys, list(ARTICLE_KEY), "left_anti").unionByName(
            incoming
        )

    quarantine(
        select_invalid_records(records),
        rejected or default_quarantine_path(path),
        compute_delivery_key(records),
    )
    table = index_table(lines.sparkSession, path)
    table.merge(valid_records, replace_articles)
    return table


def expire(spark: SparkSession, path: str, cutoff: str) -> SnapshotTable:
    """Delete postings published before `cutoff` (`yyyyMMddHHmm`), keeping those without a valid timestamp.

    Earlier partitions are dropped without a scan, and only the cutoff month is rewritten. The commit is atomic,
    so an interrupted run can be retried, and rerunning a completed one is a no-op.
    """
    if datetime.strptime(cutoff, "%Y%m%d%H%M").strftime("%Y%m%d%H%M") != cutoff:
        raise ValueError(f"the cutoff must have twelve digits: {cutoff}")
    table = index_table(spark, path)
    cutoff_month = cutoff[: PERIOD_DIGITS["month"]]
    base_snapshot = table.snapshot()
    is_expired = col("published") < cutoff
    months_to_drop = [
        month
        for month, write in base_snapshot.writes.items()
        if write and month < cutoff_month
    ]
    months_to_rewrite = (
        []
        if table.read([cutoff_month], base_snapshot).filter(is_expired).isEmpty()
        else [cutoff_month]
    )
    if months_to_drop or months_to_rewrite:
        table.commit(
            table.stage(
                table.read(months_to_rewrite, base_snapshot).filter(~is_expired),
                base_snapshot,
                months_to_drop + months_to_rewrite,
            )
        )
    return table


def invert_posting_files(
    spark: SparkSession, pattern: str, output: str, rejected: str | None = None
) -> None:
    """Read posting text files and write each entity's segmented posting list to a new table."""
    require_absent(spark, output)
    records = materialize(count_records(read_lines(spark, pattern)))
    build_posting_list_segments(records.filter("rejected is null")).write.parquet(
        output
    )
    quarantine(
        select_invalid_records(records), rejected or default_quarantine_path(output)
    )


def _count_occurrences(postings: DataFrame) -> int:
    return postings.agg(coalesce(posting_count(postings), lit(0))).first()[0]
