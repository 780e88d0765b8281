"""Streaming jobs that incrementally update entity tables from postings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lpad, struct, substring
from pyspark.sql.streaming import StreamingQuery

from presslens.functions.records import POSTING_KEY
from presslens.functions.times import PERIOD_DIGITS, epoch_minute, published_time
from presslens.operators.archive import count_copies, filter_valid_dates
from presslens.streaming.change_log import ChangeLog
from presslens.streaming.running import (
    make_count_reducer,
    deduplicate_stream,
    append_to_change_log,
    table_path,
)

# Maximum inactivity gap within an episode.
EPISODE_GAP_MINUTES = 1440


def hourly_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the hourly counts table maintained by `start_hourly_counts`."""
    schema = "entity string, hour string, postings bigint, articles bigint"
    return ChangeLog(
        spark, table_path(folder), schema, make_count_reducer("postings", "articles")
    )


def start_hourly_counts(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count postings and distinct articles per entity and hour. Late rows update their publication hour.

    An article is counted when its first posting arrives, which avoids storing a set of articles per hour.
    """
    posting_keys = postings.select(*POSTING_KEY)
    events = posting_keys.withColumn("is_first", lit(False)).unionByName(
        deduplicate_stream(posting_keys).withColumn("is_first", lit(True))
    )

    def count_by_hour(batch: DataFrame) -> DataFrame:
        return (
            filter_valid_dates(batch)
            .groupBy(
                "entity", substring("published", 1, PERIOD_DIGITS["hour"]).alias("hour")
            )
            .agg(
                count_if(~col("is_first")).alias("postings"),
                count_if("is_first").alias("articles"),
            )
        )

    return append_to_change_log(
        events,
        count_by_hour,
        hourly_table(postings.sparkSession, folder),
        folder,
        every,
    )


def register_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the entity register table maintained by `start_register`."""
    schema = "entity string, first_published string, first_title_hash int, last_published string, postings bigint"
    return ChangeLog(spark, table_path(folder), schema, merge_entries)


def start_register(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each entity's earliest published article, latest publication time and posting count.

    Each batch upserts one entry per entity it contains, so the stream needs no other state.
    """

    def build_entries(batch: DataFrame) -> DataFrame:
        renames = {
            "published": "first_published",
            "title_hash": "first_title_hash",
            "copies": "postings",
        }
        articles = filter_valid_dates(count_copies(batch)).withColumn(
            "last_published", col("published")
        )
        return merge_entries(articles.withColumnsRenamed(renames))

    return append_to_change_log(
        postings,
        build_entries,
        register_table(postings.sparkSession, folder),
        folder,
        every,
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate register entries into one row per entity."""
    first_article = F.min(struct("first_published", "first_title_hash")).alias("first")
    aggs = F.max("last_published").alias("last_published"), F.sum("postings").alias(
        "postings"
    )
    return (
        entries.groupBy("entity")
        .agg(first_article, *aggs)
        .select("entity", "first.*", "last_published", "postings")
    )


def episodes_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the episodes table maintained by `start_episodes`."""
    schema = (
        "entity string, first_published string, last_published string, postings bigint"
    )
    return ChangeLog(spark, table_path(folder), schema, merge_spans)


def start_episodes(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each entity's postings into episodes separated by more than a day of inactivity.

    Late data may extend an old episode or merge two, so episodes are never final. Each batch appends
    only its own spans, which the table merges with the existing ones.
    """
    return append_to_change_log(
        postings,
        daily_spans,
        episodes_table(postings.sparkSession, folder),
        folder,
        every,
    )


def daily_spans(postings: DataFrame) -> DataFrame:
    """Aggregate postings into one span per entity and day. Gaps within a day never exceed the episode gap."""
    by_day = filter_valid_dates(count_copies(postings)).groupBy("entity", "day")
    return by_day.agg(*_span_aggregates("published", "published", "copies")).drop("day")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each entity's spans that overlap or are at most `EPISODE_GAP_MINUTES` apart."""
    window = Window.partitionBy("entity").orderBy("begin")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumns(
            {
                "begin": _published_epoch_minute("first_published"),
                "end": _published_epoch_minute("last_published"),
            }
        )
        .withColumn("after_silence", col("begin") - prev_max_end > EPISODE_GAP_MINUTES)
        .withColumn("episode", count_if("after_silence").over(window))
        .groupBy("entity", "episode")
        .agg(*_span_aggregates("first_published", "last_published", "postings"))
        .drop("episode")
    )


def _span_aggregates(start_col: str, end_col: str, postings: str) -> list[Column]:
    """Build the aggregate expressions for a span. Valid timestamps are compared as numbers to avoid a sort."""

    def aggregate_timestamp(
        agg_fn: Callable[[Column], Column], published_col: str
    ) -> Column:
        return lpad(agg_fn(col(published_col).cast("long")).cast("string"), 12, "0")

    return [
        aggregate_timestamp(F.min, start_col).alias("first_published"),
        aggregate_timestamp(F.max, end_col).alias("last_published"),
        F.sum(postings).alias("postings"),
    ]


def _published_epoch_minute(published_col: str) -> Column:
    return epoch_minute(published_time(col(published_col)))
