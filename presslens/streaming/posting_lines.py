"""Streaming jobs that parse posting lines and append deduplicated results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from presslens.analytics.search import epoch_day, build_watch_periods
from presslens.functions.records import ARTICLE_KEY, POSTING_KEY
from presslens.operators.archive import filter_valid_dates
from presslens.scaling import (
    fits_broadcast,
    prepare_join_side,
    materialize,
    estimate_size,
)
from presslens.sources.posting_files import parse_postings, select_valid_postings
from presslens.sources.tables import SCHEMAS
from presslens.streaming.running import (
    append_to_files,
    deduplicate_stream,
    deduplicate_before_shuffle,
    read_appended,
)

# Spark does not optimize skewed joins in stateful streams, so a watchlist too large to broadcast is salted.
_SALT_BUCKETS = 32


def start_distinct_postings(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid postings, appending the first occurrence of each."""
    return append_to_files(
        deduplicate_stream(select_valid_postings(parse_postings(lines))), folder, every
    )


def read_distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postings written by `start_distinct_postings`."""
    return read_appended(spark, folder, SCHEMAS["posting_archive"])


def start_watchlist_alerts(
    lines: DataFrame, requests: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert, with a `watchers` count, for each posting that matches at least one request.

    The watchlist join runs before stateful deduplication, so only matching postings are kept in state. The
    watchlist may change between restarts: adding watchers never triggers a second alert for a posting.
    """
    periods = materialize(build_watch_periods(requests))
    size_bytes = estimate_size(periods).size_bytes
    num_salts = 1 if fits_broadcast(lines.sparkSession, size_bytes) else _SALT_BUCKETS
    salted_periods = periods.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )

    keys_match = (col("entity") == col("term")) & (
        pmod(F.hash(*ARTICLE_KEY), lit(num_salts)) == col("lane")
    )
    in_period = (epoch_day("day") > col("after")) & (epoch_day("day") <= col("until"))
    postings = filter_valid_dates(
        deduplicate_before_shuffle(select_valid_postings(parse_postings(lines)))
    )
    alerts = postings.join(
        prepare_join_side(salted_periods, size_bytes), keys_match & in_period
    ).select(*POSTING_KEY, "watchers")
    return append_to_files(alerts.dropDuplicates(list(POSTING_KEY)), folder, every)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `start_watchlist_alerts`."""
    return read_appended(
        spark, folder, f"{SCHEMAS['posting_archive']}, watchers bigint"
    )
