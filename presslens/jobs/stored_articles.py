"""Maintain the article table, which keeps only the latest version of each URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct

from presslens.functions.times import published_time
from presslens.operators.archive import with_month
from presslens.scaling import materialize_lookup, materialize, top_k
from presslens.sources.lines import (
    compute_delivery_key,
    quarantine,
    default_quarantine_path,
)
from presslens.sources.news import (
    NEWS_FIELDS,
    select_accepted_articles,
    parse_news,
    select_rejected_lines,
)
from presslens.sources.snapshot_table import SnapshotTable

SCHEMA = (
    "url string, origin string, source_id bigint, title string, section string, published string, "
    "body string, month string"
)

STORED, FEED = "stored", "feed"


def article_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the article table: one row per `url`, partitioned by month so recent news touches few partitions."""
    return SnapshotTable(spark, path, SCHEMA, "month")


def store_articles(
    articles: DataFrame, path: str, quarantine_path: str | None = None
) -> SnapshotTable:
    """Upsert articles into the table with origin "stored"."""
    return _upsert(
        articles,
        STORED,
        path,
        quarantine_path or default_quarantine_path(path),
        compute_delivery_key(articles.drop("body")),
    )


def upsert_feed(
    lines: DataFrame, path: str, quarantine_path: str | None = None
) -> SnapshotTable:
    """Parse news lines and upsert them into the table with origin "feed". The operation is idempotent."""
    quarantine_path = quarantine_path or default_quarantine_path(path)
    delivery_key = compute_delivery_key(lines)
    quarantine(select_rejected_lines(lines), f"{quarantine_path}/lines", delivery_key)
    return _upsert(
        select_accepted_articles(parse_news(lines)),
        FEED,
        path,
        quarantine_path,
        delivery_key,
    )


def _precedence() -> Column:
    """Build the version precedence key. Highest wins: later valid timestamp, then feed over stored, then higher id."""
    return struct(
        published_time(col("published")).alias("time"),
        (col("origin") == FEED).alias("from_feed"),
        "source_id",
    )


def _upsert(
    articles: DataFrame, origin: str, path: str, quarantine_path: str, delivery_key: str
) -> SnapshotTable:
    versions = articles.select(
        *NEWS_FIELDS, lit(origin).alias("origin"), col("article_id").alias("source_id")
    )
    has_url = col("url").isNotNull() & (col("url") != "")
    quarantine(
        versions.filter(~has_url), f"{quarantine_path}/without_url", delivery_key
    )
    incoming = with_month(
        top_k(versions.filter(has_url), ["url"], [_precedence().desc()], 1).drop("rank")
    )

    table = article_table(articles.sparkSession, path)
    base_snapshot = table.snapshot()
    if not base_snapshot.version:
        table.commit(table.stage(incoming, base_snapshot))
        return table

    # Conflict resolution scans only a few narrow columns. Bodies are read only from partitions that change.
    existing = table.read(snapshot=base_snapshot).select(
        "url", _precedence().alias("held"), col("month").alias("held_in")
    )
    should_upsert = col("held").isNull() | (_precedence() > col("held"))
    upserts = materialize(incoming.join(existing, "url", "left").filter(should_upsert))
    affected_month = explode(array_compact(array("month", "held_in")))
    months = table.partitions_of(upserts.select(affected_month.alias("month")))
    unchanged = table.read(months, base_snapshot).join(
        materialize_lookup(upserts.select("url")), "url", "left_anti"
    )
    table.commit(
        table.stage(
            unchanged.unionByName(upserts.drop("held", "held_in")),
            base_snapshot,
            months,
        )
    )
    return table
