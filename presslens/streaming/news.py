"""Streaming jobs that process news articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from presslens.functions.times import format_published
from presslens.operators.archive import filter_valid_dates
from presslens.operators.postings import Indexer
from presslens.sources.lines import with_line_id
from presslens.sources.news import (
    select_accepted_articles,
    parse_news,
    select_rejected_lines,
)
from presslens.streaming.change_log import ChangeLog
from presslens.streaming.running import (
    make_count_reducer,
    for_each_batch,
    append_to_change_log,
    table_path,
)

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"


def postings_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the table written by `start_indexing`, with one row per posting."""
    return ChangeLog(
        spark,
        table_path(folder),
        "entity string, title_hash int, published string, origin string",
    )


def rejected_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the table of lines rejected by `start_indexing`."""
    return ChangeLog(
        spark, f"{folder}/rejected", "file_name string, line string, reason string"
    )


def start_indexing(
    lines: DataFrame, indexer: Indexer, folder: str, every: str | None = None
) -> StreamingQuery:
    """Index a stream of news lines, appending each article's postings exactly once."""
    postings = postings_table(lines.sparkSession, folder)
    rejected = rejected_table(lines.sparkSession, folder)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        rejected.append(select_rejected_lines(batch), batch_id)
        postings.append(
            indexer.postings(select_accepted_articles(parse_news(with_line_id(batch)))),
            batch_id,
        )

    return for_each_batch(lines, index_batch, folder, every)


def country_windows_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the windowed counts table maintained by `start_country_windows`."""
    schema = "window_start string, country string, hits bigint, articles bigint"
    return ChangeLog(
        spark, table_path(folder), schema, make_count_reducer("hits", "articles")
    )


def start_country_windows(
    articles: DataFrame, indexer: Indexer, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count mentions and articles per country in 24-hour windows that slide every six hours.

    Each article arrives exactly once, within a single batch, so counts are additive across batches.
    """

    def count_by_window(batch: DataFrame) -> DataFrame:
        mentions = indexer.country_mentions(filter_valid_dates(batch))
        per_article = mentions.groupBy("article_id", "published_at", "country").count()
        return (
            per_article.groupBy(
                window("published_at", WINDOW_LENGTH, WINDOW_SLIDE), "country"
            )
            .agg(F.sum("count").alias("hits"), count("*").alias("articles"))
            .select(
                format_published(col("window.start")).alias("window_start"),
                "country",
                "hits",
                "articles",
            )
        )

    table = country_windows_table(articles.sparkSession, folder)
    return append_to_change_log(articles, count_by_window, table, folder, every)
