"""Jobs that index articles into a new folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from presslens.folders import require_absent
from presslens.operators.postings import Indexer, explode_weighted_postings
from presslens.operators.tagging import Tagger
from presslens.scaling import materialize_as_table
from presslens.sources import news
from presslens.sources.gazetteer import read_gazetteer
from presslens.sources.lines import quarantine, default_quarantine_path, read_lines
from presslens.sources.posting_files import write_posting_lines, write_postings_csv


def index_news_files(
    spark: SparkSession,
    news_pattern: str,
    gazetteer_path: str,
    output_path: str,
    tagger: Tagger,
    quarantine_path: str | None = None,
    report: str | None = None,
) -> None:
    """Index news CSV files, with Unix, Windows or mixed line endings, into a new folder of posting lines.

    Invalid lines and their rejection reasons are written to `quarantine_path` (default: `<output_path>_rejected`).
    If `report` is set, it must be a new folder. The `build_ingestion_report` result is written there last, as Parquet.
    """
    for folder in filter(None, (output_path, report)):
        require_absent(spark, folder)
    indexer = Indexer.of(tagger, read_gazetteer(spark, gazetteer_path))
    lines = read_lines(spark, news_pattern)
    parsed_news = news.parse_news(lines)
    weighted_postings = indexer.weighted_postings(
        news.select_accepted_articles(parsed_news, "file_name"), "file_name"
    )
    if report:
        weighted_postings = materialize_as_table(weighted_postings)
    write_posting_lines(explode_weighted_postings(weighted_postings), output_path)
    quarantine(
        news.select_rejected_lines(lines),
        quarantine_path or default_quarantine_path(output_path),
    )
    if report:
        build_ingestion_report(parsed_news, weighted_postings).write.parquet(report)


def build_ingestion_report(
    parsed_news: DataFrame, weighted_postings: DataFrame
) -> DataFrame:
    """Return total `records`, counts by status, `body_chars` and `postings` for each non-empty input file."""
    status = col("status")
    record_stats = parsed_news.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(status == news.ACCEPTED).alias("articles"),
        *(
            count_if(status == reason).alias(reason)
            for reason in (news.BAD_QUOTES, news.TOO_FEW_FIELDS)
        ),
        F.sum(length("body")).alias("body_chars"),
    )
    posting_counts = weighted_postings.groupBy("file_name").agg(
        F.sum("copies").alias("postings")
    )
    return record_stats.join(posting_counts, "file_name", "left").fillna(0)


def export_postings_csv(
    articles: DataFrame, indexer: Indexer, output_path: str
) -> None:
    """Write the articles' postings as CSV files into a new folder."""
    require_absent(articles.sparkSession, output_path)
    write_postings_csv(indexer.postings(articles), output_path)


def write_counted_postings(
    articles: DataFrame, indexer: Indexer, output_path: str
) -> None:
    """Write the number of `postings` per article, origin and entity as a new Parquet table."""
    require_absent(articles.sparkSession, output_path)
    group_keys = ("article_id", "origin", "entity", "title_hash", "published")
    indexer.counted_postings(articles, *group_keys).write.parquet(output_path)
