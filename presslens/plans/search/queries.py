"""Index search and coverage trends."""

from pyspark.sql import DataFrame, SparkSession

from presslens.analytics import search, trends
from presslens.plans.inputs import Collection


def entity_search(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archive matches for each request's term and date range, and return the ten latest articles."""
    tables = Collection(spark, folder)
    return search.entity_search(tables["posting_archive"], tables["search_requests"])


def entity_pair_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each two-term request, find the articles that match the first term with and without the second."""
    tables = Collection(spark, folder)
    return search.entity_pair_search(
        tables["posting_archive"], tables["search_requests"]
    )


def prefix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the ten most widely covered entities that start with each search term."""
    tables = Collection(spark, folder)
    return search.prefix_suggestions(
        tables["posting_archive"], tables["search_requests"]
    )


def entity_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a context snippet for every mention of a requested entity."""
    tables = Collection(spark, folder)
    return search.entity_snippets(
        tables.news(), tables.tagger(), tables["search_requests"]
    )


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most distinctive entities in each archived article."""
    return trends.article_keywords(Collection(spark, folder)["posting_archive"])


def entity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily coverage time series for each archived entity."""
    return trends.entity_timeline(Collection(spark, folder)["posting_archive"])


def top_entities_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top twenty entities by coverage, with their rank in the previous month."""
    return trends.top_entities_monthly(Collection(spark, folder)["posting_archive"])


def entity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which an entity's coverage spikes relative to the preceding week."""
    return trends.entity_bursts(Collection(spark, folder)["posting_archive"])
