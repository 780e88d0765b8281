"""Entity co-occurrence and entity-based article similarity over the posting archive."""

from pyspark.sql import DataFrame, SparkSession

from presslens.analytics import near_duplicates, network, stories
from presslens.plans.inputs import Collection


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of entities that co-occur in at least two articles."""
    return network.compute_cooccurrence(_build_network(spark, folder))


def related_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most closely related entities for each entity."""
    return network.related_entities(_build_network(spark, folder))


def entity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's PageRank in the co-occurrence graph."""
    return network.compute_entity_pagerank(_build_network(spark, folder))


def entity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of entities in the co-occurrence graph."""
    return network.detect_entity_communities(_build_network(spark, folder))


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the variants of each name: partial names, prefixes and genitives."""
    return network.group_name_variants(Collection(spark, folder)["posting_archive"])


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each article to a story thread."""
    return stories.assign_story_threads(Collection(spark, folder)["posting_archive"])


def approx_related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of articles with nearly identical entity sets."""
    return near_duplicates.find_related_articles(
        Collection(spark, folder)["posting_archive"]
    )


def _build_network(spark: SparkSession, folder: str) -> network.EntityNetwork:
    return network.EntityNetwork.of(Collection(spark, folder)["posting_archive"])
