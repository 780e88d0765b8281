"""Build and analyse the graph of entities that co-occur in articles."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from presslens.functions.hashing import set_fingerprint
from presslens.operators import graph
from presslens.operators.archive import (
    count_articles_per_entity,
    distinct_entity_articles,
)
from presslens.operators.cooccurrence import (
    MIN_SHARED_ARTICLES,
    article_union_size,
    count_shared_articles,
)
from presslens.scaling import (
    TILE_ROWS,
    Lookup,
    materialize_lookup,
    materialize,
    materialize_as_table,
    repartition_for_expansion,
    top_k,
)

# Approximate sort memory per edge, including the entity names of both endpoints.
_NAMED_EDGE_BYTES = 128


@dataclass(frozen=True)
class EntityNetwork:
    """Entity co-occurrence graph. Numeric `node` ids sort in the same order as entity names."""

    members: DataFrame
    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, long_article: int = TILE_ROWS) -> "EntityNetwork":
        """Build the network from postings. High-frequency entities are not filtered out."""
        entity_articles = materialize(distinct_entity_articles(postings))
        nodes = _assign_entity_ids(count_articles_per_entity(entity_articles))
        return cls(
            entity_articles,
            nodes.rows,
            count_shared_articles(
                nodes.onto(entity_articles, "entity"), long_article=long_article
            ),
        )

    def article_count(self) -> int:
        """Count distinct articles, including those that contribute no edges."""
        return self.members.select("article").distinct().count()

    def named(self, df: DataFrame, node_col: str, name_col: str) -> DataFrame:
        """Look up the entity name for the id in `node_col` and add it as `name_col`."""
        return df.join(
            self.nodes.select(
                col("node").alias(node_col), col("entity").alias(name_col)
            ),
            node_col,
        )


def compute_cooccurrence(network: EntityNetwork) -> DataFrame:
    """Return each edge with its `lift`, the ratio of observed to expected shared articles under independence."""
    count_product = col("articles_a").cast("double") * col("articles_b")
    lift = col("shared").cast("double") * network.article_count() / count_product
    with_names = network.named(
        network.named(network.links, "a", "entity_a"), "b", "entity_b"
    )
    return with_names.select(
        "entity_a", "entity_b", "shared", "articles_a", "articles_b", lift.alias("lift")
    )


def related_entities(network: EntityNetwork, k: int = 10) -> DataFrame:
    """Return each entity's top `k` neighbours by Jaccard similarity, except where one name contains the other."""
    edges = materialize_as_table(
        network.links.select("a", "b", "shared", article_union_size().alias("either"))
    )
    size_bytes = 2 * edges.count() * _NAMED_EDGE_BYTES
    directed_edges = repartition_for_expansion(
        graph.symmetrize_edges(edges, "shared", "either"),
        "source",
        size_bytes=size_bytes,
    )
    scored = directed_edges.withColumn("similarity", col("shared") / col("either"))
    with_names = network.named(
        network.named(scored, "source", "entity"), "node", "related"
    )
    entity = col("entity")
    related = col("related")
    candidates = with_names.filter(
        ~entity.contains(related) & ~related.contains(entity)
    )
    ranked = top_k(candidates, ["source"], [desc("similarity"), "node"], k)
    return ranked.select("entity", "rank", "related", "shared", "similarity")


def compute_entity_pagerank(network: EntityNetwork, iterations: int = 20) -> DataFrame:
    """Compute the PageRank `score` of each connected entity, weighting edges by shared article count."""
    scores = graph.pagerank(_to_weighted_edges(network.links), iterations)
    return network.named(scores, "node", "entity").select(
        "entity", "score", "neighbours"
    )


def detect_entity_communities(
    network: EntityNetwork, min_lift: int = 3, iterations: int = 10
) -> DataFrame:
    """Detect entity communities by label propagation, naming each after one of its entities.

    Edges with lift below `min_lift` are ignored; otherwise a few hub entities would merge all communities.
    """
    shared, articles_a = (
        col(name).cast("decimal(19,0)") for name in ("shared", "articles_a")
    )
    high_lift_edges = network.links.filter(
        shared * network.article_count() >= articles_a * col("articles_b") * min_lift
    )
    communities = graph.label_propagation(
        _to_weighted_edges(high_lift_edges), iterations
    ).withColumnRenamed("community", "circle")
    sizes = materialize_lookup(
        communities.groupBy("circle").agg(count("*").alias("community_size"))
    )
    with_names = network.named(
        network.named(communities.join(sizes, "circle"), "node", "entity"),
        "circle",
        "community",
    )
    return with_names.select("entity", "community", "community_size")


def group_name_variants(
    postings: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    long_article: int = TILE_ROWS,
) -> DataFrame:
    """Group entities that almost always co-occur, such as parts of the same name.

    Each entity gets its group's longest name as `representative`, plus the `group_size`. Entities
    with identical article sets are merged first to avoid generating pairs among them.
    """
    entity_articles = materialize(distinct_entity_articles(postings))
    entities = materialize(
        entity_articles.groupBy("entity").agg(
            set_fingerprint(col("article")).alias("coverage")
        )
    )
    deduplicated = entities.groupBy("coverage").agg(F.min("entity").alias("entity"))
    nodes = _assign_entity_ids(
        deduplicated.withColumn("articles", col("coverage.size"))
    )

    edges = count_shared_articles(
        nodes.onto(entity_articles, "entity"), threshold, long_article
    )
    node_components = nodes.rows.join(graph.connected_components(edges), "node", "left")
    groups = node_components.select(
        "coverage", coalesce("component", "node").alias("group")
    )

    has_min_articles = col("coverage.size") >= MIN_SHARED_ARTICLES
    grouped = entities.filter(has_min_articles).join(
        materialize_lookup(groups), "coverage"
    )
    summaries = grouped.groupBy("group").agg(
        min_by("entity", struct(-length("entity"), "entity")).alias("representative"),
        count("*").alias("group_size"),
    )
    singletons = entities.filter(~has_min_articles).select("entity", "entity", lit(1))
    return (
        grouped.join(materialize_lookup(summaries), "group")
        .select("entity", "representative", "group_size")
        .union(singletons)
    )


def _assign_entity_ids(entities: DataFrame) -> Lookup:
    """Assign ids in name order to entities with enough `articles` for an edge, materializing to keep ids stable."""
    eligible = entities.filter(col("articles") >= MIN_SHARED_ARTICLES).orderBy("entity")
    return Lookup(eligible.withColumn("node", monotonically_increasing_id()))


def _to_weighted_edges(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b", col("shared").alias("weight"))
