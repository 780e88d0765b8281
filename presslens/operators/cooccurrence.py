"""Count the articles in which two entities co-occur.

A typical article has about twenty entities, so the cost is linear in the size of the archive. The
risk is skew from very long articles, e.g. when the index merges all articles with a recurring title
and no timestamp. These generate a quadratic number of pairs, nearly all of which are discarded.

Prefix filtering avoids this by pruning each entity's longest articles before the self-join. If a link
requires n shared articles, both entities can prune n - 1: all entities rank articles in the same order,
so the pair still matches on another one. The pruned articles are then looked up for the candidate
pairs, so the counts are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
)

from presslens.operators.graph import symmetrize_edges
from presslens.scaling import (
    TILE_ROWS,
    materialize_lookup_with_count,
    materialize_lookup,
    materialize,
    repartition_for_expansion,
    get_task_bytes,
    tiled_join,
    top_k,
)

# A single co-occurrence may be coincidental, so a link requires at least two.
MIN_SHARED_ARTICLES = 2

# Cap on pruned articles per entity, so that a frequent entity's rows can be trimmed before ranking.
_MAX_PRUNED_MEMBERSHIPS = 1000

# Approximate memory per pair during aggregation, and per membership across both sides of the join.
_PAIR_BYTES, _MEMBER_BYTES = 64, 256


def count_shared_articles(
    memberships: DataFrame,
    min_similarity: Fraction = Fraction(0),
    long_article: int = TILE_ROWS,
) -> DataFrame:
    """Return node pairs `a` < `b` with at least two `shared` articles, plus `articles_a` and `articles_b`.

    `memberships` has one row per `node` and `article`, with the node's article count in `articles`.
    The Jaccard similarity of the two nodes' article sets must also be at least `min_similarity`.
    """

    def meets_threshold(intersection_size: Column, union_size: Column) -> Column:
        if not min_similarity:
            return lit(True)
        return (
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    def filter_candidates(df: DataFrame) -> DataFrame:
        count_cols = ("articles_a", "articles_b")
        is_candidate = (col("a") < col("b")) & meets_threshold(
            least(*count_cols), greatest(*count_cols)
        )
        return df.filter(is_candidate).select("a", "b", *count_cols)

    memberships = memberships.select("article", "node", "articles")
    sizes = materialize(_compute_article_sizes(memberships))
    long_articles, num_long = materialize_lookup_with_count(
        sizes.select("article", "size").filter(col("size") > long_article)
    )
    if num_long:
        long_memberships = materialize(memberships.join(long_articles, "article"))
        pruned = materialize_lookup(
            _select_prunable_memberships(long_memberships, min_similarity)
        )
        retained = materialize(
            memberships.join(pruned, ["node", "article"], "left_anti")
        )
        cooccurrences = tiled_join(
            _as_pair_side(retained, "a"),
            _as_pair_side(retained, "b"),
            "article",
            long_article,
        )
        partial_counts = _count_pairs(
            filter_candidates(cooccurrences),
            _estimate_workload(_compute_article_sizes(retained)),
        )
        pair_counts = _add_pruned_counts(
            materialize(partial_counts), pruned, long_memberships
        )
    else:
        workload = _estimate_workload(sizes)
        partitioned = repartition_for_expansion(
            memberships, "article", size_bytes=workload.members * _MEMBER_BYTES
        )
        cooccurrences = _as_pair_side(partitioned, "a").join(
            _as_pair_side(partitioned, "b").hint("merge"), "article"
        )
        pair_counts = _count_pairs(filter_candidates(cooccurrences), workload)
    return pair_counts.filter(
        (col("shared") >= MIN_SHARED_ARTICLES)
        & meets_threshold(col("shared"), article_union_size())
    )


def article_union_size() -> Column:
    """Return the number of articles that contain either node of a pair."""
    return col("articles_a") + col("articles_b") - col("shared")


def _compute_article_sizes(memberships: DataFrame) -> DataFrame:
    """Compute the `size` of each `article` and its `reach`, the article count of its most frequent node."""
    return memberships.groupBy("article").agg(
        count("*").alias("size"), F.max("articles").alias("reach")
    )


def _estimate_workload(sizes: DataFrame) -> Row:
    """Return the total `members` and `pairs` across all articles, and the maximum `reach`."""
    totals = sizes.selectExpr(
        "sum(size) as members",
        "sum(size * (size - 1) div 2) as pairs",
        "max(reach) as reach",
    )
    return totals.fillna(0).first()


def _count_pairs(pairs: DataFrame, workload: Row) -> DataFrame:
    """Aggregate to one row per pair, with the row count in `shared`.

    Most pairs are rare, so map-side aggregation would fill memory for little gain. They are repartitioned by
    estimated size instead. Only hot pairs, where each node alone could fill a task, are aggregated map-side.
    """
    count_cols = ("articles_a", "articles_b")
    max_pairs_per_task = get_task_bytes(pairs.sparkSession) // _PAIR_BYTES
    may_be_hot = (col("articles_a") > max_pairs_per_task) & (
        col("articles_b") > max_pairs_per_task
    )

    def count_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy("a", "b").agg(
            count("*").alias("shared"),
            *[F.max(name).alias(name) for name in count_cols],
        )

    counts = count_by_pair(
        repartition_for_expansion(
            pairs.filter(~may_be_hot), "a", "b", size_bytes=workload.pairs * _PAIR_BYTES
        )
    )
    return (
        counts.union(count_by_pair(pairs.filter(may_be_hot)))
        if workload.reach > max_pairs_per_task
        else counts
    )


def _select_prunable_memberships(
    long_memberships: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Select long-article memberships to prune: up to n - 1 per node, if its links require n shared articles."""
    min_overlap = ceil(
        col("articles") * min_similarity.numerator / min_similarity.denominator
    )
    longest = top_k(
        long_memberships, ["node"], [desc("size"), "article"], _MAX_PRUNED_MEMBERSHIPS
    )
    return longest.filter(
        col("rank") < greatest(min_overlap, lit(MIN_SHARED_ARTICLES))
    ).select("node", "article")


def _add_pruned_counts(
    partial_counts: DataFrame, pruned: DataFrame, long_memberships: DataFrame
) -> DataFrame:
    """Add to `shared` the articles that contain both nodes but were pruned for at least one of them."""
    pruned_edges = symmetrize_edges(partial_counts, "a", "b").join(
        pruned.withColumnRenamed("node", "source"), "source"
    )
    shared = pruned_edges.join(
        materialize_lookup(long_memberships.select("node", "article")),
        ["node", "article"],
        "left_semi",
    )
    missed_counts = shared.groupBy("a", "b").agg(
        count_distinct("article").alias("missed")
    )
    joined = partial_counts.join(missed_counts, ["a", "b"], "left").fillna(
        {"missed": 0}
    )
    return joined.withColumn("shared", col("shared") + col("missed")).drop("missed")


def _as_pair_side(memberships: DataFrame, end: str) -> DataFrame:
    renames = {col_name: f"{col_name}_{end}" for col_name in memberships.columns} | {
        "article": "article",
        "node": end,
    }
    return memberships.toDF(*renames.values())
