"""Iterative algorithms on undirected graphs, given as `links` between nodes `a` and `b`."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    xxhash64,
)

from presslens.scaling import (
    ROW_OVERHEAD_BYTES,
    Lookup,
    fits_broadcast,
    prepare_join_side,
    materialize,
    materialize_as_table,
    repartition_for_expansion,
)

# Number of iterations between checkpoints, which truncate the lineage.
_ITERATIONS_PER_CHECKPOINT = 5

# Number of pointers a node follows in one iteration of `connected_components`.
_POINTER_JUMP_STEPS = 4

# Size of a row holding a numeric node ID and one numeric value.
_NODE_VALUE_BYTES = ROW_OVERHEAD_BYTES + 16

# Approximate memory per edge during sorting and message aggregation.
_EDGE_BYTES = 128


def symmetrize_edges(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected link into two directed edges from `source` to `node`."""
    return links.select(
        stack(lit(2), "a", "b", "b", "a").alias("source", "node"), *extra_cols
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked `node` a `component`, identified by one of its nodes.

    Uses randomized graph contraction. In each iteration, every node points to the node with the lowest
    hash among itself and its neighbours. Nodes whose pointers lead to the same node are merged, and the
    next iteration runs on the links between merged nodes. The graph shrinks by a constant factor each time,
    so even a long chain needs only O(log n) iterations. A hub's links are aggregated, never collected.
    """
    remaining_links = materialize(links.select("a", "b"))
    mappings = []
    for seed in count():
        candidates = symmetrize_edges(remaining_links).select(
            "node", explode(array("node", "source")).alias("candidate")
        )
        min_hash_node = min_by("candidate", xxhash64(lit(seed), "candidate"))
        pointers = Lookup(
            candidates.groupBy("node").agg(min_hash_node.alias("component"))
        )
        mapping = Lookup(_compose_component_mappings([pointers] * _POINTER_JUMP_STEPS))
        mappings.append(mapping)

        cross_links = (
            mapping.renamed("b", "y")
            .onto(mapping.renamed("a", "x").onto(remaining_links, "a"), "b")
            .filter("x != y")
        )
        contracted_links = cross_links.select(
            least("x", "y").alias("a"), greatest("x", "y").alias("b")
        )
        if contracted_links.isEmpty():
            return _compose_component_mappings(mappings)
        remaining_links = materialize_as_table(contracted_links.distinct())


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` and `neighbours` count of each `node`. Links need numeric IDs and a `weight`."""
    edges = symmetrize_edges(materialize(links), "weight")
    nodes, num_nodes = _aggregate_nodes(
        edges, F.sum("weight").alias("strength"), F.count("*").alias("neighbours")
    )
    strengths = prepare_join_side(
        nodes.select(col("node").alias("source"), "strength"),
        num_nodes * _NODE_VALUE_BYTES,
    )
    transitions = edges.join(strengths, "source").select(
        "source", "node", (col("weight") / col("strength")).alias("share")
    )
    uniform_score = 1 / max(num_nodes, 1)

    def update_scores(messages: DataFrame) -> DataFrame:
        score = (1 - damping) * uniform_score + damping * F.sum(
            col("value") * col("share")
        )
        return messages.groupBy("node").agg(score.alias("value"))

    scores = _run_message_passing(
        transitions,
        nodes.select("node", lit(uniform_score).alias("value")),
        num_nodes,
        update_scores,
        iterations,
    )
    return scores.join(nodes, "node").select(
        "node", col("value").alias("score"), "neighbours"
    )


def label_propagation(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign each `node` a `community` by label propagation. Links need numeric IDs and a `weight`.

    Updates are synchronous. Neighbours vote with their link's weight, and each node votes for its own
    community with its maximum link weight, which prevents pairs from oscillating. Ties go to
    the lowest community ID.
    """
    edges = symmetrize_edges(materialize(links), "weight")
    nodes, num_nodes = _aggregate_nodes(edges, F.max("weight").alias("weight"))
    votes = edges.unionByName(nodes.withColumn("source", col("node")))

    def update_labels(messages: DataFrame) -> DataFrame:
        vote_totals = messages.groupBy("node", "value").agg(
            F.sum("weight").alias("tally")
        )
        return vote_totals.groupBy("node").agg(
            min_by("value", struct(-col("tally"), "value")).alias("value")
        )

    initial_labels = nodes.select("node", col("node").alias("value"))
    return _run_message_passing(
        votes, initial_labels, num_nodes, update_labels, iterations
    ).withColumnRenamed("value", "community")


def _compose_component_mappings(mappings: list[Lookup]) -> DataFrame:
    """Compose node-to-component mappings in order. A `component` missing from a later mapping is left unchanged."""
    nodes = mappings[0].rows
    for mapping in mappings[1:]:
        joined = mapping.renamed("component", "next").onto(
            nodes, "component", how="left"
        )
        nodes = joined.select("node", coalesce("next", "component").alias("component"))
    return nodes


def _aggregate_nodes(edges: DataFrame, *agg_exprs: Column) -> tuple[DataFrame, int]:
    """Aggregate edges by node and return the result with the node count."""
    nodes = materialize(edges.groupBy("node").agg(*agg_exprs))
    return nodes, nodes.count()


def _run_message_passing(
    edges: DataFrame,
    values: DataFrame,
    num_nodes: int,
    update_fn: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Iteratively send each node's `value` along its edges and compute the next values with `update_fn`.

    If the values fit in a broadcast, the edges are partitioned by destination, cached and never reshuffled;
    no node can then have more edges than the broadcast has rows. Otherwise, both sides are shuffled.
    """
    value_bytes = num_nodes * _NODE_VALUE_BYTES
    if fits_broadcast(edges.sparkSession, value_bytes):
        edges = (
            repartition_for_expansion(
                edges, "node", size_bytes=edges.count() * _EDGE_BYTES
            )
            .sortWithinPartitions("node")
            .persist()
        )
    else:
        edges = materialize(edges)
    try:
        for iteration in range(1, iterations + 1):
            values = update_fn(
                edges.join(
                    prepare_join_side(values.toDF("source", "value"), value_bytes),
                    "source",
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                values = materialize(values)
    finally:
        edges.unpersist()
    return values
