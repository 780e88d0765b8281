"""Approximate nearest neighbours of entities by cosine similarity, using NN-Descent (Dong, Charikar and Li, 2011).

The initial k-NN graph links vectors that sort close together by random-hyperplane hash. Each iteration then runs a
local join over every node's current neighbours and reverse neighbours. Candidate groups are bounded in size, so the
cost per vector stays nearly constant as the data grows. Identical vectors are deduplicated before the search.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from presslens.models.vectors import compute_entity_vectors
from presslens.operators.archive import (
    count_articles_per_entity,
    distinct_entity_articles,
)
from presslens.scaling import (
    Lookup,
    materialize,
    materialize_as_table,
    get_shuffle_partitions,
    repartition_for_expansion,
    top_k,
)
from presslens.workers import map_batches

# Graph initialisation: the number of random sort orders, and of consecutive vectors per block.
_ORDERS, _BLOCK_VECTORS = 4, 96

# Lower than any cosine similarity.
_NO_THRESHOLD = -2.0

_CANDIDATE_GROUPS_PER_BATCH = 1024
_EDGES_SCHEMA = "node bigint, other bigint, similarity double"


def embed_entities(
    postings: DataFrame, dimensions: int = 50, min_articles: int = 5, smoothing: int = 1
) -> DataFrame:
    """Compute a `vector` for each `entity` that occurs in enough articles to have meaningful co-occurrences."""
    entity_articles = materialize(distinct_entity_articles(postings))
    eligible_entities = Lookup(
        count_articles_per_entity(entity_articles).filter(
            col("articles") >= min_articles
        )
    )
    return compute_entity_vectors(
        eligible_entities.onto(entity_articles, "entity", how="semi"),
        dimensions,
        smoothing,
    )


def find_nearest_neighbours(
    vectors: DataFrame, k: int = 5, candidate_factor: int = 4, tolerance: float = 0.1
) -> DataFrame:
    """Return each entity's `k` nearest neighbours (all other entities if fewer), with `rank` and exact `similarity`.

    The search keeps `k * candidate_factor` candidates per node and stops once an iteration changes at most a
    `tolerance` fraction of the top-k edges. Both settings affect only recall, never the number of rows per entity.
    """
    # Among entities with identical vectors, only the first k + 1 can appear as a nearest neighbour.
    entities_by_vector = (
        top_k(vectors, ["vector"], ["entity"], k + 1)
        .groupBy("vector")
        .agg(collect_list("entity").alias("names"))
    )
    points = materialize_as_table(
        entities_by_vector.withColumn("node", monotonically_increasing_id())
    )
    edges = _run_nn_descent(
        points.select("node", "vector"), k, k * candidate_factor, tolerance
    )

    self_loops = points.select(
        "node", col("node").alias("other"), lit(1.0).alias("similarity")
    )
    neighbour_names = points.select(col("node").alias("other"), "names")
    candidates = (
        edges.union(self_loops)
        .join(neighbour_names, "other")
        .withColumn("neighbour", explode("names"))
    )
    closest_first = [desc("similarity"), "neighbour"]
    top_candidates = top_k(candidates, ["node"], closest_first, k + 1).join(
        points.select("node", "vector"), "node"
    )
    matches = vectors.join(
        top_candidates.select("vector", "neighbour", "similarity"), "vector"
    ).filter("entity != neighbour")
    return top_k(matches, ["entity"], closest_first, k).select(
        "entity", "rank", "neighbour", "similarity"
    )


def _run_nn_descent(
    points: DataFrame, k: int, max_candidates: int, tolerance: float
) -> DataFrame:
    """Return the top `k` edges of each `node`.

    An edge is flagged `new` for only one iteration, since pairs of old neighbours have already been compared.
    """

    def keep_top_edges(edges: DataFrame) -> DataFrame:
        deduplicated = (
            repartition_for_expansion(edges, "node")
            .groupBy("node", "other")
            .agg(F.max("similarity").alias("similarity"), F.min("new").alias("new"))
        )
        return materialize_as_table(
            top_k(deduplicated, ["node"], [desc("similarity"), "other"], max_candidates)
        )

    edges = keep_top_edges(
        _init_knn_graph(points, k, max_candidates).withColumn("new", lit(True))
    )
    while True:
        candidate_edges = _run_local_joins(
            _build_candidate_groups(edges, points, max_candidates), max_candidates
        ).withColumn("new", lit(True))
        edges = keep_top_edges(
            candidate_edges.unionByName(
                edges.drop("rank").withColumn("new", lit(False))
            )
        )
        knn_edges = edges.filter(col("rank") <= k)
        num_changed, num_edges = knn_edges.agg(count_if("new"), count("*")).first()
        if num_changed <= tolerance * num_edges:
            return knn_edges.select("node", "other", "similarity")


def _init_knn_graph(points: DataFrame, k: int, max_candidates: int) -> DataFrame:
    """Build the initial edges within blocks of similar vectors.

    The same k + 1 anchor nodes are added to every block, so that each node gets enough neighbours.
    """
    anchors = points.orderBy("node").limit(k + 1).toArrow()
    if not len(anchors):
        return points.selectExpr("node", "node as other", "0d as similarity")
    anchor_nodes = anchors["node"].to_numpy()
    anchor_vectors = _to_matrix(anchors["vector"].combine_chunks())
    hyperplanes = np.random.default_rng(0).normal(
        size=(anchor_vectors.shape[1], _ORDERS * 32)
    )

    @arrow_udf("array<int>")
    def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
        signs = vectors.flatten().to_numpy().reshape(len(vectors), -1) @ hyperplanes > 0
        return pa.array(
            np.packbits(signs, axis=1).view(">i4").tolist(), pa.list_(pa.int32())
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.append(batch["node"].to_numpy(), anchor_nodes)
            batch_idx, anchor_idx = np.split(np.arange(len(nodes)), [len(batch)])
            blocks = (
                np.append(block, anchor_idx)
                for block in np.array_split(
                    batch_idx, -(-len(batch_idx) // _BLOCK_VECTORS)
                )
            )
            vectors = np.vstack([_to_matrix(batch["vector"]), anchor_vectors])
            yield _score_candidate_groups(
                nodes,
                vectors,
                np.full(len(nodes), _NO_THRESHOLD),
                blocks,
                max_candidates,
            )

    hashed_points = materialize(
        points.select(
            "*", posexplode(compute_lsh_codes("vector")).alias("order", "code")
        )
    )
    sort_cols = "order", "code", "node"
    sorted_points = hashed_points.repartitionByRange(
        get_shuffle_partitions(points.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(sorted_points, score_partition, _EDGES_SCHEMA)


def _build_candidate_groups(
    edges: DataFrame, points: DataFrame, max_candidates: int
) -> DataFrame:
    """Build one group per `host` node with a new edge: its neighbours and up to `max_candidates` reverse neighbours.

    Each entry in `members` carries the similarity threshold (`bar`) an edge must exceed to enter its candidate list.
    """
    forward_edges = edges.selectExpr("node as host", "other as node", "new")
    reverse_edges = top_k(
        edges.withColumnRenamed("rank", "place"),
        ["other"],
        ["place", "node"],
        max_candidates,
    )
    members = forward_edges.union(reverse_edges.select("other", "node", "new"))
    thresholds = edges.filter(col("rank") == max_candidates).selectExpr(
        "node", "similarity as bar"
    )
    enriched_members = Lookup(
        points.join(thresholds, "node", "left").fillna({"bar": _NO_THRESHOLD})
    ).onto(members, "node")
    groups = repartition_for_expansion(enriched_members, "host").groupBy("host")
    member_list = collect_list(struct("node", "vector", "bar")).alias("members")
    return groups.agg(member_list, F.max("new").alias("new")).filter("new")


def _run_local_joins(candidate_groups: DataFrame, max_candidates: int) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CANDIDATE_GROUPS_PER_BATCH):
                member_lists = batch["members"][
                    start : start + _CANDIDATE_GROUPS_PER_BATCH
                ]
                nodes, vectors, thresholds = member_lists.flatten().flatten()
                nodes = nodes.to_numpy()
                offsets = np.append(0, member_lists.value_lengths().to_numpy().cumsum())
                groups = starmap(np.arange, pairwise(offsets))
                yield _score_candidate_groups(
                    nodes,
                    _to_matrix(vectors),
                    thresholds.to_numpy(),
                    groups,
                    max_candidates,
                )

    return map_batches(candidate_groups, score_partition, _EDGES_SCHEMA)


def _score_candidate_groups(
    nodes: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray,
    groups: Iterable[np.ndarray],
    max_candidates: int,
) -> pa.RecordBatch:
    """Return each node's top `max_candidates` edges above its threshold. Each group is an array of row indices."""
    squared_norms = (vectors * vectors).sum(axis=1)
    edge_chunks = []
    for group in groups:
        rows = group[np.unique(nodes[group], return_index=True)[1]]
        cosines = (
            vectors[rows]
            @ vectors[rows].T
            / np.sqrt(np.outer(squared_norms[rows], squared_norms[rows]))
        )
        np.fill_diagonal(cosines, -np.inf)
        left, right = np.nonzero(cosines > thresholds[rows, None])
        edge_chunks.append(
            (nodes[rows[left]], nodes[rows[right]], cosines[left, right])
        )
    edges = pa.table(
        list(map(np.concatenate, zip(*edge_chunks))), ["node", "other", "similarity"]
    )
    distinct_edges = edges.group_by(["node", "other"], use_threads=False).aggregate(
        [("similarity", "max")]
    )
    node, other, similarity = (
        distinct_edges[name].to_numpy() for name in ("node", "other", "similarity_max")
    )
    order = np.lexsort((-similarity, node))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(node[order], node[order])
        < max_candidates
    ]
    return pa.record_batch(
        {
            "node": node[top_idx],
            "other": other[top_idx],
            "similarity": similarity[top_idx],
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
