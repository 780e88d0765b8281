"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

The 64 bits are split into radius + 2 blocks. Two fingerprints within the Hamming radius match on at least two
blocks, so each pair of blocks is used as a shard key and a fingerprint is only queried in its own shards.
Each shard has one size-bounded tree, which is queried with the shard's fingerprints. An oversized shard is split
into several trees, which are broadcast to its other parts after a size check. The search has no false negatives.
"""

import string
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from presslens.llm.batches import RaggedArray, map_texts, split_words, expand_ranges
from presslens.llm.bk_tree import BkTree
from presslens.llm.corpus import document_key, join_decisions
from presslens.operators.graph import connected_components
from presslens.scaling import (
    Lookup,
    materialize_lookup,
    materialize_as_table,
    repartition_for_expansion,
)
from presslens.workers import map_batches

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
TREE_SIZE = 2048

_LOWER_CASE_AND_SPACES = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased first. A text shorter than `shingle_words` is treated as a single shingle,
    and a text with no words has fingerprint 0.
    """
    words, text_offsets = split_words(texts, _LOWER_CASE_AND_SPACES)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, word_idx = expand_ranges(text_offsets[:-1], shingle_counts)
    starts = words.bounds[word_idx]
    stops = (
        words.bounds[np.minimum(word_idx + shingle_words, text_offsets[text_idx + 1])]
        - 1
    )
    data = words.values.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(data[a:b], SEED)
            for a, b in zip(starts.tolist(), stops.tolist())
        ],
        "<u8",
    )

    byte_counts = (
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in byte_counts]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance` bits.

    Each tree search emits fewer edges than it has fingerprints, regardless of how many pairs match.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must lie between 0 and 62")
    trees = materialize_as_table(
        _build_bk_trees(distinct_fingerprints, max_distance, tree_size)
    )
    split_shards = trees.filter("parts > 1")
    probe_sets = split_shards.select(
        "shard", col("part").alias("own_part"), col("keys").alias("probes")
    )
    cross_part = probe_sets.join(materialize_lookup(split_shards), "shard").filter(
        "part < own_part"
    )
    searches = trees.selectExpr("keys", "edges", "keys as probes").union(
        cross_part.select("keys", "edges", "probes")
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, edges, probes in zip(*batch.columns):
                tree = BkTree(
                    np.frombuffer(keys.as_py(), np.uint64),
                    np.frombuffer(edges.as_py(), np.int32),
                )
                src, dst = _to_star_edges(
                    *tree.search(np.frombuffer(probes.as_py(), np.uint64), max_distance)
                )
                if len(src):
                    yield pa.record_batch(
                        {"a": src.view(np.int64), "b": dst.view(np.int64)}
                    )

    return map_batches(
        repartition_for_expansion(searches), search_trees, "a bigint, b bigint"
    ).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed integer) and `component_id` for each input row.

    `component_id` is the smallest document ID reachable through fingerprints within `max_distance` bits of each
    other. It is null only if every ID in the component is null. Null, empty and blank texts have fingerprint 0
    and are matched like any other text.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first document in each `near_duplicates` group, preserving all input columns.

    If several rows share that document's ID and text, an arbitrary one is kept. Only this case requires an
    extra scan of the texts.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    row_counts = grouped.groupBy("document", "first").agg(count("*").alias("rows"))
    duplicates = row_counts.selectExpr(
        "document", "document = first as stays", "rows"
    ).filter("rows > 1 or not stays")
    duplicates = materialize_as_table(duplicates)
    join_key = document_key(id_col, text_col)
    if duplicates.filter("stays").isEmpty():
        return join_decisions(docs, join_key, duplicates.select("document"), "anti")[0]

    joined, decision_col = join_decisions(docs, join_key, duplicates, "left")
    deduplicated = joined.filter(col(decision_col)["stays"]).dropDuplicates(
        [decision_col]
    )
    return (
        joined.filter(col(decision_col).isNull()).union(deduplicated).drop(decision_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `document` key, its `fingerprint`, and the smallest key in its group as `first`."""
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), col(text_col).alias("text")
    )
    fingerprints = materialize_as_table(
        map_texts(
            texts,
            lambda batch: {"fingerprint": compute_fingerprints(batch, shingle_words)},
            "fingerprint bigint",
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    labelled = Lookup(components.toDF("fingerprint", "component")).onto(
        fingerprints, "fingerprint", how="left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))

    groups = labelled.groupBy("component").agg(
        F.min("document").alias("first"), count("*").alias("rows")
    )
    grouped = Lookup(groups.filter("rows > 1")).onto(labelled, "component", how="left")
    return grouped.select(
        "document", "fingerprint", coalesce("first", "document").alias("first")
    )


def _build_bk_trees(
    distinct_fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree: `shard`, `part` index, number of `parts`, and serialized `keys` and `edges`."""
    bit_offsets = [
        64 * block // (max_distance + 2) for block in range(max_distance + 3)
    ]
    block_masks = [2**high - 2**low for low, high in pairwise(bit_offsets)]
    masks = (
        np.array(
            [left | right for left, right in combinations(block_masks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )

    distinct_fingerprints = materialize_as_table(distinct_fingerprints)
    num_shards = (
        2 * len(masks) * distinct_fingerprints.count() // tree_size + 1
    )  # Target a 50% load factor.
    shard_hashes = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]
    shard_ids = array_distinct(
        F.array(*(pmod(shard_hash, lit(num_shards)) for shard_hash in shard_hashes))
    )
    members = distinct_fingerprints.select(
        "fingerprint", explode(shard_ids).alias("shard")
    )

    part_counts = members.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    members = members.join(
        materialize_lookup(part_counts.filter("parts > 1")), "shard", "left"
    ).fillna({"parts": 1})
    parts = members.groupBy(
        "shard", pmod(xxhash64("fingerprint"), "parts").alias("part"), "parts"
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = RaggedArray.from_lists(batch["members"])
            trees = [
                BkTree.build(values[start:stop].view(np.uint64))
                for start, stop in pairwise(offsets)
            ]
            keys, edges = (
                pa.array([array.tobytes() for array in arrays], pa.binary())
                for arrays in zip(*trees)
            )
            yield batch.drop_columns("members").append_column(
                "keys", keys
            ).append_column("edges", edges)

    schema = "shard bigint, part bigint, parts bigint, keys binary, edges binary"
    return map_batches(
        parts.agg(collect_list("fingerprint").alias("members")), build_trees, schema
    )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one search's edges to a single edge from each fingerprint to the minimum of its connected component."""
    nodes, endpoints = np.unique(
        np.stack([src, dst])[:, src != dst], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any() or (
        roots != roots[roots]
    ).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
