"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from presslens.llm import queries, simhash
from presslens.llm.bk_tree import BkTree
from tests import brute_force
from tests.comparison import row_multiset, connect
from tests.examples import create_df
from tests.llm.texts import create_documents_df, random_prose, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_nearby_keys(count: int) -> np.ndarray:
    """Generate distinct 64-bit keys by repeatedly flipping a few bits of an earlier key."""
    rng = random.Random(0)
    keys = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(keys, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_all_keys_within_radius(radius):
    keys = generate_nearby_keys(300)
    actual = BkTree.build(keys[::2]).search(keys, radius)
    expected = [
        (probe, key)
        for probe in keys
        for key in keys[::2]
        if int(probe ^ key).bit_count() <= radius
    ]
    assert Counter(zip(*actual)) == Counter(expected)


@pytest.mark.parametrize(("radius", "tree_size"), [(2, 2048), (2, 8), (3, 30)])
def test_connected_components_match_all_pairs_even_with_oversized_shards(
    spark, radius, tree_size
):
    keys = generate_nearby_keys(400).view(np.int64).tolist()
    edges = simhash.link_fingerprints(
        create_df(spark, "fingerprint bigint", [(key,) for key in keys]),
        radius,
        tree_size,
    )
    pairs = [
        (a, b)
        for a, b in combinations(keys, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert brute_force.components(keys, edges.collect()) == brute_force.components(
        keys, pairs
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample"])
def test_near_duplicate_groups_match_brute_force(spark, request, corpus):
    tables_dir = request.getfixturevalue(corpus)
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in connect(tables_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = brute_force.components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert row_multiset(queries.near_duplicates(spark, tables_dir)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    text, other_text, null_id_text = (random_prose(rng, 5000) for _ in range(3))
    rows = [
        (4, text),
        (4, text),
        (7, f"{text.upper()} more"),
        (None, text),
        (4, other_text),
        (None, null_id_text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, [*rows, (8, " "), (9, None)])
    )
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(4, text), (4, other_text), (None, null_id_text), (8, " ")]
    )


def test_deduplication_uses_single_scan_when_rows_are_unique(spark, odd_corpus, capsys):
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    representatives_df = queries.near_duplicates(spark, odd_corpus).filter(
        "doc_id = component_id"
    )
    assert row_multiset(deduplicated_df, "doc_id") == row_multiset(
        representatives_df, "doc_id"
    )
