"""Tests comparing graph algorithms and similarity searches with brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from presslens.analytics import lexicon as lexicons
from presslens.analytics import near_duplicates, network, stories
from presslens.operators import cooccurrence
from presslens.operators.graph import connected_components
from presslens.plans.sql import load_sql
from presslens.scaling import tiled_join
from presslens.sources.tables import read_table
from tests import brute_force, examples
from tests.comparison import row_multiset, connect


def timestamp_at_offset(offset_minutes: int) -> str:
    return (datetime(2016, 2, 20) + timedelta(minutes=offset_minutes)).strftime(
        "%Y%m%d%H%M"
    )


@pytest.fixture(scope="module")
def rows(odd_sample) -> list[tuple]:
    """Return the `odd_sample` postings plus near-threshold stories, many near-duplicates and a few large articles."""
    rng = random.Random(3)
    articles = []
    for story_id in range(12):
        entities = [f"S{story_id}-{i}" for i in range(rng.randint(7, 24))]
        for _ in range(8):
            sampled_entities = rng.sample(
                entities, rng.randint(len(entities) // 2, len(entities))
            )
            articles.append(
                (
                    ["Überall", *sampled_entities],
                    timestamp_at_offset(rng.choice([0, 1, 4320, 4321, 8641, 20_000])),
                )
            )
    for duplicate_idx in range(90):
        entities = (
            [f"K{i}" for i in range(12)]
            if duplicate_idx % 9
            else [f"K{i}" for i in range(8, 22)]
        )
        extra_entities = [
            f"X{rng.randrange(30)}" for _ in range(rng.choice([0, 0, 2, 9, 13]))
        ]
        articles.append(
            (
                entities + extra_entities,
                timestamp_at_offset(rng.choice([0, 3000, 7320, 15_000])),
            )
        )
    for start, published in [
        (0, timestamp_at_offset(0)),
        (20, timestamp_at_offset(9)),
        (25, None),
        (110, timestamp_at_offset(5)),
        (0, timestamp_at_offset(30_000)),
    ]:
        articles.append(
            (
                [f"H{i}" for i in range(start, start + 100)] + ["Überall", "K1"],
                published,
            )
        )

    sample_rows = connect(odd_sample).sql("select * from posting_archive").fetchall()
    return sample_rows + [
        (entity, 100 + i, published)
        for i, (entities, published) in enumerate(articles)
        for entity in entities
    ]


@pytest.fixture(scope="module")
def postings(spark, rows):
    return examples.table(spark, "posting_archive", rows)


@pytest.fixture(scope="module")
def entity_network(postings):
    return network.EntityNetwork.of(postings)


def test_connected_components_handles_long_chain_star_and_loops(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(-1, -1), (5, 4), (4, 5)]
    )
    actual = dict(
        connected_components(
            examples.create_df(spark, "a long, b long", edges)
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert len(set(actual.values())) == 3
    assert all(component in expected[node] for node, component in actual.items())


@pytest.mark.parametrize("long_article", [4, 40])
def test_cooccurrence_is_exact_regardless_of_long_article_threshold(
    postings, rows, long_article
):
    pairs = network.compute_cooccurrence(
        network.EntityNetwork.of(postings, long_article)
    )
    expected = [
        (*pair, shared_count)
        for pair, shared_count in brute_force.shared_counts(rows).items()
    ]
    assert row_multiset(pairs, "entity_a", "entity_b", "shared") == Counter(expected)


def test_many_long_articles_do_not_cause_join_explosion(spark, monkeypatch):
    def tiled_join_spy(*args):
        joined_df = tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    monkeypatch.setattr(cooccurrence, "tiled_join", tiled_join_spy)
    entity_lists = [
        [f"A{i // 2}", f"B{i // 2}", *(f"E{i}-{n}" for n in range(100))]
        for i in range(200)
    ]
    entity_lists += [[entity] for entities in entity_lists for entity in entities[2:]]
    rows = [
        (entity, i, None)
        for i, entities in enumerate(entity_lists)
        for entity in entities
    ]
    pairs = network.compute_cooccurrence(
        network.EntityNetwork.of(examples.table(spark, "posting_archive", rows), 50)
    )
    assert row_multiset(pairs, "entity_a", "entity_b", "shared") == Counter(
        (f"A{n}", f"B{n}", 2) for n in range(100)
    )
    assert 0 < sum(join_row_counts) < len(rows)


def test_pagerank(entity_network, rows):
    actual = network.compute_entity_pagerank(entity_network).collect()
    assert {row.entity: row.score for row in actual} == pytest.approx(
        brute_force.pagerank(rows), rel=1e-9
    )
    adjacency = brute_force.neighbourhoods(brute_force.shared_counts(rows))
    assert all(row.neighbours == len(adjacency[row.entity]) for row in actual)


def test_communities(entity_network, rows):
    assert row_multiset(
        network.detect_entity_communities(entity_network)
    ) == brute_force.communities(rows)


def test_communities_without_broadcast_joins(postings, rows, without_broadcasts):
    assert row_multiset(
        network.detect_entity_communities(network.EntityNetwork.of(postings))
    ) == brute_force.communities(rows)


def test_name_variant_groups(postings, rows):
    assert row_multiset(
        network.group_name_variants(postings, long_article=20)
    ) == brute_force.variant_groups(rows)


@pytest.mark.parametrize(
    "limits", [{}, {"crowd": 3, "slice_entities": 16}], ids=["roomy", "crowded"]
)
def test_story_threads(postings, rows, limits):
    assert row_multiset(
        stories.assign_story_threads(postings, **limits)
    ) == brute_force.story_threads(rows)


def test_related_articles_have_no_false_positives_and_high_recall(postings, rows):
    actual = row_multiset(
        near_duplicates.find_related_articles(postings, slice_entities=16)
    )
    expected = brute_force.related_articles(rows)
    assert set(actual.values()) == {1}
    assert actual.keys() <= expected
    assert len(actual) >= 0.95 * len(expected) > 100


def test_labels_propagate_across_conjunctions(spark, odd_sample):
    run_sql = connect(odd_sample).sql
    pairs = run_sql(rf"""
        SELECT lag(token) OVER w AS a, lead(token) OVER w AS b FROM ({load_sql("token_table")})
        WINDOW w AS (PARTITION BY article_id, sent_idx ORDER BY tok_idx)
        QUALIFY token = 'und' AND a <> b AND regexp_matches(a, '^\p{{Lu}}') AND regexp_matches(b, '^\p{{Lu}}')
        """).fetchall()
    chain = [
        ("Mira", "Eins"),
        ("Eins", "Zwei"),
        ("Zwei", "Drei"),
        ("Jonas", "Beide"),
        ("Beide", "Velmar"),
    ]
    chain_article = examples.articles(
        spark, (None, None, ", ".join(f"{a} und {b}" for a, b in chain))
    )
    articles = read_table(spark, odd_sample, "articles").union(chain_article)

    actual = row_multiset(
        lexicons.bootstrap_lexicon(
            articles, read_table(spark, odd_sample, "entity_lexicon")
        )
    )
    assert actual == brute_force.propagate_labels(
        pairs + chain, dict(run_sql(load_sql("lexicon_labels")).fetchall())
    )
    assert {("Drei", "PERSON", 3, 1), ("Beide", "LOCATION", 1, 2)} <= actual.keys()
