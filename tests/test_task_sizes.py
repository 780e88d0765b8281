"""Tests that partition counts scale with the input, bounding task size without changing results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from presslens.analytics import network
from presslens.models import choices
from presslens.models.coreference import CoreferenceResolver
from presslens.operators import graph
from presslens.operators.annotation import annotate_sentences
from presslens.operators.cooccurrence import count_shared_articles
from presslens.operators.grammar import with_inference_polarity
from presslens.operators.tokens import (
    repartition_by_sentence,
    explode_tokens,
    extract_sentences,
)
from presslens.scaling import TASK_BYTES_SETTING
from tests import examples
from tests.comparison import row_multiset
from tests.execution import get_shuffle_partition_counts


@pytest.fixture(autouse=True)
def small_tasks(settings) -> None:
    """Size each task to hold the tokens of one article from `news`."""
    settings({TASK_BYTES_SETTING: "3200"})


def news(spark, count: int):
    """Create `count` articles of 100 bytes each."""
    return examples.articles(spark, *[(None, None, "Sie baut nicht mehr " * 5)] * count)


@pytest.mark.parametrize("count", [10, 30])
def test_polarity_token_sort_has_bounded_task_size(spark, count):
    tokens = explode_tokens(
        repartition_by_sentence(extract_sentences(news(spark, count)))
    )
    polarity_df = with_inference_polarity(tokens.withColumn("tag", lit("VERB")))
    assert get_shuffle_partition_counts(polarity_df, "article_id") == [count]
    assert row_multiset(polarity_df, "polarity") == Counter(
        {("down",): 15 * count, ("up",): 5 * count}
    )


@pytest.mark.parametrize("count", [10, 30])
def test_every_coreference_stage_has_bounded_task_size(spark, indexer, count):
    model = choices.ChoiceModel((), ("O",), np.zeros((2, 1), np.float32))
    pos_lookup = broadcast(
        examples.create_df(
            spark, "basis string, clue string, tag string", [("default", "", "X")]
        )
    )
    resolver = CoreferenceResolver(indexer.tagger, pos_lookup, model, model, model)
    assert (
        get_shuffle_partition_counts(resolver.resolve(news(spark, count)), "article_id")
        == [count] * 3
    )


@pytest.mark.parametrize("lot", ["xxhash64(id)", "id"])
def test_bottom_k_sample_returns_smallest_keys_regardless_of_distribution(spark, lot):
    keys_df = spark.range(1000).selectExpr(f"{lot} as lot")
    assert (
        choices._sample_bottom_k(keys_df, 50)["lot"].to_pylist()
        == sorted(row.lot for row in keys_df.collect())[:50]
    )


def test_graph_message_passing_has_bounded_task_size(spark):
    edges = spark.range(500).selectExpr("id as source", "id as node")

    def update(messages):
        return messages.select("node", spark_partition_id().alias("value"))

    assert (
        len(
            row_multiset(
                graph._run_message_passing(
                    edges, edges.toDF("node", "value"), 500, update, 1
                ),
                "value",
            )
        )
        == 20
    )


@pytest.mark.parametrize("count", [10, 30])
def test_annotation_has_bounded_task_size(spark, indexer, count):
    annotated_df = annotate_sentences(news(spark, count), indexer.tagger)
    assert set(get_shuffle_partition_counts(annotated_df, "article_id")) == {count}
    assert row_multiset(annotated_df, "words") == Counter(
        {(("Sie baut nicht mehr " * 5).strip(),): count}
    )


def test_related_entity_ranking_has_bounded_task_size(spark):
    rows = [(f"E{i:02}", article, None) for i in range(25) for article in range(2)]
    related_df = network.related_entities(
        network.EntityNetwork.of(examples.table(spark, "posting_archive", rows)), k=1
    )
    assert get_shuffle_partition_counts(related_df, "source") == [24]
    assert row_multiset(related_df, "related", "similarity") == Counter(
        {("E00", 1.0): 24, ("E01", 1.0): 1}
    )


def test_pair_counting_has_bounded_task_size_and_preaggregates_hot_pairs(spark):
    articles = [range(30)] * 2 + [range(2)] * 130
    article_counts = Counter(node for nodes in articles for node in nodes)
    rows = [
        (article_id, node, article_counts[node])
        for article_id, nodes in enumerate(articles)
        for node in nodes
    ]
    pair_counts = count_shared_articles(
        examples.create_df(spark, "article int, node long, articles long", rows)
    )
    assert max(get_shuffle_partition_counts(pair_counts, "a")) == 20
    expected = Counter(pair for nodes in articles for pair in combinations(nodes, 2))
    assert row_multiset(pair_counts, "a", "b", "shared") == Counter(
        (*pair, shared_count) for pair, shared_count in expected.items()
    )
