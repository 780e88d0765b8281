"""Tests that two-term searches are exact and their cost does not scale with archive size times request count."""

from collections import Counter
from itertools import product

import pytest

from presslens.analytics import search
from presslens.scaling import BROADCAST_LIMIT_SETTING, TILE_ROWS
from tests import examples
from tests.comparison import row_multiset
from tests.execution import count_shuffled_rows


def test_term_hits_are_not_reshuffled_for_each_pair(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [(f"T{i % 40}", i // 2, "201601010000", 16801) for i in range(2000)]
    hits = examples.create_df(
        spark, "term string, title_hash int, published string, day long", rows
    )
    term_pairs = [(f"T{i}", f"T{j}") for i, j in product(range(40), repeat=2)]
    result_df = search._find_articles_with_both_terms(
        hits, examples.create_df(spark, "term string, second_term string", term_pairs)
    )
    assert len(result_df.collect()) == 4000
    assert count_shuffled_rows(result_df) <= len(rows)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_pair_search_counts_both_regular_and_long_articles(
    spark, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    terms = [f"T{i}" for i in range(TILE_ROWS + 9)]
    articles = {
        "201601010000": terms[:4],
        "201601010001": terms[2:],
        "201601020000": terms[3:9],
    }
    term_pairs = [*product([*terms[:10], "unknown"], repeat=2), *zip(terms, terms[1:])]
    postings = examples.table(
        spark,
        "posting_archive",
        [(term, 1, ts) for ts in articles for term in articles[ts] * 2],
    )
    requests = examples.table(
        spark, "search_requests", [(i, *pair) for i, pair in enumerate(term_pairs)]
    )

    expected = Counter()
    for request_id, (first_term, second_term) in enumerate(term_pairs):
        first_term_hits = [ts for ts in articles if first_term in articles[ts]]
        pair_hits = [ts for ts in first_term_hits if second_term in articles[ts]]
        expected[
            request_id,
            len(pair_hits),
            len(first_term_hits) - len(pair_hits),
            max(pair_hits, default=None),
        ] += 1
    assert row_multiset(search.entity_pair_search(postings, requests)) == expected
