"""Tests comparing named queries with their DuckDB reference SQL."""

import pytest

from presslens.plans.catalog import get_named_queries
from presslens.plans.sql import has_sql, load_sql
from tests.comparison import assert_matches_sql

QUERIES = get_named_queries()


def assert_query_matches_sql(spark, name: str, folder: str) -> None:
    assert assert_matches_sql(QUERIES[name](spark, folder), load_sql(name), folder) > 0


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(spark, odd_sample, name):
    assert_query_matches_sql(spark, name, odd_sample)


@pytest.mark.parametrize(
    "name", ["entity_postings", "pos_tags", "relation_triples", "entity_pair_search"]
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, odd_sample, without_broadcasts, name
):
    assert_query_matches_sql(spark, name, odd_sample)


@pytest.mark.parametrize(
    "name",
    ["postings_parse", "entity_timeline", "markup_strip", "token_table", "news_scan"],
)
def test_query_result_is_independent_of_time_zone_and_ansi_mode(
    spark, odd_sample, settings, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_query_matches_sql(spark, name, odd_sample)
