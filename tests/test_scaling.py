"""Tests that skew mitigation preserves results and that the main queries have the expected physical plans."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from presslens import scaling
from presslens.operators import annotation, grouping
from presslens.plans.catalog import get_named_queries
from presslens.plans.sql import load_sql
from presslens.sources import news, posting_files
from presslens.sources.tables import read_table
from tests import examples
from tests.comparison import assert_matches_sql, row_multiset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_tiled_join_bounds_hot_key_tile_size_and_matches_plain_join(spark):
    left = examples.create_df(
        spark,
        "key int, x int",
        [(0, x) for x in range(200)] + [(1, 0), (1, 0), (2, 0), (None, 0)],
    )
    right = examples.create_df(
        spark,
        "key int, y int",
        [(0, y) for y in range(90)] + [(1, 5), (3, 0), (None, 0)],
    )
    assert row_multiset(
        scaling.tiled_join(left, right, "key", tile_rows=10)
    ) == row_multiset(left.join(right, "key"))
    for tiled_df in scaling.assign_join_tiles(left, right, "key", tile_rows=10):
        assert max(row_multiset(tiled_df, "key", *scaling.TILE_KEY).values()) <= 25


def test_lookup_table_is_broadcast_only_within_size_limit(spark, settings, plan_of):
    settings(
        {
            scaling.BROADCAST_LIMIT_SETTING: "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return plan_of(
            spark.range(100).join(scaling.materialize_lookup(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, settings, without_broadcasts, how
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 5 > 0, 0, nullif(id, 5)) as key", "id"
    )
    lookup_df = spark.range(0, 20_000, 10).selectExpr("id as key", "-id as value")
    joined_df = scaling.Lookup(lookup_df).onto(skewed_df, "key", how=how)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 10_000


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_distributes_duplicate_rows_and_null_keys(
    spark, settings, without_broadcasts, hot_key
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(20_000, numPartitions=32).selectExpr(
        f"if(id % 5 > 0, {hot_key}, id) as key"
    )
    lookup_df = spark.range(0, 20_000, 10).selectExpr(
        "nullif(id, 10) as key", "-id as value"
    )
    joined_df = scaling.Lookup(lookup_df).onto(skewed_df, "key", how="left")
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(row_multiset(joined_df.select(spark_partition_id())).values()) < 10_000


def test_hot_entity_posting_list_is_split_into_bounded_segments(spark):
    postings = examples.table(
        spark, "posting_archive", [("A", i, "201601010000") for i in range(-50, 50)]
    )
    segments = scaling.materialize(
        grouping.build_posting_list_segments(postings, segment_entries=7)
    )
    assert max(row.articles for row in segments.collect()) <= 7
    expected_list = ",".join(f"201601010000:{i}" for i in range(-50, 50))
    assert row_multiset(grouping.merge_posting_list_segments(segments)) == Counter(
        [("A", 100, 100, expected_list)]
    )


@pytest.mark.parametrize(
    ("build", "name"),
    [
        (partial(grouping.daily_title_hashes, segment_bytes=24), "group_postings"),
        (
            partial(grouping.article_entity_lists, segment_entries=2),
            "article_entity_lists",
        ),
    ],
)
def test_small_segment_size_does_not_affect_aggregated_lists(
    spark, odd_sample, build, name
):
    assert_matches_sql(
        build(read_table(spark, odd_sample, "posting_archive")),
        load_sql(name),
        odd_sample,
    )


def test_heavily_duplicated_posting_respects_segment_size_limit(spark):
    postings = spark.range(10**6).selectExpr(
        "'A' as entity", "-2147483648 as title_hash", "'' as published"
    )
    segments = grouping.build_daily_hash_segments(
        postings, segment_bytes=100_000
    ).collect()
    assert max(len(row.title_hashes) for row in segments) <= 100_000
    assert (
        sum(row.postings for row in segments)
        == sum(row.title_hashes.count("-") for row in segments)
        == 10**6
    )


def test_indexing_scans_and_shuffles_once_without_python_udfs(
    spark, sample, indexer, plan_of
):
    plan = plan_of(indexer.postings(read_table(spark, sample, "articles")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning(article_id") == 1
    for unwanted in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "SortMergeJoin",
        "section",
        "url#",
    ):
        assert unwanted not in plan


def test_annotation_scans_and_shuffles_text_once(
    spark, sample, indexer, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(
        annotation.annotate_sentences(
            read_table(spark, sample, "articles"), indexer.tagger
        )
    )
    assert (
        plan.count("FileScan")
        == plan.count("- Exchange hashpartitioning(article_id")
        == 1
    )
    assert "SortMergeJoin" not in plan


def test_reject_handling_does_not_reparse_input(spark, sample, plan_of):
    assert "regexp_extract" not in plan_of(
        news.select_rejected_lines(read_table(spark, sample, "feed_lines"))
    )
    plan = plan_of(
        posting_files.count_records(read_table(spark, sample, "posting_lines"))
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_prefix_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    assert "StringStartsWith(entity,Or)" in plan_of(
        get_named_queries()["prefix_filter"](spark, sample)
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", col("id") > 10)
    assert "Partial" in plan_of(scaling.top_k(df, ["group"], ["id"], 3))
