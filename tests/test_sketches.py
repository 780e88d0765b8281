"""Tests comparing sketch-based estimates with exact counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from presslens.analytics import sketches
from presslens.operators.archive import count_copies
from presslens.plans.index import queries
from tests import brute_force, examples
from tests.comparison import connect


@pytest.fixture(params=["sample", "odd_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(folder) -> list[tuple]:
    return connect(folder).sql("select * from posting_archive").fetchall()


def test_entity_reach(spark, folder, rows):
    estimates = queries.approx_entity_reach(spark, folder).collect()
    exact = brute_force.articles_by_entity(rows)
    assert {row.entity: row.postings for row in estimates} == Counter(
        entity for entity, *_ in rows
    )
    assert all(
        row.articles == pytest.approx(len(exact[row.entity]), rel=0.05, abs=1)
        for row in estimates
    )


def test_vocabulary_rollup(spark, folder, rows):
    entities_by_period = defaultdict(list)
    for entity, _, published in rows:
        if brute_force.parse_published_time(published):
            for period in [
                ("day", published[:8]),
                ("month", published[:6]),
                ("all", "all"),
            ]:
                entities_by_period[period].append(entity)

    estimates = {
        (row.level, row.period): row
        for row in queries.approx_vocabulary_rollup(spark, folder).collect()
    }
    assert estimates.keys() == entities_by_period.keys()
    for period, entities in entities_by_period.items():
        assert estimates[period].postings == len(entities)
        assert estimates[period].entities == pytest.approx(
            len(set(entities)), rel=0.05, abs=2
        )


def assert_heavy_hitters(estimates: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_entities = {row.entity for row in estimates}
    assert len(reported_entities) == len(estimates)
    assert {
        entity for entity, count in exact_counts.items() if count >= total / 500
    } <= reported_entities
    for row in estimates:
        assert row.total == total
        assert exact_counts[row.entity] >= total / 1000
        assert abs(row.postings - exact_counts[row.entity]) <= total / 1000


def test_heavy_hitters(spark, folder, rows):
    assert_heavy_hitters(
        queries.approx_heavy_entities(spark, folder).collect(),
        Counter(entity for entity, *_ in rows),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    entity = (
        when(row_id % 500 < 3, row_id % 500)
        .when(row_id % 1100 == 7, -1)
        .otherwise(row_id + 500)
    )
    postings = spark.range(200_000).select(
        entity.cast("string").alias("entity"),
        lit(0).alias("title_hash"),
        lit("").alias("published"),
    )
    exact_counts = Counter(postings.toArrow()["entity"].to_pylist())
    assert_heavy_hitters(sketches.find_heavy_hitters(postings).collect(), exact_counts)
    assert_heavy_hitters(
        sketches.find_heavy_hitters(count_copies(postings)).collect(), exact_counts
    )


def test_article_size_quantiles(spark, folder, rows):
    sizes = defaultdict(list)
    for (_, published), size in Counter(row[1:] for row in rows).items():
        sizes[
            published[:6] if brute_force.parse_published_time(published) else "unknown"
        ].append(size)

    estimates = queries.approx_posting_quantiles(spark, folder).collect()
    assert sorted((row.month, row.percent) for row in estimates) == sorted(
        (m, p) for m in sizes for p in (50, 90, 99)
    )
    for month, percentile, article_count, quantile_value in estimates:
        assert article_count == len(sizes[month])
        assert (
            100 * sum(size < quantile_value for size in sizes[month])
            <= (percentile + 0.5) * article_count
        )
        assert (
            100 * sum(size <= quantile_value for size in sizes[month])
            >= (percentile - 0.5) * article_count
        )


def test_empty_index_has_no_heavy_hitters_or_vocabulary(spark):
    empty_df = examples.table(spark, "posting_archive", [])
    assert sketches.find_heavy_hitters(empty_df).collect() == []
    assert sketches.roll_up_vocabulary(
        sketches.build_daily_vocabulary_sketches(empty_df)
    ).collect() == [("all", "all", 0, 0)]
