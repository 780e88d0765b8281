"""Approximate aggregations using bounded-size sketches, built map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    stack,
    substring,
    xxhash64,
)

from presslens.functions.records import ARTICLE_KEY
from presslens.functions.times import (
    PERIOD_DIGITS,
    UNKNOWN_PERIOD,
    published_day,
    published_month,
)
from presslens.operators.archive import posting_count
from presslens.scaling import with_column_no_pushdown

# 2^14 registers give a 0.8% standard error in 16 KB, and use far less memory at low cardinalities.
HLL_LOG_REGISTERS = 14

# Parallelism of the first merge stage for the frequent-items sketches.
_MERGE_GROUPS = 256


def estimate_entity_reach(postings: DataFrame) -> DataFrame:
    """Return the exact `postings` count and approximate distinct `articles` count per entity."""
    article_sketch = hll_sketch_agg(xxhash64(*ARTICLE_KEY), HLL_LOG_REGISTERS)
    return postings.groupBy("entity").agg(
        posting_count(postings).alias("postings"),
        hll_sketch_estimate(article_sketch).alias("articles"),
    )


def build_daily_vocabulary_sketches(postings: DataFrame) -> DataFrame:
    """Return the posting count and a mergeable HLL `sketch` of entities per `day`, skipping invalid dates."""
    return (
        with_column_no_pushdown(postings, "day", published_day(col("published")))
        .filter(col("day") != UNKNOWN_PERIOD)
        .groupBy("day")
        .agg(
            posting_count(postings).alias("postings"),
            hll_sketch_agg(xxhash64("entity"), HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def roll_up_vocabulary(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into `postings` and approximate distinct `entities` by day, by month and overall."""
    metrics = (
        coalesce(F.sum("postings"), lit(0)).alias("postings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("entities"),
    )
    periods = stack(
        lit(2),
        lit("day"),
        "day",
        lit("month"),
        substring("day", 1, PERIOD_DIGITS["month"]),
    )
    by_period = daily_sketches.select(
        periods.alias("level", "period"), "postings", "sketch"
    )
    overall = daily_sketches.agg(
        lit("all").alias("level"), lit("all").alias("period"), *metrics
    )
    return by_period.groupBy("level", "period").agg(*metrics).unionByName(overall)


def find_heavy_hitters(postings: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return entities with at least 1/`inverse_support` of all postings, with estimated counts and the `total`.

    There are no false negatives, and no entity below half the minimum support is reported: the estimation
    error is under a quarter of the minimum support, and the cutoff is at three quarters of it.
    """
    if "copies" in postings.columns:
        # The sketch doesn't support weights, so aggregate a compacted index exactly.
        counts = postings.groupBy("entity").agg(F.sum("copies").alias("postings"))
        counts = counts.withColumn("total", postings.agg(F.sum("copies")).scalar())
    else:
        counts = _estimate_frequent_entities(
            postings, tracked=16 * inverse_support, reported=2 * inverse_support
        )
    return counts.filter(col("postings") >= 0.75 * col("total") / inverse_support)


def estimate_article_size_quantiles(
    postings: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate monthly percentiles of postings per article, with a relative rank error of 1/`accuracy`."""
    sizes = postings.groupBy(*ARTICLE_KEY).agg(posting_count(postings).alias("size"))
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        sizes.groupBy(published_month(col("published")).alias("month"))
        .agg(
            count("*").alias("articles"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("sizes"),
        )
        .select("month", "articles", explode("sizes").alias("percent", "postings"))
        .select("month", "percent", "articles", "postings")
    )


def _estimate_frequent_entities(
    postings: DataFrame, tracked: int, reported: int
) -> DataFrame:
    """Estimate the most frequent entities. Sketches are merged in two stages so no task receives them all."""
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    sketch = expr(f"approx_top_k_accumulate(entity, {tracked})")
    top_entities = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {tracked}), {reported})"
    )
    return (
        postings.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(sketch.alias("summary"), count("*").alias("rows"))
        # Spark can't combine zero sketches. A constant grouping key avoids that on empty input.
        .groupBy(lit("all"))
        .agg(top_entities.alias("leaders"), F.sum("rows").alias("total"))
        .select(inline("leaders"), "total")
        .toDF("entity", "postings", "total")
    )
