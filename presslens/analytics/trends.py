"""Article keywords, daily entity trends and monthly rankings.

Window functions run only on daily or monthly aggregates, so the date range bounds partition size even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    format_string,
    lit,
    ln,
    month,
    pmod,
    struct,
    unix_date,
    year,
)

from presslens.functions.records import ARTICLE_KEY
from presslens.operators.archive import (
    count_copies,
    filter_valid_dates,
    count_articles_per_entity,
)
from presslens.scaling import Lookup, materialize_lookup, materialize, top_k

DAYS_PER_WEEK = 7


def article_keywords(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return each article's top `k` entities by TF-IDF (posting count times inverse article frequency)."""
    posting_counts = materialize(count_copies(postings))
    num_articles = posting_counts.select(*ARTICLE_KEY).distinct().count()
    score = col("copies") * ln(num_articles / col("articles"))
    scored = (
        Lookup(count_articles_per_entity(posting_counts))
        .onto(posting_counts, "entity")
        .withColumn("score", score)
    )
    # Round scores to ignore floating-point noise, then break ties by entity.
    ranked = top_k(scored, ARTICLE_KEY, [F.round("score", 9).desc(), "entity"], k)
    return ranked.select(
        *ARTICLE_KEY, "rank", "entity", col("copies").alias("postings"), "score"
    )


def compute_daily_coverage(postings: DataFrame) -> DataFrame:
    """Count `postings` and `articles` per entity and day, omitting days with no postings."""
    return (
        filter_valid_dates(count_copies(postings))
        .groupBy("entity", "day")
        .agg(F.sum("copies").alias("postings"), count("*").alias("articles"))
    )


def entity_timeline(postings: DataFrame) -> DataFrame:
    """Extend `compute_daily_coverage` with the `share` of each day's articles and a rolling seven-day total."""
    articles_per_day = (
        filter_valid_dates(postings.select(*ARTICLE_KEY).distinct())
        .groupBy("day")
        .count()
    )
    return (
        compute_daily_coverage(postings)
        .join(materialize_lookup(articles_per_day), "day")
        .select(
            "entity",
            "day",
            "postings",
            "articles",
            (col("articles") / col("count")).alias("share"),
            F.sum("articles")
            .over(_day_range_window(1 - DAYS_PER_WEEK, 0))
            .alias("articles_7d"),
        )
    )


def entity_bursts(
    postings: DataFrame, min_articles: int = 3, factor: int = 5
) -> DataFrame:
    """Find days when an entity's article count is at least `factor` times its mean over the previous seven days.

    The archive's first week is excluded because it has no full week of history.
    """
    daily_counts = materialize(compute_daily_coverage(postings).drop("postings"))
    first_day = daily_counts.agg(F.min("day")).scalar()
    prior_articles = coalesce(
        F.sum("articles").over(_day_range_window(-DAYS_PER_WEEK, -1)), lit(0)
    )
    return daily_counts.withColumn("prior_articles", prior_articles).filter(
        (col("articles") >= min_articles)
        & (DAYS_PER_WEEK * col("articles") >= factor * col("prior_articles"))
        & (datediff("day", first_day) >= DAYS_PER_WEEK)
    )


def top_entities_monthly(postings: DataFrame, k: int = 20) -> DataFrame:
    """Return each month's top `k` entities by article count, with their `previous_rank` in the prior month.

    To avoid ranking a whole month, the previous rank is computed as one plus the number of entities ahead.
    """
    monthly_counts = materialize(
        filter_valid_dates(count_copies(postings))
        .groupBy((12 * year("day") + month("day") - 1).alias("month_number"), "entity")
        .agg(count("*").alias("articles"))
    )
    top_entities = materialize_lookup(
        top_k(monthly_counts, ["month_number"], [desc("articles"), "entity"], k)
    )

    join_keys = ["month_number", "entity"]
    prior_counts = monthly_counts.withColumn("month_number", col("month_number") + 1)
    sort_key = struct(-col("articles"), "entity")
    prior_sort_keys = prior_counts.join(top_entities, join_keys, "left_semi").select(
        *join_keys, sort_key.alias("standing")
    )
    previous_ranks = (
        prior_counts.select("month_number", sort_key.alias("rival"))
        .join(materialize_lookup(prior_sort_keys), "month_number")
        .filter(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_entities.join(previous_ranks, join_keys, "left").select(
        _format_month(col("month_number")).alias("month"),
        "rank",
        "entity",
        "articles",
        "previous_rank",
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-entity range window between two calendar-day offsets, inclusive."""
    return (
        Window.partitionBy("entity")
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def _format_month(month_number: Column) -> Column:
    return format_string(
        "%04d%02d", floor(month_number / 12), pmod(month_number, lit(12)) + 1
    )
