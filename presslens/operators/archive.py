"""Transformations on the postings table that are shared across reports.

The index identifies an article only by title hash and timestamp; null timestamps are treated as equal.
Postings may have one row per occurrence or be pre-aggregated with a `copies` column. Most occurrences are
duplicates, so each view aggregates them first, which Spark does map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from presslens.functions.records import ARTICLE_KEY, POSTING_KEY
from presslens.functions.times import published_month, published_time
from presslens.scaling import materialize_lookup, materialize, with_column_no_pushdown


def posting_count(postings: DataFrame) -> Column:
    """Return an aggregate expression that counts postings, weighted by `copies` if present."""
    return F.sum("copies") if "copies" in postings.columns else count("*")


def count_copies(postings: DataFrame) -> DataFrame:
    """Deduplicate postings and record each one's occurrence count in `copies`."""
    return postings.groupBy(*POSTING_KEY).agg(posting_count(postings).alias("copies"))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid `published` timestamp, adding the parsed `published_at` and its `day`."""
    parsed = with_column_no_pushdown(
        df, "published_at", published_time(col("published"))
    )
    return parsed.filter("published_at is not null").withColumn(
        "day", col("published_at").cast("date")
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the `month` partition column: `yyyyMM`, or "unknown" if the timestamp is missing or invalid."""
    return df.withColumn("month", published_month(col("published")))


def distinct_entity_articles(postings: DataFrame) -> DataFrame:
    """Return distinct (`entity`, `article`) pairs. `article` is a null-safe join key: a struct of hash and time."""
    return (
        postings.select(*POSTING_KEY)
        .distinct()
        .select("entity", struct(*ARTICLE_KEY).alias("article"))
    )


def count_articles_per_entity(memberships: DataFrame) -> DataFrame:
    """Count the `articles` per `entity` in a table of entity-article memberships."""
    return memberships.groupBy("entity").agg(count("*").alias("articles"))


def filter_by_prefix(
    postings: DataFrame, prefix: str, key_col: str = "entity"
) -> DataFrame:
    """Keep rows whose key starts with the literal prefix. The filter is pushed down to the Parquet scan."""
    return postings.filter(col(key_col).startswith(prefix))


def diff_posting_counts(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Return the keys whose posting counts differ, with the counts as `old_<suffix>` and `new_<suffix>`."""
    old_count_col = f"old_{suffix}"
    new_count_col = f"new_{suffix}"
    return (
        old_df.groupBy(*keys)
        .agg(posting_count(old_df).alias(old_count_col))
        .join(
            new_df.groupBy(*keys).agg(posting_count(new_df).alias(new_count_col)),
            list(keys),
            "full",
        )
        .fillna(0, [old_count_col, new_count_col])
        .filter(col(old_count_col) != col(new_count_col))
    )


def diff_postings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the entities that were "added", "removed" or "recounted" in articles present in both tables."""
    new_df = materialize(count_copies(new_df))
    old_articles, new_articles = (
        df.select(*ARTICLE_KEY).distinct() for df in (old_df, new_df)
    )
    common_articles = materialize_lookup(
        new_articles.join(old_articles, list(ARTICLE_KEY), "left_semi")
    )
    old_df, new_df = (
        df.join(common_articles, list(ARTICLE_KEY), "left_semi")
        for df in (old_df, new_df)
    )
    change = when(col("old_copies") == 0, "added").when(
        col("new_copies") == 0, "removed"
    )
    return diff_posting_counts(
        old_df, new_df, [*ARTICLE_KEY, "entity"], "copies"
    ).withColumn("change", change.otherwise("recounted"))
