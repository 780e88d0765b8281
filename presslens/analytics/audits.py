"""Input data quality checks and error metrics for the indexing rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from presslens.functions import text
from presslens.functions.hashing import title_hash
from presslens.functions.times import published_time
from presslens.operators.archive import (
    count_articles_per_entity,
    distinct_entity_articles,
)
from presslens.operators.countries import (
    COUNTRY_SUFFIXES,
    extract_alias_candidates,
    country_mentions,
    build_inflected_aliases,
    latest_country,
)
from presslens.operators.postings import ORIGINS, Indexer
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import TOKEN_KEY, explode_tokens, extract_sentences
from presslens.scaling import materialize
from presslens.sources.news import NEWS_FIELDS

# German inflection suffixes that the indexer does not handle.
UNHANDLED_SUFFIXES = ("n", "em")


def find_empty_bodies(articles: DataFrame) -> DataFrame:
    """Return articles with a null or empty body, along with the `reason`."""
    reason = when(col("body").isNull(), "null_body").otherwise("empty_body")
    return articles.filter(_is_null_or_empty("body")).select(
        "article_id", "title", "published", reason.alias("reason")
    )


def build_quality_report(articles: DataFrame) -> DataFrame:
    """Count articles per section for each data quality issue that drops or inflates postings."""
    # Detect duplicates by row hash to avoid shuffling article bodies.
    row_hash = unhex(sha2(to_json(struct(*NEWS_FIELDS)), 256))
    checks = {
        "no_title": _is_null_or_empty("title"),
        "no_body": _is_null_or_empty("body"),
        "no_fragments": size(text.fragments(text.clean_body(col("body")))) == 0,
        "bad_time": published_time(col("published")).isNull(),
    }
    return articles.groupBy("section").agg(
        count("*").alias("articles"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
        (count("*") - count_distinct(row_hash)).alias("repeats"),
    )


def title_hash_collisions(articles: DataFrame) -> DataFrame:
    """Return title hashes shared by multiple articles. `collision` is true when the titles differ."""
    title = coalesce("title", lit("")).alias("title")
    title_time_counts = articles.groupBy(title, "published").count()
    return (
        title_time_counts.groupBy(title_hash(col("title")).alias("title_hash"))
        .agg(
            F.sum("count").alias("articles"),
            count_distinct("title").alias("titles"),
            count_distinct(struct("published")).alias("times"),
        )
        .filter("articles >= 2")
        .withColumn("collision", col("titles") > 1)
    )


def posting_inflation(articles: DataFrame, indexer: Indexer) -> DataFrame:
    """Compare each entity's posting counts by origin with a `corrected` total that counts each title once."""
    counts_by_origin = [
        F.sum(when(col("origin") == origin, col("copies")).otherwise(0)).alias(
            f"{origin}_postings"
        )
        for origin in ORIGINS
    ]
    return (
        indexer.weighted_postings(articles)
        .groupBy("entity")
        .agg(
            count_distinct("article_id").alias("articles"),
            *counts_by_origin,
            count("*").alias("corrected"),
            (F.sum("copies") / count("*")).alias("inflation"),
        )
    )


def detect_false_genitives(postings: DataFrame) -> DataFrame:
    """For each entity whose stem is also indexed, check whether the stem is a real name.

    The verdict is "genitive" if any article contains the stem without the full form. Otherwise the
    stem is an "artefact" of stripping the trailing s.
    """
    entity_articles = materialize(distinct_entity_articles(postings))
    full_forms = entity_articles.filter(text.may_be_genitive(col("entity")))
    full_forms = full_forms.withColumn("stem", text.genitive_stem(col("entity")))
    stems = entity_articles.select(
        col("entity").alias("stem"), "article", lit(True).alias("has_stem")
    )
    pairs = (
        full_forms.join(stems, ["stem", "article"], "left")
        .groupBy("entity", "stem")
        .agg(count("*").alias("entity_articles"), count("has_stem").alias("together"))
    )
    stem_only_count = col("stem_articles") - col("together")
    return pairs.join(
        count_articles_per_entity(entity_articles).toDF("stem", "stem_articles"), "stem"
    ).select(
        "entity",
        "stem",
        "entity_articles",
        "stem_articles",
        stem_only_count.alias("stem_alone"),
        when(stem_only_count > 0, "genitive").otherwise("artefact").alias("verdict"),
    )


def count_alias_usage(
    articles: DataFrame, tagger: Tagger, gazetteer: DataFrame
) -> DataFrame:
    """Count the countries each alias maps to and the country postings it produces."""
    aliases = (
        extract_alias_candidates(gazetteer)
        .groupBy("alias")
        .agg(latest_country(), count_distinct("country").cast("int").alias("claimants"))
    )
    usage = (
        country_mentions(articles, tagger, build_inflected_aliases(gazetteer))
        .groupBy("alias")
        .agg(
            count_if(col("suffix") == "").alias("exact_hits"),
            count_if(col("suffix") != "").alias("suffix_hits"),
            count_distinct("article_id").alias("articles"),
        )
    )
    return aliases.join(usage, "alias", "left").fillna(
        0, ["exact_hits", "suffix_hits", "articles"]
    )


def missed_demonyms(
    articles: DataFrame, tagger: Tagger, gazetteer: DataFrame
) -> DataFrame:
    """Find country words in bodies that have no posting because they were filtered out or have an unhandled suffix."""
    extended_aliases = build_inflected_aliases(
        gazetteer, COUNTRY_SUFFIXES + UNHANDLED_SUFFIXES
    )
    indexed_mentions = country_mentions(
        articles, tagger, build_inflected_aliases(gazetteer)
    )
    first_hit = col("hits")[0]
    return (
        explode_tokens(extract_sentences(articles))
        .join(extended_aliases, lower("token") == col("form"))
        .select(
            *TOKEN_KEY,
            "token",
            first_hit["suffix"].alias("ending"),
            first_hit["country"].alias("country"),
        )
        .join(indexed_mentions, list(TOKEN_KEY), "left_anti")
        .groupBy("token", "ending", "country")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("article_id").alias("articles"),
        )
    )


def _is_null_or_empty(column: str) -> Column:
    return col(column).isNull() | (col(column) == "")
