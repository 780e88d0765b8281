"""Build postings from articles, recording which entity occurs in which article and when.

Each body fragment emits three groups of postings, distinguished by `origin`: "title" for mentions in the
article's title, "body" for the fragment's own mentions, and "country" for the countries those resolve to.
Title mentions are therefore weighted by the article's fragment count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)

from presslens.functions.hashing import title_hash
from presslens.operators.chunking import (
    build_prefix_mentions,
    chunk_tokens,
    with_genitive_stems,
)
from presslens.operators.countries import (
    country_mentions,
    build_inflected_aliases,
    with_country_hits,
)
from presslens.operators.tagging import Tagger, fill_missing_labels
from presslens.operators.tokens import TITLE_IDX, extract_titles_and_sentences
from presslens.scaling import materialize_lookup

TITLE, BODY, COUNTRY = ORIGINS = ("title", "body", "country")

ARTICLE_POSTING_COLUMNS = (
    "article_id",
    "sent_idx",
    "origin",
    "entity",
    "title_hash",
    "published",
)


@dataclass(frozen=True)
class Indexer:
    """Builds postings with a tagger and country dictionary that are prepared once and reused across tables.

    Input articles must have `article_id` (unique), `title`, `published` and `body` columns.
    """

    tagger: Tagger
    countries: DataFrame

    @classmethod
    def of(cls, tagger: Tagger, gazetteer: DataFrame) -> "Indexer":
        """Create an indexer from a tagger and a gazetteer."""
        return cls(tagger, build_inflected_aliases(gazetteer))

    def postings(self, articles: DataFrame) -> DataFrame:
        """Return one row per posting. Duplicates are kept, and `published` is passed through without validation."""
        return explode_weighted_postings(self.weighted_postings(articles))

    def weighted_postings(self, articles: DataFrame, *extra_cols: str) -> DataFrame:
        """Return postings with each title mention emitted once and each row's weight in `copies`.

        Jobs that only count postings use this to avoid exploding the duplicates. Any `extra_cols`
        of the articles are passed through.
        """
        hashed_articles = articles.select(
            "article_id",
            "title",
            "body",
            "published",
            title_hash(col("title")).alias("title_hash"),
            *extra_cols
        )
        entities = extract_token_entities(
            self.tagger.tag_for_chunking(extract_titles_and_sentences(hashed_articles)),
            self.countries,
        )
        copies = when(col("origin") == TITLE, col("fragments")).otherwise(1)
        return entities.select(
            *ARTICLE_POSTING_COLUMNS, copies.alias("copies"), *extra_cols
        ).filter("copies > 0")

    def counted_postings(self, articles: DataFrame, *keys: str) -> DataFrame:
        """Count `postings` grouped by `keys`."""
        return (
            self.weighted_postings(articles)
            .groupBy(*keys)
            .agg(F.sum("copies").alias("postings"))
        )

    def country_mentions(self, articles: DataFrame) -> DataFrame:
        """Return the alias matches that produce the articles' country postings."""
        return country_mentions(articles, self.tagger, self.countries)


def explode_weighted_postings(weighted_postings: DataFrame) -> DataFrame:
    """Explode weighted postings into one row per occurrence."""
    all_fragment_indices = sequence(lit(0), col("copies") - 1)
    sent_indices = when(col("origin") == TITLE, all_fragment_indices).otherwise(
        array("sent_idx")
    )
    return weighted_postings.withColumn("sent_idx", explode(sent_indices)).select(
        *ARTICLE_POSTING_COLUMNS
    )


def extract_token_entities(tokens: DataFrame, countries: DataFrame) -> DataFrame:
    """Return `origin` and `entity` for every mention, genitive stem and country match in the labelled tokens.

    A mention and its countries are exploded from the same row, so the text is tagged only once for all origins.
    """
    mentions = with_country_hits(
        with_genitive_stems(build_prefix_mentions(chunk_tokens(tokens))), countries
    )
    in_title = col("sent_idx") == TITLE_IDX
    entities = when(in_title | col("hits").isNull(), array("text")).otherwise(
        concat(array("text"), "hits.country")
    )
    origin = when(col("place") > 0, COUNTRY).when(in_title, TITLE).otherwise(BODY)
    exploded = mentions.select("*", posexplode(entities).alias("place", "entity"))
    return exploded.withColumn("origin", origin).drop("text", "hits", "place")


def count_labelled_postings(tokens: DataFrame, countries: DataFrame) -> DataFrame:
    """Count `postings` per `article_id`, `origin` and `entity` for tokens labelled by an external tagger."""
    tokens = tokens.filter(col("sent_idx") >= TITLE_IDX)
    fragment_counts = (
        tokens.filter(col("sent_idx") != TITLE_IDX)
        .groupBy("article_id")
        .agg(count_distinct("sent_idx").alias("fragments"))
    )
    entity_counts = (
        extract_token_entities(fill_missing_labels(tokens), countries)
        .groupBy("article_id", "origin", "entity")
        .count()
    )
    copies = when(col("origin") == TITLE, col("fragments")).otherwise(1)
    return entity_counts.join(materialize_lookup(fragment_counts), "article_id").select(
        "article_id", "origin", "entity", (col("count") * copies).alias("postings")
    )
