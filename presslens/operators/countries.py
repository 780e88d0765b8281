"""Build a country alias dictionary from the gazetteer and resolve mentions to countries.

Inflected forms are precomputed in the dictionary, once per alias, so each mention needs a single
lookup regardless of the number of suffixes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from presslens.operators.chunking import filter_mention_tokens, with_genitive_stems
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import extract_sentences
from presslens.scaling import broadcast_if_small

# German inflectional suffixes that a country alias can take.
COUNTRY_SUFFIXES = ("e", "er", "en", "es", "s", "ern", "nen")

# Definite articles that precede demonyms in the gazetteer.
DEMONYM_ARTICLES = ("der", "die")


def canonical_name(country: Column) -> Column:
    """Normalize a country name to one word by removing parenthesized text, hyphens and spaces."""
    return translate(regexp_replace(country, r"(?s)\(.*\)", ""), "- ", "")


def parse_demonyms(forms: Column) -> Column:
    """Split a gazetteer entry's forms into lowercase words, dropping the definite articles."""
    words = split(replace(lower(coalesce(forms, lit(""))), lit(",")), "[ /-]")
    return array_except(words, lit([*DEMONYM_ARTICLES, ""]))


def extract_alias_candidates(gazetteer: DataFrame) -> DataFrame:
    """Return `ordinal`, `country` and `alias` for each demonym and lowercased name, skipping unnamed entries."""
    named_entries = gazetteer.withColumn(
        "country", canonical_name(col("country"))
    ).filter(col("country") != "")
    aliases = array_append(parse_demonyms(col("forms")), lower("country"))
    return named_entries.select("ordinal", "country", explode(aliases).alias("alias"))


def build_alias_dictionary(gazetteer: DataFrame) -> DataFrame:
    """Map each `alias` to one `country`, using the last gazetteer entry on conflict."""
    return extract_alias_candidates(gazetteer).groupBy("alias").agg(latest_country())


def latest_country() -> Column:
    """Return an aggregate over alias candidates that selects the `country` of the last gazetteer entry."""
    return max_by("country", "ordinal").alias("country")


def build_inflected_aliases(
    gazetteer: DataFrame, suffixes: Sequence[str] = COUNTRY_SUFFIXES
) -> DataFrame:
    """Build a join-ready lookup table of every lowercase `form` that refers to a country.

    `hits` lists the form's matches as `suffix`, `alias` and `country`, in the order of `suffixes`. A
    form that is itself an alias keeps only that exact match, with an empty suffix.
    """
    exploded_suffixes = posexplode(lit(["", *suffixes])).alias("precedence", "suffix")
    candidates = (
        extract_alias_candidates(gazetteer)
        .select("*", exploded_suffixes)
        .withColumn("form", concat("alias", "suffix"))
    )
    matches = candidates.groupBy("form", "precedence", "suffix", "alias").agg(
        latest_country()
    )
    forms = matches.groupBy("form").agg(
        sort_array(
            collect_list(struct("precedence", "suffix", "alias", "country"))
        ).alias("hits")
    )
    hits = col("hits")
    preferred_hits = when(hits[0]["suffix"] == "", F.slice(hits, 1, 1)).otherwise(hits)
    return broadcast_if_small(forms.withColumn("hits", preferred_hits), candidates)


def with_country_hits(mentions: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up each mention's `text` in the `build_inflected_aliases` table and add its `hits`, null if unmatched."""
    return mentions.join(countries, lower("text") == col("form"), "left").drop("form")


def resolve_countries(mention_tokens: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per country match of a mention token or its genitive stem.

    Aliases never contain spaces, so phrases can't match and chunking can be skipped.
    """
    mentions = with_genitive_stems(mention_tokens.withColumnRenamed("token", "text"))
    return (
        with_country_hits(mentions, countries)
        .select("*", inline("hits"))
        .drop("hits", "precedence")
    )


def country_mentions(
    articles: DataFrame, tagger: Tagger, countries: DataFrame
) -> DataFrame:
    """Return all country matches for mentions in article bodies. Titles are excluded."""
    return resolve_countries(
        filter_mention_tokens(tagger.tag_for_chunking(extract_sentences(articles))),
        countries,
    )


def look_up_countries(
    df: DataFrame, gazetteer: DataFrame, key_col: str = "term"
) -> DataFrame:
    """Add the `country` whose alias exactly matches `key_col`. Empty keys map to "" and unmatched keys to null."""
    alias_lookup = broadcast_if_small(
        build_alias_dictionary(gazetteer), extract_alias_candidates(gazetteer)
    )
    joined = df.join(alias_lookup, col(key_col) == col("alias"), "left").drop("alias")
    return joined.withColumn(
        "country", when(col(key_col) == "", "").otherwise(col("country"))
    )
