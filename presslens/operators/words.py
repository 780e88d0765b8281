"""Part-of-speech (POS) tagging, lemmatization and polarity scoring, using lookups that avoid shuffling tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    min_by,
    right,
    struct,
    upper,
    when,
)

from presslens.functions import text
from presslens.operators.tokens import sentence_window
from presslens.scaling import broadcast_if_small, materialize_lookup

SUFFIX_LENGTH = 3

MOST_NEGATIVE, NEUTRAL, MOST_POSITIVE = 0, 2, 4


def learn_word_classes(annotated_tokens: DataFrame) -> DataFrame:
    """Build a lookup of the most frequent POS `tag` per word, per suffix and overall, keyed by `basis` and `clue`.

    Each annotated token counts once, and ties resolve to the minimum tag.
    """
    word_tag_counts = (
        annotated_tokens.filter("tag is not null").groupBy("token", "tag").count()
    )
    lookup_keys = create_map(
        *(lit("word"), col("token")),
        *(lit("ending"), _word_suffix(col("token"))),
        *(lit("default"), lit("")),
    )
    tag_counts = (
        word_tag_counts.select(
            "tag", "count", explode(lookup_keys).alias("basis", "clue")
        )
        .groupBy("basis", "clue", "tag")
        .agg(F.sum("count").alias("votes"))
    )
    most_frequent_tag = min_by("tag", struct(-col("votes"), "tag"))
    return materialize_lookup(
        tag_counts.groupBy("basis", "clue").agg(most_frequent_tag.alias("tag"))
    )


def tag_word_classes(tokens: DataFrame, word_classes: DataFrame) -> DataFrame:
    """Add each token's POS `tag` and the `basis` it matched on, falling back from "word" to "ending" to "default"."""

    def get_lookup(basis: str) -> DataFrame:
        entries = word_classes.filter(col("basis") == basis)
        return entries.select(
            col("clue").alias(f"{basis}_clue"), col("tag").alias(f"{basis}_tag")
        )

    default_row = get_lookup("default").first()
    word_tag = col("word_tag")
    suffix_tag = col("ending_tag")
    basis = (
        when(word_tag.isNotNull(), "word")
        .when(suffix_tag.isNotNull(), "ending")
        .otherwise("default")
    )
    return (
        tokens.join(get_lookup("word"), col("token") == col("word_clue"), "left")
        .join(
            get_lookup("ending"),
            _word_suffix(col("token")) == col("ending_clue"),
            "left",
        )
        .select(
            *tokens.columns,
            coalesce(
                word_tag, suffix_tag, lit(default_row and default_row.default_tag)
            ).alias("tag"),
            basis.alias("basis"),
        )
    )


def tag_in_context(tokens: DataFrame, word_classes: DataFrame) -> DataFrame:
    """Add a non-null POS `tag`, correcting the tags of unknown words with German spelling and word order rules.

    Only nouns are capitalised mid-sentence. An unknown lowercase word is tagged as an adjective if it follows a
    determiner, preposition, number or verb and precedes a noun, and as a verb otherwise.
    """
    tag = col("tag")
    is_cap = text.is_capitalised(col("token"))
    is_unknown = col("basis") != "word"
    is_noun = tag.isin("NOUN", "PROPN")
    prev_tag = lag(tag).over(sentence_window())
    precedes_noun = lead(is_cap, 1, False).over(sentence_window())
    is_modifier = precedes_noun & (
        prev_tag.isin("DET", "ADP", "NUM", "VERB") | (tag == "ADJ")
    )
    corrected = (
        when(~is_unknown, tag)
        .when(F.ascii("token").between(ord("0"), ord("9")), "NUM")
        .when(
            is_cap,
            when(is_noun | (prev_tag.isNull() & is_modifier), tag).otherwise("NOUN"),
        )
        .when(
            lower("token") != upper("token"), when(is_modifier, "ADJ").otherwise("VERB")
        )
    )
    return (
        tag_word_classes(tokens, word_classes)
        .withColumn("tag", coalesce(corrected, lit("PUNCT")))
        .drop("basis")
    )


def lemmatize(tokens: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Add each token's `lemma` and a `known` flag. Unknown words fall back to the token itself.

    The join key is the lowercased token. Conflicting entries resolve to the minimum lemma.
    """
    entries = lemma_forms.select("form", "lemma").dropna()
    lemmas = broadcast_if_small(
        entries.groupBy("form").agg(F.min("lemma").alias("lemma")), entries
    )
    return tokens.join(lemmas, lower("token") == col("form"), "left").select(
        *tokens.columns,
        coalesce("lemma", "token").alias("lemma"),
        isnotnull("lemma").alias("known"),
    )


def with_polarity(tokens: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """Add each token's `polarity`, or null if unmatched. Conflicting entries resolve to the minimum value."""
    entries = polarity_words.select("token", "polarity").dropna()
    polarities = entries.groupBy("token").agg(F.min("polarity").alias("polarity"))
    return tokens.join(broadcast_if_small(polarities, entries), "token", "left")


def classify_sentiment(total_polarity: Column) -> Column:
    """Map a sentence's total polarity to a sentiment class from 0 (very negative) to 4 (very positive)."""
    score = coalesce(total_polarity, lit(0)) + NEUTRAL
    return greatest(lit(MOST_NEGATIVE), least(lit(MOST_POSITIVE), score)).cast("int")


def first_fragment_tokens(body: Column) -> Column:
    """Return the tokens of a text's first fragment, which are used to score its sentiment."""
    return text.tokens(text.clean_body(text.first_fragment(body)))


def score_first_fragment_sentiment(
    articles: DataFrame, polarity_words: DataFrame
) -> DataFrame:
    """Return the `sentiment` of each article's first fragment and its count of polarity words as `hits`."""
    tokens = articles.select(
        "article_id", explode_outer(first_fragment_tokens(col("body"))).alias("token")
    )
    return (
        with_polarity(tokens, polarity_words)
        .groupBy("article_id")
        .agg(
            count("polarity").cast("int").alias("hits"),
            classify_sentiment(F.sum("polarity")).alias("sentiment"),
        )
    )


def _word_suffix(token: Column) -> Column:
    return right(token, lit(SUFFIX_LENGTH))
