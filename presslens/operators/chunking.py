"""Group labelled tokens into mentions and named entities.

Taggers miss parts of names, so capitalised words that follow an entity are retained with it.
Adjacent retained tokens with compatible labels form a chunk. The index includes every token
and every chunk prefix, so that "Mira Weiß" matches "Mira Weiß Junior"; reports use complete
chunks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    lag,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from presslens.functions.labels import OUTSIDE, PERSON, is_recognized
from presslens.functions.lists import collect_in_order
from presslens.functions.text import genitive_stem, is_capitalised, may_be_genitive
from presslens.operators.tagging import Tagger, filter_entities
from presslens.operators.tokens import (
    SENTENCE_KEY,
    sentence_window,
    cumulative_sentence_window,
)

CHUNK_KEY = (*SENTENCE_KEY, "chunk_idx")


def filter_mention_tokens(tokens: DataFrame) -> DataFrame:
    """Keep entity tokens and any run of capitalised words that directly follows one.

    The keep flag is forward-filled: an unlabelled capitalised word inherits it from the preceding token.
    """
    keep_flag = when(is_recognized(col("label")), True).when(
        ~is_capitalised(col("token")), False
    )
    should_keep = last(keep_flag, ignorenulls=True).over(cumulative_sentence_window())
    return tokens.withColumn("kept", should_keep).filter("kept").drop("kept")


def chunk_tokens(tokens: DataFrame) -> DataFrame:
    """Return the mention tokens with `chunk_idx` and `chunk_label`, taken from their chunk's first token.

    A token continues a chunk if it starts one character after the chunk ends and has the same
    label. Person chunks also extend over unlabelled words.
    """
    label = col("label")
    is_adjacent = col("adjacent")
    with_previous = filter_mention_tokens(tokens).withColumns(
        {
            "adjacent": (lag("end_pos").over(sentence_window()) + 1).eqNullSafe(
                col("begin_pos")
            ),
            "previous_label": lag(label).over(sentence_window()),
        }
    )
    # Skip unlabelled words adjacent to the previous token: they are the only ones that can't end a person's name.
    boundary_label = when(~is_adjacent | (label != OUTSIDE), label)
    preceding_window = sentence_window().rowsBetween(Window.unboundedPreceding, -1)
    follows_person = (
        last(boundary_label, ignorenulls=True).over(preceding_window) == PERSON
    )
    label_matches = when(follows_person, label.isin(PERSON, OUTSIDE)).otherwise(
        label == col("previous_label")
    )

    def chunk_start_value(col_name: str) -> Column:
        return last(when(col("opens"), col(col_name)), ignorenulls=True).over(
            cumulative_sentence_window()
        )

    return (
        with_previous.withColumn("opens", ~(is_adjacent & label_matches))
        .withColumns(
            {
                "chunk_idx": chunk_start_value("tok_idx"),
                "chunk_label": chunk_start_value("label"),
            }
        )
        .drop("adjacent", "previous_label", "opens")
    )


def build_prefix_mentions(chunked_tokens: DataFrame) -> DataFrame:
    """Expand chunked tokens into mentions with `kind`, `text` and `label`.

    Every token produces a "token" mention. Every token after a chunk's first also produces a "phrase"
    mention for the chunk prefix ending there: "A B C" gives A, B, "A B", C and "A B C", never "B C".
    """
    prefix_window = (
        Window.partitionBy(*CHUNK_KEY)
        .orderBy("tok_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_phrases = chunked_tokens.withColumn(
        "phrase", array_join(collect_list("token").over(prefix_window), " ")
    )

    is_first = col("tok_idx") == col("chunk_idx")
    kinds = when(is_first, lit(["token"])).otherwise(lit(["token", "phrase"]))
    is_token = col("kind") == "token"
    return (
        with_phrases.withColumn("kind", explode(kinds))
        .withColumns(
            {
                "text": when(is_token, col("token")).otherwise(col("phrase")),
                "label": when(is_token, col("label")).otherwise(col("chunk_label")),
            }
        )
        .drop("token", "phrase", "begin_pos", "end_pos", "chunk_idx", "chunk_label")
    )


def aggregate_chunks(chunked_tokens: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate tokens into one row per complete chunk, including any extra `agg_exprs`.

    The output has the sentence key, `tok_idx`, `last_idx`, `label`, `begin_pos`, `end_pos`, `words`
    and `text`.
    """
    chunks = chunked_tokens.groupBy(*CHUNK_KEY, "chunk_label").agg(
        collect_in_order(col("token"), "tok_idx").alias("words"),
        F.max("tok_idx").alias("last_idx"),
        min_by("begin_pos", "tok_idx").alias("begin_pos"),
        max_by("end_pos", "tok_idx").alias("end_pos"),
        *agg_exprs,
    )
    renamed = chunks.withColumnsRenamed(
        {"chunk_idx": "tok_idx", "chunk_label": "label"}
    )
    return renamed.withColumn("text", array_join("words", " "))


def names(tokens: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Chunk labelled tokens and return the complete chunks that have an entity label."""
    return filter_entities(aggregate_chunks(chunk_tokens(tokens), *agg_exprs))


def extract_mentions(texts: DataFrame, tagger: Tagger) -> DataFrame:
    """Extract all mentions from a table of titles or sentences."""
    return build_prefix_mentions(chunk_tokens(tagger.tag_for_chunking(texts)))


def with_genitive_stems(mentions: DataFrame) -> DataFrame:
    """Return each mention as `variant` 0, plus possible genitives without the trailing s as `variant` 1.

    A genitive like "Nordlands" is indistinguishable from a name like "Paris", so both get a stemmed variant.
    """
    text = col("text")
    variants = when(may_be_genitive(text), array(text, genitive_stem(text))).otherwise(
        array(text)
    )
    other_cols = [col_name for col_name in mentions.columns if col_name != "text"]
    return mentions.select(*other_cols, posexplode(variants).alias("variant", "text"))
