"""Sentence splitting and tokenization for articles.

Every step passes through the columns it doesn't consume, so article metadata such as time or
section is available on mentions without a join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    when,
)

from presslens.functions import text
from presslens.scaling import repartition_for_expansion

SENTENCE_KEY = ("article_id", "sent_idx")
TOKEN_KEY = (*SENTENCE_KEY, "tok_idx")

# The `sent_idx` value reserved for titles.
TITLE_IDX = -1

# Sizes of the nested blocks used to compute token offsets.
_TOKEN_BLOCK_SIZES = (32**3, 32**2, 32)

# Approximate bytes of memory needed per byte of text once its token rows go through a few sorts.
_TOKEN_ROW_EXPANSION_FACTOR = 32


def sentence_window() -> WindowSpec:
    """Return a window over a sentence's tokens in order. All steps share it, so Spark sorts only once."""
    return Window.partitionBy(*SENTENCE_KEY).orderBy("tok_idx")


def cumulative_sentence_window() -> WindowSpec:
    """Return a window over a sentence's tokens up to and including the current row."""
    return sentence_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def clean_bodies(articles: DataFrame) -> DataFrame:
    """Remove slashes from the `body` column."""
    return articles.withColumn("body", text.clean_body(col("body")))


def split_bodies(articles: DataFrame) -> DataFrame:
    """Explode `body`, without cleaning it, into one row per fragment with `sent_idx` and `sentence`."""
    fragments = posexplode(text.fragments(col("body"))).alias("sent_idx", "sentence")
    return articles.select("*", fragments).drop("body")


def extract_sentences(articles: DataFrame) -> DataFrame:
    """Clean article bodies and return one row per fragment."""
    return split_bodies(clean_bodies(articles))


def extract_titles(articles: DataFrame) -> DataFrame:
    """Return each title as a single sentence with `sent_idx` -1."""
    return articles.withColumns(
        {"sent_idx": lit(TITLE_IDX), "sentence": col("title")}
    ).drop("body")


def extract_titles_and_sentences(articles: DataFrame) -> DataFrame:
    """Extract titles and sentences in a single scan, adding the article's fragment count as `fragments`."""
    with_fragments = clean_bodies(articles).withColumn(
        "pieces", text.fragments(col("body"))
    )
    sentences = posexplode(concat(array("title"), "pieces")).alias("place", "sentence")
    return (
        with_fragments.withColumn("fragments", F.size("pieces"))
        .select("*", sentences)
        .withColumn("sent_idx", col("place") + TITLE_IDX)
        .drop("body", "pieces", "place")
    )


def estimate_token_bytes(df: DataFrame, *columns: str) -> int:
    """Estimate the memory needed by window functions over the tokens of these text columns. Triggers a scan."""
    byte_counts = df.agg(*(F.sum(octet_length(column)) for column in columns)).first()
    return sum(filter(None, byte_counts)) * _TOKEN_ROW_EXPANSION_FACTOR


def repartition_by_sentence(sentences: DataFrame) -> DataFrame:
    """Repartition by sentence key for token-level windows, scaling the partition count with the text size.

    Shuffling sentences moves a tenth of the bytes that shuffling their token rows would.
    """
    return repartition_for_expansion(
        sentences, *SENTENCE_KEY, size_bytes=estimate_token_bytes(sentences, "sentence")
    )


def explode_tokens(sentences: DataFrame) -> DataFrame:
    """Explode `sentence` into one row per token with `tok_idx` and `token`, without a shuffle."""
    tokens = posexplode(text.tokens(col("sentence"))).alias("tok_idx", "token")
    return sentences.select("*", tokens).drop("sentence")


def tokenize(
    sentences: DataFrame, neighbours: Mapping[str, int] | None = None
) -> DataFrame:
    """Tokenize like `explode_tokens` and add the offsets `begin_pos` and `end_pos`, also without a shuffle.

    `neighbours` maps each extra column name to the relative position of the token it should hold.
    """
    return explode_token_arrays(build_token_arrays(sentences), neighbours)


def build_token_arrays(sentences: DataFrame) -> DataFrame:
    """Replace `sentence` with `padded`, its `text.padded_tokens` array. This is the first step of `tokenize`."""
    return sentences.withColumn("padded", text.padded_tokens(col("sentence"))).drop(
        "sentence"
    )


def explode_token_arrays(
    token_arrays: DataFrame, neighbours: Mapping[str, int] | None = None
) -> DataFrame:
    """Explode `padded` into one row per token. This is the second step of `tokenize`.

    A token's offset is the length of all preceding text. Recomputing that for each token would be
    quadratic in sentence length, so offsets are computed relative to progressively smaller nested blocks.
    """
    block_idx = col("block_idx")
    block_pos = col("block_pos")
    idx = col("place")

    def compute_char_offset(num_preceding_tokens: Column) -> Column:
        return block_pos + length(
            concat_ws("", F.slice("block", 1, num_preceding_tokens))
        )

    blocks = token_arrays.withColumns(
        {"block": col("padded"), "block_idx": lit(0), "block_pos": lit(0)}
    )
    for size in _TOKEN_BLOCK_SIZES:
        num_tokens = F.size("block")
        starts = when(
            num_tokens > size, sequence(lit(0), num_tokens - 1, lit(size))
        ).otherwise(lit([0]))
        blocks = blocks.withColumn("place", explode(starts)).withColumns(
            {
                "block": when(
                    num_tokens > size, F.slice("block", idx + 1, size)
                ).otherwise(col("block")),
                "block_idx": block_idx + idx,
                "block_pos": when(idx > 0, compute_char_offset(idx)).otherwise(
                    block_pos
                ),
            }
        )

    token = ltrim("piece")
    # Use an outer explode: for a plain one, Spark would infer a filter that slices every block a second time.
    exploded = blocks.drop("place").select(
        "*", posexplode_outer("block").alias("place", "piece")
    )
    return (
        exploded.filter(idx.isNotNull())
        .withColumn("end_pos", compute_char_offset(idx + 1))
        .select(
            *[column for column in token_arrays.columns if column != "padded"],
            (block_idx + idx).alias("tok_idx"),
            token.alias("token"),
            (col("end_pos") - length(token)).alias("begin_pos"),
            "end_pos",
            *[
                ltrim(get("padded", block_idx + idx + shift)).alias(name)
                for name, shift in (neighbours or {}).items()
            ],
        )
    )
