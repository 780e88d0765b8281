"""Utilities for reading documents, building document keys, and joining per-document decisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, xxhash64

from presslens.scaling import (
    materialize_lookup,
    unique_column_name,
    repartition_small_scan,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# ASCII whitespace that delimits words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return repartition_small_scan(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table from `data_dir`, with one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col(id_col).cast("bigint").alias("doc_id"), or_empty(text_col).alias("text")
    )


def document_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a sortable key that identifies a document even when IDs are null or duplicated.

    Rows with the same ID and content share a key and are treated as one document.
    """
    doc_id = col(id_col).cast("bigint")
    content_hash = xxhash64(*map(or_empty, content_cols))
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        content_hash.alias("version"),
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join `decisions`, keyed by `document`, onto `docs` as a single struct column.

    Return the joined DataFrame and the struct column's name. If the decisions are small enough, they are
    broadcast to avoid shuffling the text. Otherwise the text is shuffled once.
    """
    decision_col = unique_column_name(docs, "decision")
    lookup_df = materialize_lookup(
        decisions.select(struct(*decisions.columns).alias(decision_col))
    )
    return (
        docs.join(lookup_df, join_key == col(decision_col)["document"], how),
        decision_col,
    )


def with_running_totals(
    df: DataFrame, sort_key: Column, block_bits: int, **values: Column
) -> DataFrame:
    """Add an inclusive running total for each of `values`, ordered by a unique integer `sort_key`.

    Rows whose keys differ only in the lowest `block_bits` bits form a block that is summed by one task.
    Only one row per block passes through the unpartitioned window that sums across blocks.
    """
    blocked_df = df.withColumn("block", shiftright(sort_key, block_bits))
    sums = blocked_df.groupBy("block").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "block",
        *(coalesce(F.sum(name).over(preceding), lit(0)).alias(name) for name in values),
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(value).over(block_window)
        for name, value in values.items()
    }
    return (
        blocked_df.join(materialize_lookup(offsets), "block")
        .withColumns(totals)
        .drop("block")
    )
