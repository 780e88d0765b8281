"""Exact corpus token counts for all context limits, computed from a histogram of document lengths."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from presslens.llm.batches import map_texts
from presslens.llm.corpus import select_texts, with_running_totals
from presslens.llm.tokenizing import Encoder
from presslens.scaling import materialize, get_shuffle_partitions
from presslens.workers import broadcast_object

# Running totals are partitioned into blocks of 2 ** 8 consecutive limits, each summed by a single task.
_BLOCK_BITS = 8


def token_lengths(
    docs: DataFrame, encoder: Encoder, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each input row, including duplicates. Null or empty text has zero tokens."""
    encoder_bc = broadcast_object(docs.sparkSession, encoder)
    texts = select_texts(docs, id_col, text_col)
    return map_texts(
        texts,
        lambda batch: {"n_tokens": pa.array(encoder_bc.value.encode(batch).lengths)},
        "n_tokens bigint",
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Count documents (`n_docs`) by `n_tokens`. Histograms from different corpora can be merged by summing."""
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def evaluate_context_limits(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for each `context_limit` from 0 to the maximum document length.

    `n_docs` counts documents of exactly that length and `docs_over` counts longer ones. `quantile` is the fraction
    that fits. Truncating every document to the limit keeps `truncated_tokens` and drops `lost_tokens`.
    `total_docs` and `total_tokens` are the same in every row. For higher limits, use the row with the largest limit.
    An empty corpus returns no rows.
    """
    spark = histogram.sparkSession
    histogram = materialize(histogram)
    totals = histogram.agg(
        F.max("n_tokens") + 1, F.sum("n_docs"), F.sum(col("n_tokens") * col("n_docs"))
    ).first()
    num_limits, total_docs, total_tokens = (total or 0 for total in totals)

    all_limits = spark.range(
        num_limits, numPartitions=get_shuffle_partitions(spark)
    ).select("id", lit(0))
    counts = histogram.select(col("n_tokens").alias("context_limit"), "n_docs").union(
        all_limits
    )
    dense_counts = counts.groupBy("context_limit").agg(F.sum("n_docs").alias("n_docs"))

    limit = col("context_limit")
    n_docs = col("n_docs")
    suffix_sums = with_running_totals(
        dense_counts, -limit, _BLOCK_BITS, docs_from=n_docs, tokens_from=limit * n_docs
    )
    docs_over = col("docs_from") - n_docs
    lost_tokens = col("tokens_from") - limit * col("docs_from")
    return suffix_sums.select(
        "context_limit",
        "n_docs",
        docs_over.alias("docs_over"),
        ((total_docs - docs_over) / max(total_docs, 1)).alias("quantile"),
        (total_tokens - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
        lit(total_docs).cast("bigint").alias("total_docs"),
        lit(total_tokens).cast("bigint").alias("total_tokens"),
    )


def compute_length_quantiles(
    limit_stats: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact document length quantiles from the output of `evaluate_context_limits`.

    For each probability (`share`), `n_tokens` is the smallest document length that covers at least that
    fraction of the documents.
    """
    candidates = limit_stats.filter("n_docs > 0").withColumn(
        "share", explode(lit([Decimal(str(p)) for p in probabilities]))
    )
    eligible = candidates.filter("total_docs - docs_over >= share * total_docs")
    return eligible.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("context_limit").alias("n_tokens")
    )
