"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of name, and empty input yields empty output. See `presslens.llm` for null and duplicate id handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from presslens.folders import make_unique_path
from presslens.llm import language_id, line_dedup, quality, queries, simhash
from presslens.scaling import repartition_small_scan
from presslens.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a language in the corpus.

    Rows without a `lang` are excluded from training but still scored. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_by_language_score(docs, queries.train_with_holdout(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from sources where most texts fail a quality rule.

    Rows without a `source` are evaluated on their text only. Duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character or word, and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty. Null text stays null and has a null `n_chars`.
    """
    return line_dedup.deduplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return the segments. Null or empty text yields only the EOS id."""
    return queries.pack(docs)


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each output is written to the shared directory and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, repartition_small_scan(docs), sf_dir),
            make_unique_path(spark, name),
        )
    return docs
