"""Schemas, readers and writers for the Parquet tables of a news corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "articles": "article_id bigint, title string, section string, url string, published string, body string",
    "entity_lexicon": "token string, label string",
    "feed_lines": "line_id bigint, file_name string, line string",
    "gazetteer": "ordinal bigint, country string, forms string, stray string",
    "lemma_forms": "form string, lemma string",
    "marked_articles": "text_id bigint, title string, body string",
    "marked_mentions": (
        "text_id bigint, sent_idx int, tok_idx int, mention string, kind string, label string, chain int"
    ),
    "pages": "page_id bigint, url string, html string",
    "parsed_tokens": "text_id bigint, sent_idx int, tok_idx int, token string, head_idx int, relation string",
    "polarity_words": "token string, polarity int",
    "posting_archive": "entity string, title_hash int, published string",
    "posting_lines": "line_id bigint, line string",
    "rated_sentences": "sentence_id bigint, sentence string, rating int",
    "search_requests": "request_id bigint, term string, second_term string, from_day date, to_day date",
    "tagged_tokens": (
        "text_id bigint, sent_idx int, tok_idx int, token string, begin_pos int, end_pos int, "
        "label string, tag string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return read_table_at(spark, f"{folder}/{name}.parquet", name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at `path` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `folder` using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
