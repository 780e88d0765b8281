"""Queries that run each operator with production settings on a directory's `documents` table."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from presslens.folders import make_unique_path
from presslens.llm import (
    bpe,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
)
from presslens.llm.corpus import read_documents
from presslens.llm.tokenizing import LibraryEncoder, get_tokenizer_path

# Directory of the DuckDB reference SQL that defines the expected output of some of these queries.
SQL_FOLDER = Path(__file__).parent

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

# End-of-document token IDs for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 1, 0


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document after removing lines within one character or word edit of an earlier line."""
    return line_dedup.deduplicate_lines(
        read_documents(spark, sf_dir).select("doc_id", "text"), with_counts=True
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it and its source pass the quality rules."""
    return quality.judge_quality(read_documents(spark, sf_dir))


def context_limit_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each context limit, count the documents that fit and the tokens kept and dropped by truncation."""
    lengths = token_counts.token_lengths(
        read_documents(spark, sf_dir), _load_encoder(BYTE_TOKENIZER)
    )
    return token_counts.evaluate_context_limits(
        token_counts.compute_length_histogram(lengths)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    folder = make_unique_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, sf_dir),
        folder,
        _load_encoder(WORD_TOKENIZER),
        FILE_END_ID,
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.exact_duplicates(read_documents(spark, sf_dir))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a packed training sequence."""
    return pack(read_documents(spark, sf_dir)).drop("ids")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.round_trip(
        read_documents(spark, sf_dir),
        bpe.ByteBpe.from_file(get_tokenizer_path(BYTE_TOKENIZER)),
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the documents outside the holdout set."""
    docs = read_documents(spark, sf_dir)
    predictions = language_id.identify_languages(docs, train_with_holdout(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


QUERIES = (
    deduplicated_lines,
    quality_verdicts,
    context_limit_totals,
    stored_token_ids,
    exact_duplicates,
    near_duplicates,
    packed_pieces,
    bpe_round_trip,
    predicted_languages,
)


def train_with_holdout(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language identification model, holding out about 20% of the documents to evaluate accuracy."""
    return language_id.train_language_model(docs.filter(~_is_held_out()))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of `SEQUENCE_TOKENS`, returning each chunk with its token IDs and their checksum."""
    return packing.pack_documents(
        docs, _load_encoder(WORD_TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _load_encoder(name: str) -> LibraryEncoder:
    return LibraryEncoder.from_file(get_tokenizer_path(name))
