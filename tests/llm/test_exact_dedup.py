"""Test chunk-based exact deduplication against grouping by the full text."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from presslens.llm import exact_dedup, queries
from presslens.llm.corpus import read_documents, select_texts
from presslens.llm.exact_dedup import ChunkingConfig
from presslens.plans.sql import load_sql
from tests.comparison import assert_matches_sql, row_multiset
from tests.llm.texts import create_documents_df, random_prose

SQL = load_sql("exact_duplicates", queries.SQL_FOLDER)


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample"])
def test_duplicate_groups_match_reference_sql(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    assert_matches_sql(queries.exact_duplicates(spark, folder), SQL, folder)


def test_chunk_hash_collisions_do_not_merge_distinct_texts(
    spark, odd_corpus, without_broadcasts
):
    one_bit_config = ChunkingConfig(mean_words=8, max_chars=50, hash_bits=1)
    assert_matches_sql(
        exact_dedup.exact_duplicates(read_documents(spark, odd_corpus), one_bit_config),
        SQL,
        odd_corpus,
    )


def test_chunks_respect_max_chars_and_reconstruct_text(spark, odd_corpus):
    texts_df = select_texts(read_documents(spark, odd_corpus), "doc_id", "text")
    for text, chunks in texts_df.select(
        "text", ChunkingConfig(mean_words=4, max_chars=30).chunks(col("text"))
    ).collect():
        assert "".join(chunks) == text
        assert max(map(len, chunks)) <= 30


def test_insertion_changes_only_adjacent_chunks(spark):
    text = random_prose(random.Random(0), 2000)
    docs = create_documents_df(spark, [(1, text), (2, f"new words in front {text}")])
    first, second = (
        set(row.recipe)
        for row in exact_dedup.build_chunk_recipes(
            docs, ChunkingConfig(mean_words=32)
        ).collect()
    )
    assert len(first ^ second) <= 3 < 30 < len(first)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        (2, "a  b"),
        (2, "a\nb"),
        (3, "a b"),
        (None, "a b"),
        (2, "other"),
        (None, None),
        (None, ""),
    ]
    assert row_multiset(
        exact_dedup.exact_duplicates(create_documents_df(spark, rows)).drop(
            "text_sha256"
        )
    ) == Counter(
        [
            *[(2, 2, 4, True), (2, 2, 4, False), (3, 2, 4, False), (None, 2, 4, False)],
            *[(2, 2, 1, True), (None, None, 2, True), (None, None, 2, False)],
        ]
    )
