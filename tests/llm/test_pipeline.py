"""End-to-end pipeline tests, plus tests of every stage and query on empty and edge-case tables."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from presslens.llm import (
    bpe,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    quality,
    queries,
    simhash,
    token_counts,
    token_files,
)
from presslens.llm.__main__ import main
from presslens.llm.corpus import read_documents
from presslens.llm.tokenizing import get_tokenizer_path
from presslens.scaling import materialize_as_table
from tests.comparison import row_multiset
from tests.llm.texts import create_documents_df, random_prose

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *[
        "document",
        "decision",
        "Prediction",
        "row",
        "place",
        "line",
        "digest",
        "score",
        "rejected",
        "kept",
    ],
    *["domain", "ids", "length", "count", "first", "lane", "a.b"],
]

TEXT, OTHER = (random_prose(random.Random(seed), 40, "aeinrst") for seed in (1, 2))
EDGE_CASE_DOCUMENTS = [
    (1, TEXT, "en", "a"),
    (1, TEXT, "en", "a"),
    (None, OTHER, "en"),
    (2, None),
    (3, "", "en", "a"),
    (None,),
]


def test_each_stage_removes_expected_content(spark, sample, tmp_path):
    clean_df = queries.quality_verdicts(spark, sample).filter(
        "kept and n_repeat_words = 0 and n_words > 1500"
    )
    words = (
        read_documents(spark, sample)
        .join(clean_df, "doc_id")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    base_text = " ".join(words[::-1] + words[::2] + words[::3])
    extra_line = " ".join(words[::5])
    injected_texts = {
        -1: "1 2 3 4 5 6 7 8 9 10 11 12",
        -2: f"{' '.join(words[:6])} " * 30,
        -6: base_text,
        -5: f"{base_text}!\n{extra_line}",
        -4: base_text.replace(" ", "  "),
        -3: f"{' '.join(words[::-1])}\n{' '.join(words[::2] + words[::3])}",
    }
    docs = materialize_as_table(
        read_documents(spark, sample).union(
            create_documents_df(spark, injected_texts.items())
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(
            dict(docs.filter("doc_id < 0").select("doc_id", "text").collect())
        )
    assert [sorted(output) for output in stage_outputs[:2]] == [
        [-6, -5, -4, -3, -2],
        [-6, -5, -4, -3],
    ]
    assert stage_outputs[2] == {
        -6: base_text,
        -5: extra_line,
        -4: "",
        -3: injected_texts[-3],
    }
    assert stage_outputs[3] == {-6: base_text, -5: extra_line, -4: ""}
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert row_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0"), "doc_id"
    ) == row_multiset(docs, "doc_id")


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_languages, [1, 1, None]),
        (corpus_pipeline.filter_quality, [1, 1, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 1, None, 2, 3, None]),
        (corpus_pipeline.remove_near_duplicates, [1, None, 2]),
        (corpus_pipeline.pack_sequences, [1, 1, None, 2, 3, None]),
    ],
)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(spark, stage, ids):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )
    result = stage(spark, docs, "unused")
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    if stage is not corpus_pipeline.pack_sequences:
        assert result.columns == docs.columns
        assert {
            value for row in rows for value in row[-len(CONFLICTING_COLUMN_NAMES) :]
        } == {"mine"}


def test_operators_use_custom_id_and_text_columns_despite_name_conflicts(
    spark, encoder, tmp_path
):
    def round_trip_token_files(docs, **column_args):
        output_dir = str(tmp_path / f"tokens-{len(column_args)}")
        token_files.write_token_files(
            docs, output_dir, encoder, end_id=1, **column_args
        )
        return token_files.read_token_files(spark, output_dir)

    def deduplicate_text(docs, **column_args):
        return line_dedup.deduplicate_lines(docs, **column_args).select(
            column_args.get("text_col", "text")
        )

    def predict_languages(docs, text_col="text", **_):
        return language_id.identify_languages(docs, model, text_col).select(
            "lang_pred", "score", "rejected"
        )

    baseline_df = create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (4, TEXT)])
    renamed_df = baseline_df.withColumnsRenamed({"doc_id": "key", "text": "body"})
    conflicting_df = renamed_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "doc_id", "text"]}
    )
    model = queries.train_with_holdout(baseline_df)
    codec = bpe.ByteBpe.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    for operator in [
        *[
            round_trip_token_files,
            deduplicate_text,
            predict_languages,
            quality.judge_quality,
            exact_dedup.exact_duplicates,
            simhash.near_duplicates,
        ],
        partial(token_counts.token_lengths, encoder=encoder),
        partial(packing.pack_documents, encoder=encoder, capacity=1, end_id=0),
        partial(bpe.round_trip, bpe=codec),
    ]:
        actual = operator(conflicting_df, id_col="key", text_col="body")
        assert row_multiset(actual.drop("sequence_id", "ids")) == row_multiset(
            operator(baseline_df).drop("sequence_id", "ids")
        )


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_covers_every_edge_case_row(spark, tmp_path, query):
    create_documents_df(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = query(spark, str(tmp_path))
    if "doc_id" in result.columns:
        assert row_multiset(result, "doc_id") == Counter(
            row[:1] for row in EDGE_CASE_DOCUMENTS
        )
    else:
        assert result.first().total_docs == len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["exact-duplicates", f"--tables={odd_corpus}", f"--output={tmp_path}/out"])
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out")) == row_multiset(
        queries.exact_duplicates(spark, odd_corpus)
    )


def test_pipeline_output_is_unchanged_without_broadcast_joins(
    spark, odd_corpus, request
):
    def collect_pieces() -> Counter:
        return row_multiset(
            corpus_pipeline.run(spark, odd_corpus), "doc_id", "piece", "ids_crc32"
        )

    with_broadcasts = collect_pieces()
    request.getfixturevalue("without_broadcasts")
    assert collect_pieces() == with_broadcasts != Counter()
