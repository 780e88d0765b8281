"""Tests that batched tagger training and inference match Spark's row-wise equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lead, lit

from presslens.models.murmur import hash_numbers, hash_texts
from presslens.models.tagger import TrainedTagger
from presslens.operators.chunking import filter_mention_tokens
from presslens.operators.tokens import TOKEN_KEY, sentence_window, tokenize
from tests import examples
from tests.comparison import row_multiset

# All sentences and words are synthetic test data.
SENTENCES = [
    "Die Zeitung lobt Mira Weiß und das Wetter.",
    "Gestern sah Mira in Nordland 12 Häuser der UNO?",
    "Das Fest in Nordlands Süden gefiel Özlem",
    "Özlem Weiß liest die Zeitung, sagte Mira!",
]
LABEL_SQL = "CASE WHEN token IN ('Mira', 'Özlem') THEN 'PERSON' WHEN token LIKE 'Nordland%' THEN 'LOCATION' ELSE 'O' END"
EDGE_CASE_WORDS = [
    None,
    "",
    "sss",
    "?!",
    ".!",
    "ÄÖÜ",
    "ǅx",
    "𝐀𝐁c",
    "😀",
    "a\x00",
    "٣",
    "ß" * 3000,
]


def texts(spark, sentences) -> DataFrame:
    rows = [(article_id, 0, sentence) for article_id, sentence in enumerate(sentences)]
    return examples.create_df(
        spark, "article_id bigint, sent_idx int, sentence string", rows
    ).coalesce(1)


def with_reference_features(tokens: DataFrame) -> DataFrame:
    """Add the hashed features that saved models depend on, using a SQL reference implementation."""

    def feature_hash_sql(column: str, template: str = "@") -> str:
        return f"if(NOT contains('.?!:\\n', @), hash({template}), 0)".replace(
            "@", column
        )

    shape_sql = r"""CASE WHEN @ RLIKE r'^\p{Lu}{2}' THEN '<acronym>'
        WHEN @ RLIKE r'^\p{Lu}' THEN if(length(@) > 5, '<Long>', '<Short>')
        WHEN @ RLIKE '^[0-9]' THEN '<number>' WHEN length(@) > 5 THEN '<long>' ELSE @ END"""
    token_shape, prev2_shape, prev_shape, next_shape = (
        feature_hash_sql(column, shape_sql)
        for column in ("token", "two_before", "before", "after")
    )
    stem = "trim(TRAILING 's' FROM token)"
    features = [
        feature_hash_sql("token"),
        stem,
        "left(token, 7)",
        "right(token, 6)",
        *(f"right({stem}, {n})" for n in (1, 2, 3, 4)),
    ]
    features += [
        feature_hash_sql("before"),
        feature_hash_sql("before", "right(@, 2)"),
        feature_hash_sql("after", "right(@, 2)"),
        prev_shape,
        next_shape,
    ]
    features += [
        f"struct({prev_shape}, {next_shape})",
        f"if({prev_shape} != 0, struct({prev2_shape}, {prev_shape}), null)",
    ]
    offsets = {"two_before": -2, "before": -1, "after": 1}
    tokens_with_context = tokens.withColumns(
        {
            name: lead("token", offset).over(sentence_window())
            for name, offset in offsets.items()
        }
    )
    hashes = [
        expr(f"hash({feature_idx}, {token_shape}, {feature})")
        for feature_idx, feature in enumerate(features)
    ]
    return tokens_with_context.withColumn("clues", array(*hashes))


@pytest.fixture(scope="module")
def annotated(spark) -> DataFrame:
    return (
        tokenize(texts(spark, SENTENCES * 5))
        .withColumn("label", expr(LABEL_SQL))
        .localCheckpoint()
    )


@pytest.fixture(scope="module")
def tagger(annotated) -> TrainedTagger:
    return TrainedTagger.train(annotated, hash_bits=8)


def test_batch_hashing_matches_spark_sql_hash(spark):
    words = EDGE_CASE_WORDS + [
        "Größenwahn" * 2 + "ä" * length + "x" for length in range(40)
    ]
    words_df = examples.create_df(spark, "word string", [(word,) for word in words])
    seeds = hash_numbers(np.full(len(words), 7, np.uint32))
    hashes = hash_texts(pa.array(words), seeds).view(np.int32).tolist()
    assert dict(zip(words, hashes)) == dict(
        words_df.selectExpr("word", "hash(7, word)").collect()
    )


def test_tagger_matches_row_wise_reference_pipeline(spark, annotated, tagger, tmp_path):
    hasher, regression, label_decoder = tagger.model.stages
    training_df = (
        with_reference_features(annotated)
        .select("clues", "label")
        .union(spark.sql("SELECT array(), 'O'"))
    )
    indexed_df = training_df.withColumn(
        "label", array_position(lit(label_decoder.getLabels()), col("label")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=15,
        regParam=0.3 / training_df.count(),
        standardization=False,
    )
    reference_model = estimator.fit(hasher.transform(indexed_df))
    assert np.allclose(
        regression.coefficientMatrix.toArray(),
        reference_model.coefficientMatrix.toArray(),
        atol=1e-7,
    )
    assert np.allclose(
        regression.interceptVector.toArray(),
        reference_model.interceptVector.toArray(),
        atol=1e-7,
    )

    pipeline = PipelineModel([hasher, reference_model, label_decoder])
    pipeline.save(f"{tmp_path}/model")
    words = [
        word
        for edge_case in EDGE_CASE_WORDS
        for word in (edge_case, "Mira", "in", "Nordland")
    ]
    rows = [(1, 0, tok_idx, word) for tok_idx, word in enumerate(words)]
    tokens = examples.create_df(
        spark, "article_id bigint, sent_idx int, tok_idx int, token string", rows
    )
    expected_labels = row_multiset(
        pipeline.transform(with_reference_features(tokens)), *TOKEN_KEY, "label"
    )
    assert (
        row_multiset(
            TrainedTagger.load(f"{tmp_path}/model").tag(tokens), *TOKEN_KEY, "label"
        )
        == expected_labels
    )


def test_tag_for_chunking_keeps_only_entity_tokens_and_next_token(spark, tagger):
    tagged_df = tagger.tag_for_chunking(texts(spark, SENTENCES[:1]))
    assert row_multiset(tagged_df, "token", "label") == {
        ("Mira", "PERSON"): 1,
        ("Weiß", "O"): 1,
    }


@pytest.mark.parametrize(
    "sentences",
    [
        [None, "", " "],
        [*SENTENCES, "Mira", "Weiß", None, "Mira über Ämter " * 500, *EDGE_CASE_WORDS],
    ],
)
def test_sentences_in_same_batch_are_tagged_independently(spark, tagger, sentences):
    sentences_df = texts(spark, sentences)
    assert row_multiset(
        filter_mention_tokens(tagger.tag_for_chunking(sentences_df))
    ) == row_multiset(filter_mention_tokens(tagger.tag(tokenize(sentences_df))))
