"""Test the language identification model for held-out accuracy and invariance to irrelevant inputs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, split

from presslens.llm import language_id, queries
from presslens.llm.corpus import read_documents
from tests.comparison import row_multiset
from tests.llm.texts import create_documents_df, random_prose


@pytest.fixture(scope="module")
def docs(spark, sample):
    return read_documents(spark, sample).withColumn(
        "unseen", expr("crc32(string(doc_id)) % 5 = 0")
    )


@pytest.fixture(scope="module")
def model(docs):
    return queries.train_with_holdout(docs)


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, sample, docs):
    rows = queries.predicted_languages(spark, sample).join(docs, "doc_id").collect()
    assert all(row.held_out == row.unseen and 0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_model_is_independent_of_held_out_labels_sources_and_row_order(docs, model):
    modified_df = docs.withColumns(
        {"lang": expr("if(unseen, 'xx', lang)"), "source": lit("other")}
    ).repartition(5)
    retrained = queries.train_with_holdout(modified_df)
    assert (retrained.languages, retrained.calibration) == (
        model.languages,
        model.calibration,
    )
    assert (retrained.embeddings == model.embeddings).all()


def test_single_word_scores_are_calibrated_and_rejection_improves_precision(
    docs, model
):
    words_df = docs.filter("unseen").select(
        "lang", explode(F.slice(split("text", " "), 3, 20)).alias("text")
    )
    rows = (
        language_id.identify_languages(words_df, model)
        .filter("lang_pred != 'und'")
        .collect()
    )
    correct = np.array([row.lang_pred == row.lang for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    rejected = np.array([row.rejected for row in rows])
    assert correct[~rejected].mean() > correct.mean() > correct[rejected].mean()


def test_prediction_uses_full_text_and_rejects_unseen_scripts(spark, docs, model):
    english, german = (
        docs.filter(f"lang = '{lang}' and n_chars > 3000").first().text
        for lang in ("en", "de")
    )
    texts = [
        f"{english} {german * 300}",
        random_prose(random.Random(0), 200, "бгджзлпфцчшщыэюя"),
        None,
        "",
        "12 -- 😀",
    ]
    actual = (
        language_id.identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (actual[0].lang_pred, actual[0].rejected) == ("de", False)
    assert actual[1].lang_pred in model.languages and actual[1].rejected
    assert {row[-3:] for row in actual[2:]} == {("und", 0.0, True)}


@pytest.mark.parametrize(("lang", "answer"), [(None, "und"), ("en", "en")])
def test_model_with_at_most_one_language_accepts_alphabetic_text(spark, lang, answer):
    docs = create_documents_df(
        spark, [(1, "the harbour is calm", lang), (2, "42", "xx")]
    )
    actual_df = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert row_multiset(actual_df, "lang_pred", "rejected") == Counter(
        [(answer, False), ("und", True)]
    )
