"""Tests for the trained models: held-out accuracy, label leakage and invariance to irrelevant inputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from presslens.models import neighbours
from presslens.models.sentiment import SentimentModel
from presslens.models.tagger import TrainedTagger
from presslens.operators.chunking import (
    build_prefix_mentions,
    chunk_tokens,
    extract_mentions,
)
from presslens.operators.tokens import extract_sentences, tokenize
from presslens.plans.inputs import Collection
from presslens.plans.models import queries
from presslens.plans.sql import load_sql
from presslens.sources.tables import write_table
from tests import brute_force, examples
from tests.comparison import row_multiset, connect


def make_sql_runner(folder: str, result_df):
    """Return a function that runs a SQL query and fetches the first row.

    Queries can read the tables in `folder`, as well as `result_df` under the name `result`.
    """
    connection = connect(folder)
    connection.register("result", result_df.toArrow())
    return lambda sql: connection.sql(sql).fetchall()[0]


def test_tagger_generalizes_to_held_out_texts_and_unseen_words(spark, sample):
    run_sql = make_sql_runner(sample, queries.tag_model(spark, sample))
    f1_sql = """
        SELECT 2 * count(*) FILTER (label = predicted AND label <> 'O')
            / (count(*) FILTER (label NOT IN ('', 'O')) + count(*) FILTER (predicted <> 'O'))
        FROM result JOIN tagged_tokens USING (text_id, sent_idx, tok_idx, token) WHERE held_out
    """
    token_count = run_sql("SELECT count(*) FROM tagged_tokens")
    assert (
        run_sql("SELECT count(*) FROM result WHERE held_out = (text_id % 5 = 0)")
        == token_count
    )
    assert run_sql(f1_sql)[0] >= 0.85
    assert (
        run_sql(
            f"{f1_sql} AND token NOT IN (SELECT token FROM result WHERE NOT held_out)"
        )[0]
        >= 0.7
    )


@pytest.mark.parametrize(
    ("query", "name", "altered"),
    [
        (
            queries.tag_model,
            "tagged_tokens",
            "if(text_id % 5 = 0, 'NEW', label) AS label",
        ),
        (
            queries.sentiment_model,
            "rated_sentences",
            "if(sentence_id % 5 = 0, 4, rating) AS rating",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_sample, tmp_path, query, name, altered
):
    connect(odd_sample).sql(f"SELECT * REPLACE ({altered}) FROM {name}").write_parquet(
        f"{tmp_path}/{name}.parquet"
    )
    assert row_multiset(query(spark, str(tmp_path))) == row_multiset(
        query(spark, odd_sample)
    )


def test_training_rejects_high_cardinality_label_column(spark, odd_sample):
    with pytest.raises(ValueError, match="labels"):
        TrainedTagger.train(
            Collection(spark, odd_sample).annotated().withColumn("label", col("token"))
        )


def test_mention_extraction_shuffles_once_and_preserves_all_mentions(
    spark, odd_sample, capsys
):
    tables = Collection(spark, odd_sample)
    tagger = TrainedTagger.train(tables.annotated())
    sentences = extract_sentences(tables["articles"].select("article_id", "body"))
    mentions = extract_mentions(sentences, tagger)
    mentions.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1
    assert row_multiset(mentions) == row_multiset(
        build_prefix_mentions(chunk_tokens(tagger.tag(tokenize(sentences))))
    )


def test_tagger_trained_without_entities_predicts_no_entities(spark, odd_sample):
    tagger = TrainedTagger.train(
        Collection(spark, odd_sample).annotated().filter("label = ''")
    )
    tokens = tokenize(
        extract_sentences(examples.articles(spark, (None, None, "Mira Weiß 😀")))
    )
    assert row_multiset(tagger.tag(tokens), "label") == {("O",): 3}


def test_saved_tagger_postings_approximate_lexicon_postings(spark, sample):
    run_sql = make_sql_runner(sample, queries.model_entity_postings(spark, sample))
    precision_recall = run_sql(f"""
        SELECT count(a + b) / count(a), count(a + b) / count(b)
        FROM (SELECT DISTINCT article_id, entity, title_hash, 1 AS a FROM result)
        FULL JOIN (SELECT DISTINCT article_id, entity, title_hash, 1 AS b FROM ({load_sql("entity_postings")}))
            USING (article_id, entity, title_hash)
        """)
    assert min(precision_recall) >= 0.75

    sentence_counts_sql = f"(SELECT article_id, count(*) AS n FROM ({load_sql('sentence_split')}) GROUP BY ALL)"
    title_postings_sql = (
        f"result JOIN {sentence_counts_sql} USING (article_id) WHERE origin = 'title'"
    )
    assert run_sql(f"SELECT bool_and(postings % n = 0) FROM {title_postings_sql}")[0]
    countries_sql = f"(SELECT country FROM ({load_sql('country_dictionary')}))"
    assert run_sql(
        f"SELECT bool_and(entity IN {countries_sql}) FROM result WHERE origin = 'country'"
    )[0]
    postings_expr = "list((origin, entity, postings) ORDER BY origin, entity)"
    counts_sql = f"(SELECT article_id, {postings_expr} AS own FROM result GROUP BY ALL)"
    duplicates_sql = f"SELECT count(DISTINCT own) AS n FROM articles JOIN {counts_sql} USING (article_id) GROUP BY title, body"
    assert run_sql(f"SELECT max(n) FROM ({duplicates_sql} HAVING count(*) > 1)") == (1,)


def test_sentiment_model_outperforms_neutral_baseline(spark, sample):
    run_sql = make_sql_runner(sample, queries.sentiment_model(spark, sample))
    model_mae, baseline_mae = run_sql(
        "SELECT avg(abs(predicted - rating)), avg(abs(2 - rating)) "
        "FROM result JOIN rated_sentences USING (sentence_id) WHERE held_out"
    )
    assert model_mae <= 0.7 * baseline_mae


def test_saved_sentiment_model_scores_only_first_fragment(spark, tmp_path):
    train_rows = [("ein guter Tag", 4), ("ein übler Tag", 0), ("ein Tag", 2)] * 30 + [
        ("gut", None),
        ("gut", -9),
        (None, 4),
    ]
    SentimentModel.train(
        examples.create_df(spark, "sentence string, rating int", train_rows)
    ).save(str(tmp_path / "model"))
    expected = {
        "Gutes. übles übles": 4,
        "ü/ble": 0,
        "gut gut gut": 4,
        ".gut": 2,
        "": 2,
        None: 2,
        "fremd": 2,
    }
    sentences = examples.create_df(
        spark, "sentence string", [(text,) for text in expected]
    )
    assert (
        dict(SentimentModel.load(str(tmp_path / "model")).rate(sentences).collect())
        == expected
    )


def test_topics_align_with_sections_and_depend_only_on_features(spark, sample):
    run_sql = make_sql_runner(sample, queries.article_topics(spark, sample))
    features_sql = f"""(
        SELECT article_id, list(DISTINCT text ORDER BY text) AS names FROM ({load_sql("extract_mentions")})
        WHERE label IN ('PERSON', 'ORGANIZATION') GROUP BY article_id
    )"""
    join_sql = f"result FULL JOIN {features_sql} USING (article_id)"
    assert run_sql(
        f"SELECT bool_and(features IS NOT DISTINCT FROM len(names) AND topic BETWEEN 0 AND 11) FROM {join_sql}"
    )[0]
    assert run_sql(
        f"SELECT max(n) FROM (SELECT count(DISTINCT topic) AS n FROM {join_sql} GROUP BY names)"
    ) == (1,)

    def compute_section_purity(group_expr: str) -> float:
        counts_sql = f"SELECT {group_expr} AS unit, count(*) AS n FROM result JOIN articles USING (article_id)"
        max_counts_sql = f"SELECT max(n) AS best, sum(n) AS n FROM ({counts_sql} WHERE section NOTNULL GROUP BY unit, section)"
        return run_sql(
            f"SELECT sum(best) / sum(n) FROM ({max_counts_sql} GROUP BY unit)"
        )[0]

    assert compute_section_purity("topic") >= compute_section_purity("'all'") + 0.15


def test_nearest_neighbours_have_high_recall_and_cooccur_in_articles(
    spark, sample, tmp_path
):
    postings = Collection(spark, sample)["posting_archive"]
    vectors = write_table(
        neighbours.embed_entities(postings), str(tmp_path / "vectors")
    )
    actual = (
        neighbours.find_nearest_neighbours(vectors).orderBy("entity", "rank").collect()
    )

    articles_by_entity = brute_force.articles_by_entity(postings.collect())
    names, matrix = zip(*vectors.orderBy("entity").collect())
    assert set(names) == {
        entity for entity, articles in articles_by_entity.items() if len(articles) >= 5
    }
    unit_vectors = np.array(matrix) / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert unit_vectors.shape[1] == 50
    similarities = unit_vectors @ unit_vectors.T
    entity_index = {name: i for i, name in enumerate(names)}
    np.fill_diagonal(similarities, -2)
    top5_thresholds = np.sort(similarities, axis=1)[:, -5]

    assert [(row.entity, row.rank) for row in actual] == [
        (name, rank) for name in names for rank in range(1, 6)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.entity, -row.similarity, row.neighbour)
    )
    expected = [
        similarities[entity_index[row.entity], entity_index[row.neighbour]]
        for row in actual
    ]
    assert [row.similarity for row in actual] == pytest.approx(expected)
    assert (
        np.mean(
            [
                row.similarity >= top5_thresholds[entity_index[row.entity]] - 1e-9
                for row in actual
            ]
        )
        >= 0.93
    )
    assert (
        np.mean(
            [
                bool(articles_by_entity[row.entity] & articles_by_entity[row.neighbour])
                for row in actual
            ]
        )
        >= 0.8
    )


@pytest.mark.parametrize("count", [0, 1, 3, 12])
def test_each_entity_gets_all_available_neighbours_up_to_five(spark, count):
    rows = [
        (f"E{n:02}", [1.0, 0.0] if n > 1 else [-float(n), 1.0]) for n in range(count)
    ]
    result_df = neighbours.find_nearest_neighbours(
        examples.create_df(spark, "entity string, vector array<float>", rows)
    )
    non_self_pairs = result_df.filter(col("entity") != col("neighbour"))
    assert row_multiset(non_self_pairs, "entity") == Counter(
        {(name,): min(5, count - 1) for name, _ in rows}
    )


@pytest.mark.parametrize("noise", [0, 0.01], ids=["copies", "clusters"])
def test_outlier_entity_gets_five_neighbours(spark, noise):
    vectors = np.eye(8)[[i % 5 for i in range(400)] + [7]]
    vectors[:400, :5] += noise * np.random.default_rng(0).normal(size=(400, 5))
    rows = [(f"E{i:03}", vector) for i, vector in enumerate(vectors.tolist())]
    actual = neighbours.find_nearest_neighbours(
        examples.create_df(spark, "entity string, vector array<float>", rows)
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (name, rank) for name, _ in rows for rank in range(1, 6)
    )
    assert all(
        row.similarity == 0 if row.entity == "E400" else row.similarity > 0.99
        for row in actual
    )
