"""Example-based tests for the indexing rules that turn tokens into postings."""

import random
from collections import Counter
from itertools import product

from pyspark.sql.functions import col, desc, when

from presslens.operators import countries
from presslens.operators.chunking import (
    build_prefix_mentions,
    chunk_tokens,
    extract_mentions,
    aggregate_chunks,
)
from presslens.operators.postings import Indexer
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import tokenize
from tests import awkward, examples
from tests.comparison import row_multiset

EXPECTED_CHUNK_MENTIONS = {
    "Jonas Mira Weiß": ["Jonas", "Mira", "Jonas Mira", "Weiß", "Jonas Mira Weiß"],
    "Jonas Karl Weiß": ["Jonas", "Karl", "Jonas Karl", "Weiß", "Jonas Karl Weiß"],
    "Velmar Neue Werft": ["Velmar", "Neue", "Werft", "Neue Werft"],
    "Mira Velmar Werft": ["Mira", "Velmar", "Werft"],
    "Mira lobt Werft": ["Mira"],
    "Frau Mira": ["Mira"],
    "Ost A B C": ["Ost", "A", "B", "A B", "C", "A B C"],
    "Mira  Weiß": ["Mira", "Weiß"],
    "Mira/Weiß": ["Mira", "Weiß", "Mira Weiß"],
    "Mira sieht die Neue Werft": ["Mira"],
}


def create_sentences_df(spark, texts):
    rows = [(article_id, 0, text) for article_id, text in enumerate(texts)]
    return examples.create_df(
        spark, "article_id int, sent_idx int, sentence string", rows
    )


def test_mentions_are_retained_tokens_and_chunk_prefixes(spark, indexer):
    mentions = (
        extract_mentions(
            create_sentences_df(spark, EXPECTED_CHUNK_MENTIONS), indexer.tagger
        )
        .orderBy("tok_idx", desc("kind"))
        .collect()
    )
    assert {
        text: [m.text for m in mentions if m.article_id == i]
        for i, text in enumerate(EXPECTED_CHUNK_MENTIONS)
    } == EXPECTED_CHUNK_MENTIONS


def test_filtering_tokens_before_shuffle_preserves_mentions(spark, indexer):
    words = ["Mira", "Velmar", "tavischen", "Werft", "die"]
    rng = random.Random(2)
    sentences = [" ".join(sequence) for sequence in product(words, repeat=6)] + [
        awkward.random_text(rng, 30) for _ in range(500)
    ]
    sentences = create_sentences_df(spark, sentences)
    unfiltered_mentions = build_prefix_mentions(
        chunk_tokens(indexer.tagger.tag(tokenize(sentences)))
    )
    columns = ("article_id", "tok_idx", "kind", "text", "label")
    assert row_multiset(
        extract_mentions(sentences, indexer.tagger), *columns
    ) == row_multiset(unfiltered_mentions, *columns)


def test_chunk_of_n_tokens_yields_2n_minus_1_mentions(spark, indexer):
    chunked = chunk_tokens(
        indexer.tagger.tag_for_chunking(
            create_sentences_df(spark, EXPECTED_CHUNK_MENTIONS)
        )
    )
    assert build_prefix_mentions(chunked).count() == sum(
        2 * len(chunk.words) - 1 for chunk in aggregate_chunks(chunked).collect()
    )


def test_duplicate_alias_resolves_to_last_gazetteer_line(gazetteer):
    expected = {
        "Nordland": "nordische nordisch nordland",
        "OstMarien": "ost marier marierin marisch ostmarien",
        "ObereTavia": "tavier tavierin oberetavia",
        "UntereTavia": "tavi tavisch unteretavia",
        "Velmar": "velme velmin velmar",
        "KapLun": "– kaplun",
    }
    pairs = [
        (alias, country)
        for country, aliases in expected.items()
        for alias in aliases.split()
    ]
    assert row_multiset(countries.build_alias_dictionary(gazetteer)) == Counter(pairs)


def test_country_lookup_prefers_exact_alias_and_falls_back_to_all_suffixes(
    spark, indexer
):
    expected = {
        "Nordische": ["Nordland"],
        "Nordisches": ["Nordland", "Nordland"],
        "Tavier": ["ObereTavia"],
        "tavischen": ["UntereTavia"],
        "Velmen": None,
        "Kap Lun": None,
        "Es": None,
    }
    mentions = examples.create_df(spark, "text string", [(text,) for text in expected])
    actual = countries.with_country_hits(mentions, indexer.countries).select(
        "text", "hits.country"
    )
    assert dict(actual.collect()) == expected


def test_indexes_single_article_end_to_end(spark, indexer):
    body = "Jonas Weiß Junior trifft den tavischen Minister.\nNordisches Lob/ freut Velmen!"
    postings = indexer.postings(
        examples.articles(spark, ("Nordlands Wahl", "201603010937", body))
    )

    expected = {
        (sent_idx, "title"): ["Nordlands", "Nordland", "Wahl"] for sent_idx in range(3)
    } | {
        (0, "body"): [
            "Jonas",
            "Jona",
            "Weiß",
            "Jonas Weiß",
            "Junior",
            "Jonas Weiß Junior",
            "tavischen",
            "Minister",
        ],
        (0, "country"): ["UntereTavia"],
        (2, "body"): ["Nordisches", "Nordische", "Lob", "Velmen"],
        (2, "country"): ["Nordland"] * 3,
    }
    rows = [(*key, entity) for key, entities in expected.items() for entity in entities]
    assert row_multiset(postings, "sent_idx", "origin", "entity") == Counter(rows)


def test_title_is_indexed_only_if_body_has_a_fragment(spark, indexer):
    articles = examples.articles(
        spark, ("Mira", None, None), ("Mira", None, "..."), ("Mira", "gestern", "")
    )
    assert row_multiset(
        indexer.postings(articles), "article_id", "entity", "published"
    ) == Counter([(3, "Mira", "gestern")])


def test_indexer_supports_custom_tagger(spark, gazetteer):
    class AcronymTagger(Tagger):
        def tag(self, tokens):
            is_acronym = col("token").rlike("^[A-Z]{2,}$")
            return tokens.withColumn(
                "label", when(is_acronym, "ORGANIZATION").otherwise("O")
            )

    articles = examples.articles(spark, (None, None, "Die XYZ AG lobt Mira"))
    postings = Indexer.of(AcronymTagger(), gazetteer).postings(articles)
    assert row_multiset(postings, "entity") == Counter([("XYZ",), ("AG",), ("XYZ AG",)])
