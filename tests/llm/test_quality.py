"""Tests for document statistics (against Python and SQL references) and shrinkage of host failure rates."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from presslens.llm import quality, queries
from presslens.plans.sql import load_sql
from tests.comparison import assert_matches_sql, row_multiset
from tests.llm.texts import create_documents_df, random_prose, split_words


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        failed,
    )


def test_statistics_match_python_reference(spark, odd_corpus, texts):
    actual = sorted(
        row[:8] for row in queries.quality_verdicts(spark, odd_corpus).collect()
    )
    assert actual == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample"])
def test_verdicts_match_sql_reference(spark, request, corpus):
    tables_dir = request.getfixturevalue(corpus)
    sql = load_sql("quality_verdicts", queries.SQL_FOLDER)
    assert_matches_sql(queries.quality_verdicts(spark, tables_dir), sql, tables_dir)


def test_thresholds_are_inclusive(spark):
    rng = random.Random(0)
    texts = [
        random_prose(rng, 9),
        random_prose(rng, 10),
        *(f"a b c d e {random_prose(rng, n)} a b c d e" for n in (39, 40)),
    ]
    assert row_multiset(
        quality.filter_by_quality(create_documents_df(spark, enumerate(texts))),
        "doc_id",
    ) == Counter([(1,), (3,)])


def test_host_rejection_requires_sufficient_sample_size(spark):
    rng = random.Random(0)
    counts_by_host = {f"host{n}.example": (20, n % 3) for n in range(60)}
    counts_by_host |= {
        "https://WWW.Spam.example:80/page": (5, 95),
        "unlucky.example": (1, 2),
        None: (1, 50),
    }
    texts = [
        (text, host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [random_prose(rng, 20)] * n_passing + ["buy"] * n_failing
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(texts)]
    )

    passing_by_domain = {
        row.domain: row
        for row in quality.judge_quality(docs).filter("not base_failed").collect()
    }
    assert {domain for domain, row in passing_by_domain.items() if not row.kept} == {
        "spam.example"
    }
    assert passing_by_domain["spam.example"].host_rule == "short"
    assert (
        0.1
        < passing_by_domain["unlucky.example"].host_rate
        < 0.5
        < 0.9
        < passing_by_domain["spam.example"].host_rate
        < 0.95
    )
    assert quality.filter_by_quality(docs).count() == 60 * 20 + 2


def test_host_failures_are_aggregated_across_rules(spark, tmp_path):
    # The hosts and their low-quality documents are synthetic test data.
    rng = random.Random(0)
    clean_text, symbol_text = random_prose(rng, 30), f"{random_prose(rng, 30)} #$%&*"
    failing_texts = [
        "buy",
        "a b c d e " * 4,
        symbol_text,
        f"{clean_text}\nmenu\nmenu\nmenu",
    ]
    texts_by_host = {
        f"host{n}.example": [clean_text] * 20 + failing_texts[: n % 4]
        for n in range(20)
    }
    texts_by_host |= {
        "mixed.example": failing_texts * 25,
        "overlap.example": [clean_text] * 70 + ["#\n#"] * 30,
        "tiny.example": [symbol_text],
    }
    texts = [
        (text, host)
        for host, host_texts in texts_by_host.items()
        for text in host_texts
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(texts)]
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")

    verdicts = queries.quality_verdicts(spark, str(tmp_path))
    assert row_multiset(
        verdicts.filter("not host_ok"), "domain", "host_rule", "kept"
    ) == {("mixed.example", "any", False): 100}
    assert quality.filter_by_quality(docs).filter("source = 'mixed.example'").isEmpty()
    assert_matches_sql(
        verdicts, load_sql("quality_verdicts", queries.SQL_FOLDER), str(tmp_path)
    )
