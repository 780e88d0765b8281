"""Tests for token totals, quantiles and truncated totals against values computed directly from document lengths."""

import numpy as np

from presslens.llm import queries, token_counts
from tests.examples import create_df
from tests.llm.texts import reference_token_ids


def test_totals_are_exact_for_every_context_limit(spark, odd_corpus, texts):
    lengths = np.array(
        [len(ids) for ids in reference_token_ids(queries.BYTE_TOKENIZER, texts)]
    )
    actual = (
        queries.context_limit_totals(spark, odd_corpus)
        .toArrow()
        .sort_by("context_limit")
        .to_pydict()
    )

    limits = np.arange(lengths.max() + 1)[:, None]
    truncated_totals = np.minimum(lengths, limits).sum(axis=1)
    assert actual == {
        "context_limit": limits.ravel().tolist(),
        "n_docs": (lengths == limits).sum(axis=1).tolist(),
        "docs_over": (lengths > limits).sum(axis=1).tolist(),
        "quantile": (lengths <= limits).mean(axis=1).tolist(),
        "truncated_tokens": truncated_totals.tolist(),
        "lost_tokens": (lengths.sum() - truncated_totals).tolist(),
        "total_docs": [len(lengths)] * len(limits),
        "total_tokens": [lengths.sum()] * len(limits),
    }


def test_quantile_is_smallest_length_reaching_cumulative_fraction(spark):
    lengths = create_df(
        spark, "n_tokens bigint", [(n,) for n in [2, 2, 2, 5, 5, 5, 5, 9, 9, 40]]
    )
    limits = token_counts.evaluate_context_limits(
        token_counts.compute_length_histogram(lengths)
    )
    expected = {0.0: 2, 0.3: 2, 0.31: 5, 0.7: 5, 0.9: 9, 0.901: 40, 1.0: 40}
    assert (
        dict(token_counts.compute_length_quantiles(limits, list(expected)).collect())
        == expected
    )
