"""Test that sequence packing places every piece exactly once and uses a near-optimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from presslens.llm import configuration_lp, packing, queries
from tests.llm.texts import create_documents_df, reference_token_ids


def histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def count_packed_sequences(demand: np.ndarray) -> int:
    plan = configuration_lp.pack_histogram(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, count in plan:
        assert (
            0 < sum(length * copies for length, copies in configuration) < len(demand)
        )
        for length, copies in configuration:
            packed_counts[length] += copies * count
    assert (packed_counts == demand).all()
    return sum(count for _, count in plan)


def test_knapsack_table_matches_brute_force():
    prices = np.array([0, 0, 0, 2.0, 3.1, 0, 0, 5.5, 0, 0, 0, 0, 0, 0])
    choices = [
        choice
        for count in range(5)
        for choice in combinations_with_replacement([3, 4, 7], count)
    ]
    expected = [
        max(prices[list(c)].sum() for c in choices if sum(c) <= capacity)
        for capacity in range(len(prices))
    ]
    assert configuration_lp.solve_knapsack(prices)[0] == pytest.approx(expected)


def test_configuration_lp_outperforms_best_fit_decreasing():
    """Use the classic worst case, where best-fit decreasing needs 11,000 sequences and the optimum is 9,000."""
    assert (
        count_packed_sequences(
            histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
        )
        <= 9200
    )


@pytest.mark.parametrize("pieces", [300, 50_000, 10**11])
def test_packs_realistic_histogram_near_optimally(pieces):
    lengths = np.arange(1, 513)
    weights = np.exp(-(np.log(lengths / 150) ** 2)) / lengths
    demand = np.append(
        0, np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    )
    assert count_packed_sequences(demand) <= 1.001 * demand[1:] @ lengths / 512 + 2


@pytest.mark.parametrize(
    ("counts", "fewest"),
    [
        ({}, 0),
        ({1: 1}, 1),
        ({1: 6401}, 101),
        ({64: 5}, 5),
        ({33: 70, 40: 30, 3: 100}, 100),
    ],
)
def test_packs_edge_case_histograms_optimally(counts, fewest):
    assert count_packed_sequences(histogram(64, counts)) == fewest


def test_pieces_are_packed_intact_and_contiguously(spark, odd_corpus, texts):
    token_ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in enumerate(token_ids)
        for start in range(0, len(ids), 2048)
    ]
    pieces = queries.packed_pieces(spark, odd_corpus).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert sorted(piece[:5] for piece in pieces) == expected
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) == -(-sequence_lengths.total() // 2048)


def test_assemble_sequences_concatenates_token_ids_in_offset_order(spark, encoder):
    docs = create_documents_df(
        spark, [(1, "a b c")] * 7 + [(None, None), (2, "a " * 7), (3, "a " * 8)]
    )
    pieces_df = packing.pack_documents(docs, encoder, capacity=8, end_id=0)
    expected = defaultdict(bytes)
    for piece in pieces_df.orderBy("offset").collect():
        expected[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(pieces_df).collect()
    } == expected
    assert sorted(expected) == list(range(6))


def test_layout_only_query_prunes_ids_column(
    spark, encoder, without_broadcasts, capsys
):
    pieces_df = packing.pack_documents(
        create_documents_df(spark, [(1, "a b c"), (2, "a")]),
        encoder,
        capacity=8,
        end_id=0,
    )
    pieces_df.drop("ids").explain("formatted")
    assert "ids:binary" not in capsys.readouterr().out
    assert [
        piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces_df.collect()
    ] == [True, True]
