"""Round-trip tests for directly addressable codes and the token files built on them."""

import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presslens.llm import direct_codes, queries, token_files
from tests.comparison import row_multiset
from tests.examples import create_df
from tests.llm.texts import create_documents_df, reference_token_ids


def open_direct_codes(
    values: np.ndarray, read_sizes: list[int]
) -> direct_codes.DirectCodes:
    data = direct_codes.encode(values)

    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return data[offset : offset + size]

    return direct_codes.DirectCodes(read)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=80))
def test_arbitrary_uint32_values_round_trip(values):
    codes = open_direct_codes(np.array(values, np.uint32), [])
    assert codes.slice(0, len(codes)).tolist() == list(codes) == values


def test_random_access_reads_few_bytes_at_any_position():
    rng, read_sizes = np.random.default_rng(0), []
    values = np.minimum(rng.zipf(1.3, 100_000), 2**20).astype(np.uint32)
    codes = open_direct_codes(values, read_sizes)
    assert len(direct_codes.choose_chunk_widths(values)) == 3
    assert len(direct_codes.encode(values)) < 1.2 * len(values)
    for position in [
        0,
        511,
        512,
        513,
        len(values) - 1,
        *rng.integers(len(values), size=300).tolist(),
    ]:
        read_sizes.clear()
        assert codes[position] == values[position]
        assert sum(read_sizes) < 200
    assert (codes.slice(777, 54_321) == values[777:54_321]).all()


def test_documents_round_trip_in_doc_id_order(spark, odd_corpus, texts):
    ids = [
        np.array([*tokens, 1], "<u4")
        for tokens in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(row), zlib.crc32(row))
        for doc_id, (row, offset) in enumerate(zip(ids, offsets))
    ]
    assert sorted(queries.stored_token_ids(spark, odd_corpus).collect()) == expected


def test_token_lookup_spans_files_and_ignores_orphan_files(spark, encoder, tmp_path):
    sorted_rows = [
        (-5, "first of all"),
        (2, None),
        (7, "twice"),
        (7, "twice"),
        (8, "long " * 30),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "token files")
    token_files.write_token_files(
        create_documents_df(spark, sorted_rows[::-1]),
        output_dir,
        encoder,
        end_id=1,
        tokens_per_file=2,
    )
    (tmp_path / "token files" / "000000000000-lost.tokens").write_bytes(
        b"what a lost executor left"
    )

    ids = [
        [*tokens, 1]
        for tokens in reference_token_ids(
            queries.WORD_TOKENIZER, [text for _, text in sorted_rows]
        )
    ]
    stored_rows = (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, tokens) for (doc_id, _), tokens in zip(sorted_rows, ids)]
    positions = create_df(
        spark, "position bigint", [(None,), (3,), *((n,) for n in range(-1, 60))]
    )
    assert row_multiset(token_files.lookup_tokens(positions, output_dir)) == Counter(
        enumerate(chain(*ids))
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            create_documents_df(spark, []), output_dir, encoder, end_id=1
        )


def test_many_identical_rows_are_distributed_across_write_tasks(
    spark, encoder, tmp_path
):
    docs = spark.range(800, numPartitions=8).selectExpr(
        "bigint(null) as doc_id", "'again' as text"
    )
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(docs, output_dir, encoder, end_id=1)
    assert (
        max(
            file.n_docs
            for file in token_files.read_manifest(spark, output_dir).collect()
        )
        <= 200
    )
    assert row_multiset(
        token_files.read_token_files(spark, output_dir), "start"
    ) == Counter((2 * n,) for n in range(800))
