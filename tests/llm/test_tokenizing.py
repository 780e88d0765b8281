"""Tests for piecewise encoding and the NumPy BPE against whole-text encoding with the `tokenizers` library."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presslens.llm import bpe, queries, tokenizing
from presslens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from presslens.llm.tokenizing import LibraryEncoder, get_tokenizer_path
from tests.comparison import row_multiset
from tests.examples import create_df
from tests.llm.texts import (
    SEPARATORS,
    TEXT_PIECES,
    create_documents_df,
    reference_token_ids,
)

TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_PIECES + SEPARATORS) | st.text(max_size=3), max_size=20
).map("".join)
ENCODERS = [
    (LibraryEncoder, WORD_TOKENIZER),
    (LibraryEncoder, BYTE_TOKENIZER),
    (bpe.ByteBpe, BYTE_TOKENIZER),
]


@pytest.fixture(scope="module")
def codec() -> bpe.ByteBpe:
    return bpe.ByteBpe.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def encode(encoder, texts) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


@pytest.mark.parametrize(("kind", "name"), ENCODERS)
def test_token_ids_match_library_for_arbitrary_text(kind, name, texts):
    encoder = kind.from_file(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encode(encoder, texts) == reference_token_ids(name, texts)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, max_size=4))
    def assert_batch_matches(batch):
        assert encode(encoder, batch) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]

    assert_batch_matches()


def test_full_cache_does_not_change_token_ids(texts, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 500)
    encoder = LibraryEncoder.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert [encode(encoder, [text])[0] for text in texts] == reference_token_ids(
        WORD_TOKENIZER, texts
    )


def test_unsupported_tokenizer_falls_back_to_whole_text_encoding(texts):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode(LibraryEncoder(tokenizer_json), texts) == [
        reference_tokenizer.encode(text or "").ids for text in texts
    ]
    with pytest.raises(ValueError, match="byte-level"):
        encode(bpe.ByteBpe(tokenizer_json), ["a"])


@pytest.mark.parametrize("kind", [LibraryEncoder, bpe.ByteBpe])
def test_double_space_token_is_not_split(kind, texts):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["model"]["vocab"]["ĠĠ"], config["added_tokens"][0]["id"] = 50_256, 50_257
    config["model"]["merges"].append(["Ġ", "Ġ"])
    tokenizer_json = json.dumps(config)
    input_texts = ["a  ", "b", "a   b", "a  <|endoftext|>", *texts]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode(kind(tokenizer_json), input_texts) == [
        reference_tokenizer.encode(text or "").ids for text in input_texts
    ]


def test_round_trip_returns_digests_of_ids_and_original_text(spark, odd_corpus, texts):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for doc_id, (text, ids) in enumerate(
            zip(texts, reference_token_ids(BYTE_TOKENIZER, texts))
        )
    ]
    assert sorted(queries.bpe_round_trip(spark, odd_corpus).collect()) == expected


def test_decode_restores_original_text(spark, codec, texts):
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, enumerate(texts)), codec), codec
    )
    assert sorted(decoded.collect()) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_decode_matches_library_for_invalid_utf8_and_unknown_ids(spark, codec):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    id_lists = [[], [47249], [64, 222, 64], [50256, 64], [64, 999_999]]
    encoded = create_df(
        spark,
        "doc_id bigint, ids array<int>",
        [*enumerate(id_lists), (None, None), (9, [64, None, -1])],
    )
    expected = [
        (doc_id, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    assert set(row_multiset(bpe.decode(encoded, codec))) == {
        *expected,
        (None, ""),
        (9, "a"),
    }
