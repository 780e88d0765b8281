"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy."""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from presslens.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    lengths_to_offsets,
    map_texts,
    iter_chunk_ranges,
)
from presslens.llm.corpus import select_texts
from presslens.llm.tokenizing import ID_TYPE, Encoder
from presslens.workers import map_batches, broadcast_object

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class MergeTable:
    """BPE merge rules, looked up by binary search over sorted pair keys."""

    def __init__(self, merges: np.ndarray):
        """Build the table from rows of (left id, right id, merged id) in rank order."""
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self._no_merge = len(merges)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_merge)
        self._merged = merges[:, 2]

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Apply merge rules to non-empty words until no mergeable pair remains.

        Each iteration merges all occurrences of the lowest-ranked pair in each word. Ranks are recomputed
        only for pairs adjacent to a merge, and finished words are removed from the working array.
        """
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        positions = np.arange(len(symbols))
        active_words = np.arange(len(lengths))
        result = np.full(len(symbols), -1)
        result_lengths = lengths.copy()
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            finished = min_ranks == self._no_merge
            drop_mask = np.repeat(finished, lengths)
            result[positions[drop_mask]], result_lengths[active_words[finished]] = (
                symbols[drop_mask],
                lengths[finished],
            )

            merge_indices = _drop_overlaps(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & ~drop_mask)
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            drop_mask[merge_indices + 1] = True
            lengths = (lengths - np.diff(np.searchsorted(merge_indices, offsets)))[
                ~finished
            ]
            active_words = active_words[~finished]
            symbols = symbols[~drop_mask]
            positions = positions[~drop_mask]
            ranks = ranks[~drop_mask]
            stale_indices = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return RaggedArray(
            result[result >= 0].astype(ID_TYPE), lengths_to_offsets(result_lengths)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_merge
        )


class Vocabulary:
    """Encoding and decoding lookup tables for a byte-level BPE definition."""

    def __init__(self, config: dict):
        _require_byte_level(config)
        token_to_id = config["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        code_points = _bytes_to_code_points()
        self.id_of_letter = np.zeros(max(code_points) + 1, np.int64)
        self.id_of_letter[code_points] = [
            token_to_id[chr(code_point)] for code_point in code_points
        ]
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_decoder = {code_point: byte for byte, code_point in enumerate(code_points)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        # All unknown ids map to the empty sentinel entry at the end.
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )


class ByteBpe(Encoder):
    """A byte-level BPE tokenizer whose ids and decoded text match the `tokenizers` library.

    Only pre-tokenization is delegated to that library, since it depends on the library's Unicode version.
    """

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The lookup tables for the definition. Raises ValueError if it is not a plain byte-level BPE."""
        return Vocabulary(json.loads(self.definition))

    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        vocabulary = self.vocabulary
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        words = []
        piece_offsets = [0]
        added_token_ids = {}
        for piece in pieces:
            for index, part in enumerate(vocabulary.added_pattern.split(piece)):
                if index % 2:
                    added_token_ids[len(words)] = vocabulary.added[part]
                    words.append("?")
                else:
                    words.extend(word for word, _ in pre_tokenize(part))
            piece_offsets.append(len(words))

        word_offsets = lengths_to_offsets(list(map(len, words)))
        symbols = vocabulary.id_of_letter[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        symbols[word_offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return vocabulary.merges.apply(RaggedArray(symbols, word_offsets)).merged(
            np.array(piece_offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        id_to_bytes = self.vocabulary.spellings
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < len(id_to_bytes)),
            ids.values,
            len(id_to_bytes) - 1,
        )
        texts = (
            RaggedArray.from_binary(id_to_bytes.take(lookup_ids.astype(np.int32)))
            .merged(ids.bounds)
            .to_binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(
    docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates. Null or empty text yields no ids."""
    broadcast_bpe = broadcast_object(docs.sparkSession, bpe)
    texts = select_texts(docs, id_col, text_col)
    return map_texts(
        texts,
        lambda batch: {"ids": broadcast_bpe.value.encode(batch).to_lists()},
        "ids array<int>",
    )


def decode(
    encoded: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode every row to `doc_id` and `text`. A null list yields empty text; null and unknown ids are skipped."""
    broadcast_bpe = broadcast_object(encoded.sparkSession, bpe)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_ranges(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(),
                SLICE_BYTES // 4,
            ):
                texts = broadcast_bpe.value.decode(
                    RaggedArray.from_lists(batch["ids"][start:stop])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    ids_df = encoded.select(
        col(id_col).cast("bigint").alias("doc_id"), col(ids_col).alias("ids")
    )
    return map_batches(ids_df, decode_partition, "doc_id bigint, text string")


def round_trip(
    docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the output of `encode` plus a `decoded` text column, in one pass and without a shuffle."""
    broadcast_bpe = broadcast_object(docs.sparkSession, bpe)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_bpe.value.encode(texts)
        return {"ids": ids.to_lists(), "decoded": broadcast_bpe.value.decode(ids)}

    return map_texts(
        select_texts(docs, id_col, text_col),
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in `aaaa`, keeping the first, third, etc. position of each consecutive run."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _bytes_to_code_points() -> list[int]:
    """Map each byte to its vocabulary code point: itself if visible, otherwise the next unused one from 256."""
    fallback_code_points = iter(range(256, 512))
    return [
        (
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    )
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_added_token_options = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        not is_plain_bpe
        or not is_plain_byte_level
        or has_added_token_options
        or config["normalizer"]
    ):
        raise ValueError("the tokenizer is no plain byte-level BPE")
