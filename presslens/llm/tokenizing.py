"""Text tokenization with a per-worker cache of encoded words."""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import batched, chain, compress
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from presslens.llm.batches import SPACE, RaggedArray, lengths_to_offsets

ID_TYPE = "<u4"

# Per-worker cache size limit, enough for about half a million words.
_MEMORY_BYTES = 24 * 2**20

_WORDS_PER_CALL = 512

# Whitespace and punctuation characters before which a text may be split into pieces.
_BREAKS, _MARKS = " \n", ".,;:!?"

# The two tokenizer types for which pre-splitting is known to preserve the output: byte-level BPE and
# BPE over lowercase words. Each is identified by its normalizers and its first pre-tokenizer.
_BYTE_LEVEL = [], {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_LOWER_CASE_WORDS = (
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and caches the encoding of each distinct piece.

    For unrecognized tokenizer types, each text is a single piece. Only the tokenizer definition is
    serialized. When the encoder is broadcast, its cache persists across tasks on the same worker.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._known = pa.record_batch(
            dict.fromkeys(("piece", "ids"), pa.array([], pa.large_binary()))
        )

    def __reduce__(self):
        return type(self), (self.definition,)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a `tokenizers` JSON file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @abstractmethod
    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        """Encode each piece to token IDs of dtype `ID_TYPE`."""

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Encode each full text to token IDs, appending `end_id` if given. Null text is treated as empty."""
        data, text_offsets = RaggedArray.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._cuts(data, text_offsets)] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = RaggedArray(data, piece_offsets).to_binary().dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        ids = RaggedArray.from_binary(encoded, ID_TYPE).merged(
            np.searchsorted(piece_offsets, text_offsets)
        )
        if end_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], end_id),
            ids.bounds + np.arange(len(ids.bounds)),
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of distinct pieces as binary values, encoding and caching any cache misses.

        When the cache is full, all but the oldest quarter is evicted, since frequent words tend to be seen first.
        """
        cache = (
            self._known
            if self._known.nbytes <= _MEMORY_BYTES
            else self._known[: len(self._known) // 4]
        )
        piece_idx = pc.index_in(cache["piece"], pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_idx.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses], uncached = len(cache) + np.arange(
                len(misses)
            ), pieces.take(misses)
            texts = [
                piece.decode(errors="replace")
                for piece in uncached.to_numpy(zero_copy_only=False)
            ]
            new_entries = pa.record_batch(
                [uncached, self.encode_pieces(texts).to_binary()], cache.schema
            )
            cache = self._known = pa.concat_batches([cache, new_entries])
        return cache["ids"].take(cache_idx)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are token boundaries regardless of context.

        These are punctuation after a letter, a space or newline after a visible character, and a word's leading
        space. The last character of a text is never a split point, regardless of how the next text begins.
        """
        if self._word_openers is None:
            return np.empty(0, np.int64)
        is_candidate = _IS_BREAK_OR_MARK.take(data)
        is_candidate[text_offsets[text_offsets > 0] - 1] = False
        candidates = np.flatnonzero(is_candidate)
        prev_bytes = data[candidates - 1]
        curr_bytes = data[candidates]
        ends_word = np.where(
            curr_bytes > SPACE,
            _IS_LETTER.take(prev_bytes),
            _IS_VISIBLE.take(prev_bytes),
        )
        return candidates[
            ends_word
            | ((curr_bytes == SPACE) & self._word_openers.take(data[candidates + 1]))
        ]

    @cached_property
    def _word_openers(self) -> np.ndarray | None:
        """Mask of the bytes that cannot start whitespace or an added token, or None if pre-splitting is unsafe."""
        config = json.loads(self.definition)
        can_split = _matches_tokenizer_config(
            config, *_BYTE_LEVEL
        ) or _matches_tokenizer_config(config, *_LOWER_CASE_WORDS)
        is_word_start = _NEVER_BEGINS_SPACE.copy()
        for token in config["added_tokens"]:
            is_context_sensitive = any(
                token[flag]
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            can_split &= not is_context_sensitive and set(token["content"]).isdisjoint(
                _BREAKS + _MARKS
            )
            is_word_start[token["content"].encode()[0]] = False
        return (
            is_word_start if can_split and not config["model"].get("dropout") else None
        )


class LibraryEncoder(Encoder):
    """Encoder backed by the `tokenizers` library, with special token insertion, truncation and padding disabled."""

    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        if self._ends_word is None:
            return self._encode_each(pieces)
        is_word = np.array([piece.lstrip(_BREAKS).isalpha() for piece in pieces], bool)
        parts = [
            self._encode_words(words)
            for words in batched(compress(pieces, is_word), _WORDS_PER_CALL)
        ]
        parts.append(self._encode_each(list(compress(pieces, ~is_word))))
        indices = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return RaggedArray.from_binary(
            pa.concat_arrays([part.to_binary() for part in parts]).take(indices),
            ID_TYPE,
        )

    def _encode_words(self, words: tuple[str, ...]) -> RaggedArray:
        """Encode words as a single string, which halves the cost, then split the IDs after each end-of-word token.

        Each word produces at least one such token. If the count shows that any produced more, fall back to
        encoding the words individually.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            RaggedArray(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_each(list(words))
        )

    def _encode_each(self, pieces: list[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Mask of end-of-word token IDs, or None unless the tokenizer marks word ends and drops spaces between words."""
        config = json.loads(self.definition)
        suffix = config["model"].get("end_of_word_suffix")
        if (
            not suffix
            or self._word_openers is None
            or not _matches_tokenizer_config(config, *_LOWER_CASE_WORDS)
        ):
            return None
        added_tokens = {token["content"] for token in config["added_tokens"]}
        vocab = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocab.items()
            if token.endswith(suffix) or token in added_tokens
        ]
        return np.isin(np.arange(max(vocab.values()) + 1), word_end_ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _matches_tokenizer_config(
    config: dict, normalizers: list[dict], pre_tokenizer: dict
) -> bool:
    first_step = next(
        iter(_get_stage_steps(config["pre_tokenizer"], "pretokenizers")), {}
    )
    return (
        _get_stage_steps(config["normalizer"], "normalizers") == normalizers
        and pre_tokenizer.items() <= first_step.items()
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BREAK_OR_MARK = _byte_mask((_BREAKS + _MARKS).encode())
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))

# In UTF-8, every non-ASCII whitespace character starts with one of these four lead bytes.
_NEVER_BEGINS_SPACE = _byte_mask(bytes(range(0x21, 0x100))) & ~_byte_mask(
    b"\xc2\xe1\xe2\xe3"
)
