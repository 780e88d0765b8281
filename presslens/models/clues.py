"""Hashed spelling and context features for the token tagger.

Slicing and hashing strings dominates the cost, so it is done once per distinct word in a batch.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslens.functions.text import SENTENCE_DELIMITERS
from presslens.models.murmur import hash_numbers, hash_texts

# The context window for feature extraction, as offsets from the current token.
CONTEXT_OFFSETS = {"token": 0, "two_before": -2, "before": -1, "after": 1}

# Sentinel value that replaces a neighbouring token at a sentence boundary.
_BOUNDARY = 0

# Annotated sentences keep their full stop but news fragments do not, so delimiters must count as boundaries.
_BOUNDARY_TOKENS = [None] + [
    SENTENCE_DELIMITERS[start:stop]
    for start, stop in combinations_with_replacement(
        range(len(SENTENCE_DELIMITERS) + 1), 2
    )
]


@dataclass(frozen=True)
class Clues:
    """Hashed features for a batch of tokens. Every token has the same number of features.

    `spelling` holds one array per feature, indexed by distinct word, and `context` one per feature, indexed by
    token. `word` maps each token to its index in the batch vocabulary.
    """

    word: np.ndarray
    spelling: list[np.ndarray]
    context: list[np.ndarray]

    @classmethod
    def of_tokens(cls, *columns: pa.Array) -> "Clues":
        """Extract features from tokens given as one column per entry of `CONTEXT_OFFSETS`."""
        encoded = pa.concat_arrays(columns).dictionary_encode(null_encoding="encode")
        return cls._of_words(
            encoded.dictionary,
            *encoded.indices.to_numpy().astype(np.intp).reshape(len(columns), -1)
        )

    @classmethod
    def of_sentences(cls, tokens: pa.Array, sentence_ids: np.ndarray) -> "Clues":
        """Extract features from the ordered tokens of complete sentences, given each token's sentence ID."""
        encoded = tokens.dictionary_encode()
        vocab = pa.concat_arrays([encoded.dictionary, pa.nulls(1, tokens.type)])
        token_ids = encoded.indices.to_numpy().astype(np.intp)
        positions = np.arange(len(tokens))

        def get_neighbour_ids(indices: np.ndarray) -> np.ndarray:
            in_sentence = (
                (indices >= 0)
                & (indices < len(tokens))
                & (sentence_ids.take(indices, mode="clip") == sentence_ids)
            )
            return np.where(
                in_sentence, token_ids.take(indices, mode="clip"), len(vocab) - 1
            )

        return cls._of_words(
            vocab,
            *(
                get_neighbour_ids(positions + offset) if offset else token_ids
                for offset in CONTEXT_OFFSETS.values()
            )
        )

    @classmethod
    def _of_words(
        cls,
        vocab: pa.Array,
        token_ids: np.ndarray,
        prev2_ids: np.ndarray,
        prev_ids: np.ndarray,
        next_ids: np.ndarray,
    ) -> "Clues":
        is_boundary = np.asarray(
            pc.is_in(vocab, pa.array(_BOUNDARY_TOKENS, vocab.type))
        )
        word_hash, suffix_hash, shape_hash = (
            np.where(is_boundary, _BOUNDARY, hash_texts(attr))
            for attr in (vocab, _suffixes(vocab, 2), _word_shapes(vocab))
        )
        stems = pc.utf8_rtrim(vocab, "s")
        subwords = [stems, pc.utf8_slice_codeunits(vocab, 0, 7), _suffixes(vocab, 6)]
        subwords += [_suffixes(stems, length) for length in (1, 2, 3, 4)]
        prev_shape = shape_hash[prev_ids]
        next_shape = shape_hash[next_ids]
        context_attrs = [
            [word_hash[prev_ids]],
            [suffix_hash[prev_ids]],
            [suffix_hash[next_ids]],
            [prev_shape],
            [next_shape],
        ]
        context_attrs += [[prev_shape, next_shape], [shape_hash[prev2_ids], prev_shape]]

        # Seed each feature's hash with its template ID and the token's word shape.
        template_ids = np.arange(
            1 + len(subwords) + len(context_attrs), dtype=np.uint32
        )
        (word_seeds,), subword_seeds, context_seeds = np.split(
            hash_numbers(template_ids[:, None], shape_hash), [1, 1 + len(subwords)]
        )
        spelling = [
            hash_numbers(word_hash, seeds=word_seeds),
            *map(hash_texts, subwords, subword_seeds),
        ]
        context = [
            hash_numbers(*attrs, seeds=seeds[token_ids])
            for attrs, seeds in zip(context_attrs, context_seeds)
        ]
        # Ignore context beyond a sentence boundary.
        context[-1] = np.where(
            prev_shape == _BOUNDARY, context_seeds[-1][token_ids], context[-1]
        )
        return cls(token_ids, spelling, context)

    def features(self, num_features: int) -> np.ndarray:
        """Return the feature indices, one column per token, in the smallest dtype that can index `num_features`."""
        spelling = [
            _feature_indices(hashes, num_features)[self.word]
            for hashes in self.spelling
        ]
        context = [_feature_indices(hashes, num_features) for hashes in self.context]
        return np.stack(spelling + context).astype(np.min_scalar_type(num_features - 1))

    def best_classes(self, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
        """Return the highest-scoring class for each token. `weights` has one row per feature."""

        def lookup_weights(hashes: np.ndarray) -> np.ndarray:
            return weights.take(_feature_indices(hashes, len(weights)), axis=0)

        scores = sum(map(lookup_weights, self.spelling)).take(self.word, axis=0)
        for hashes in self.context:
            scores += lookup_weights(hashes)
        return (scores + intercepts).argmax(axis=1)


def _feature_indices(hashes: np.ndarray, num_features: int) -> np.ndarray:
    """Map feature hashes to the same indices as `HashingTF`, provided `num_features` is a power of two."""
    return (hash_numbers(hashes) & (num_features - 1)).view(np.int32)


def _suffixes(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, -length)


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map each word to a coarse shape class. Short lowercase words and punctuation map to themselves."""
    capitalised = pc.match_substring_regex(words, r"^\p{Lu}")
    is_long = pc.greater(pc.utf8_length(words), 5)
    cases = {
        "<acronym>": pc.match_substring_regex(words, r"^\p{Lu}{2}"),
        "<Long>": pc.and_(capitalised, is_long),
        "<Short>": capitalised,
        "<number>": pc.match_substring_regex(words, "^[0-9]"),
        "<long>": is_long,
    }
    return pc.case_when(
        pc.make_struct(*cases.values()),
        *(pa.scalar(name, words.type) for name in cases),
        words
    )
