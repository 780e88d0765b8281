"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model has a fixed size and is trained on a bounded sample. Inference uses the full text and needs no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from presslens.functions.lists import let
from presslens.llm.batches import (
    RaggedArray,
    sliding_uint64_view,
    split_words,
    iter_text_chunk_ranges,
)
from presslens.scaling import unique_column_name
from presslens.workers import broadcast_object

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Subwords are byte n-grams of these sizes, taken from a word and its surrounding spaces.
_SUBWORD_BYTES = np.array([2, 3, 5])

# Translation table that lowercases ASCII letters and maps all other ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    )
    for byte in range(256)
)
_LETTER, _WORD = r"\p{L}", r"[\p{L}\p{M}]{1,32}"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample contains at most `sample_rows` distinct labelled texts, with an equal quota per language. Each
    text is reduced to at most `sample_words` evenly spaced words. A fifth of the sample is held out to
    calibrate the scores and find the lowest score threshold that meets the target `precision`.
    """

    sample_rows: int = 10_000
    sample_words: int = 48
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 800
    batch_rows: int = 128
    subwords_per_row: int = 12
    learning_rate: float = 1.0
    precision: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """Parameters for converting logits to probabilities and rejecting low-confidence predictions.

    Mean pooling discards text length, so logits are scaled by `scale` * n / (n + `half_trust`) for n subwords.
    The softmax also includes `unknown`, the logit for a language not seen in training.
    """

    scale: float = 1.0
    half_trust: float = 1.0
    unknown: float = 0.0
    threshold: float = 0.5

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return per-language probabilities for each text. The remaining mass belongs to the unknown class."""
        scales = self.scale * subword_counts / (subword_counts + self.half_trust)
        return _softmax(
            np.column_stack([logits, np.full(len(logits), self.unknown)])
            * scales[:, None]
        )[:, :-1]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one `embeddings` row per hash bucket and one `weights` column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration = Calibration()

    def outputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits, computed from its mean embedding, and its subword count."""
        words, text_bounds = split_words(texts, _LETTERS_ONLY)
        encoded_words = words.to_binary().dictionary_encode()
        buckets = _hash_subwords(
            RaggedArray.from_binary(encoded_words.dictionary), len(self.embeddings)
        )
        word_indices = encoded_words.indices.to_numpy().astype(np.intp)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return RaggedArray(word_values.take(word_indices), text_bounds).sums()

        columns, weights = self._narrowest
        sums = [
            sum_per_text(
                RaggedArray(column.take(buckets.values), buckets.bounds).sums()
            )
            for column in columns
        ]
        subword_counts = sum_per_text(buckets.lengths)
        return (
            np.column_stack(sums) / np.maximum(subword_counts, 1)[:, None] @ weights,
            subword_counts,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and calibrated probability, breaking ties by language name."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        logits, subword_counts = self.outputs(texts)
        scores = self.calibration.probabilities(logits, subword_counts).max(axis=1)
        return np.array(self.languages, object)[logits.argmax(axis=1)], scores

    @cached_property
    def _narrowest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the transposed embeddings and the weights to use for inference.

        Averaging and the linear layer commute, so with few languages it is cheaper to apply the layer first.
        """
        if len(self.languages) < self.embeddings.shape[1]:
            return self.weights.T @ self.embeddings.T, np.eye(len(self.languages))
        return np.ascontiguousarray(self.embeddings.T), self.weights


def train_language_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on rows with a language label and at least one letter. Duplicate texts count once.

    If no rows qualify, return an empty model that predicts `und` and rejects only texts without letters.
    """
    df = labelled_df.select(col(text_col).alias("text"), col(lang_col).alias("lang"))
    sample = _sample_training_texts(
        df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)), config
    )
    if not len(sample):
        return LanguageModel(
            (), np.zeros((0, 0)), np.zeros((0, 0)), Calibration(threshold=0.0)
        )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    label_order = np.argsort(labels, kind="stable")
    rank_in_language = np.arange(len(labels)) - np.searchsorted(
        labels[label_order], labels[label_order]
    )
    train_indices, holdout_indices = (
        label_order[rank_in_language % 5 != 4],
        label_order[rank_in_language % 5 == 4],
    )

    words = sample["words"].to_pylist()
    texts = pa.array([" ".join(words[i]) for i in train_indices])
    model = LanguageModel(
        tuple(languages),
        *_fit_sgd(texts, labels[train_indices], len(languages), config),
    )
    holdout_indices = holdout_indices if len(holdout_indices) else train_indices
    calibration = _calibrate(
        model, [words[i] for i in holdout_indices], labels[holdout_indices], config
    )
    return replace(model, calibration=calibration)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct column with `lang_pred`, a `score` from 0 to 1, and a `rejected` flag for low scores.

    Null texts and texts without letters are labelled `und`, scored 0 and rejected.
    """
    broadcast_model = broadcast_object(spark, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, has_letter in batches:
            for start, stop in iter_text_chunk_ranges(texts):
                is_valid = (
                    has_letter[start:stop]
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                languages, scores = broadcast_model.value.predict(texts[start:stop])
                rejected = ~is_valid | (
                    scores < broadcast_model.value.calibration.threshold
                )
                fields = (
                    pa.array(np.where(is_valid, languages, UNDETERMINED), pa.string()),
                    scores * is_valid,
                    rejected,
                )
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "rejected"]
                )

    return predict(text, text.rlike(_LETTER))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the three `predict_language` fields as columns, preserving all rows, including duplicates."""
    pred_col = unique_column_name(docs, "prediction")
    df = docs.withColumn(
        pred_col, predict_language(docs.sparkSession, model, col(text_col))
    )
    return df.withColumns(
        {field: col(pred_col)[field] for field in ("lang_pred", "score", "rejected")}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out rows rejected by `predict_language`, leaving the remaining rows unchanged."""
    return docs.filter(
        ~predict_language(docs.sparkSession, model, col(text_col))["rejected"]
    )


def _sample_training_texts(df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return a stratified sample with `lang` and `words`. Sampling is hash-based, so row order has no effect."""
    text_hash = xxhash64(lit(config.seed), "text")
    lang_counts = dict(
        df.groupBy("lang").agg(approx_count_distinct(text_hash)).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"more than {MAX_LANGUAGES} languages: is this the right column?"
        )
    if not lang_counts:
        return pa.table({})

    def sample_evenly(words: Column) -> Column:
        count = least(size(words), lit(config.sample_words)).cast("bigint")
        return transform(
            sequence(lit(0), count - 1),
            lambda i: words[(i * size(words) / count).cast("int")],
        )

    # `lot` is the normalized hash times the language's text count: the text's expected rank within its language.
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    ranked_df = df.withColumn("lot", (text_hash / 2.0**64 + 0.5) * lang_count)
    sampled_df = ranked_df.filter(
        col("lot") <= config.sample_rows / len(lang_counts)
    ).select(
        "lot",
        "lang",
        let(regexp_extract_all("text", lit(_WORD), 0), sample_evenly).alias("words"),
    )
    return (
        sampled_df.distinct().orderBy("lot", "lang").limit(config.sample_rows).toArrow()
    )


def _hash_subwords(words: RaggedArray, num_buckets: int) -> RaggedArray:
    """Map each word's subwords to hash buckets. Subwords are truncated after the word's trailing space."""
    windows = sliding_uint64_view(b" " + words.values.tobytes())[: len(words.values)]
    remaining_bytes = (
        np.repeat(words.bounds[1:], words.lengths) - np.arange(len(words.values)) + 1
    )
    masks = (1 << 8 * np.minimum(np.arange(8)[:, None], _SUBWORD_BYTES)).astype(
        np.uint64
    ) - 1
    hashes = masks.take(np.minimum(remaining_bytes, 7), axis=0)
    hashes &= windows[:, None]
    hashes *= _HASH_MULTIPLIER
    hashes >>= 65 - num_buckets.bit_length()
    return RaggedArray(
        hashes.view(np.int64).ravel(), words.bounds * len(_SUBWORD_BYTES)
    )


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and weights with stochastic gradient descent.

    Each step samples only a few subwords per text, so the model also generalizes to short texts.
    Embeddings are zero-initialized, so unseen subwords contribute nothing. An extra logit fixed at zero
    makes the others measure similarity to the training data, even when there is only one language.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(0, 1, (config.dimensions, num_languages)).astype(np.float32)
    words, text_bounds = split_words(texts, _LETTERS_ONLY)
    subwords = _hash_subwords(words, len(embeddings)).merged(text_bounds)

    for learning_rate in np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ).tolist():
        rows = rng.integers(len(labels), size=config.batch_rows)
        shape = (config.subwords_per_row, len(rows))
        buckets = subwords.values[
            rng.integers(subwords.bounds[rows], subwords.bounds[rows + 1], shape)
        ]
        mean_embeddings = embeddings[buckets].mean(axis=0)
        logit_grads = _softmax(np.pad(mean_embeddings @ weights, ((0, 0), (0, 1))))[
            :, :-1
        ]
        logit_grads[np.arange(len(rows)), labels[rows]] -= 1
        np.subtract.at(
            embeddings,
            buckets,
            learning_rate / config.subwords_per_row * logit_grads @ weights.T,
        )
        weights -= learning_rate / len(rows) * mean_embeddings.T @ logit_grads
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    words: list[list[str]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> Calibration:
    """Fit the logit scaling on held-out text prefixes of one word and up, then select the score threshold."""
    lengths = sorted(
        {
            *(2**power for power in range(config.sample_words.bit_length())),
            config.sample_words,
        }
    )
    logits, subword_counts = model.outputs(
        pa.array([" ".join(row[:length]) for length in lengths for row in words])
    )
    targets = np.tile(labels, len(lengths))
    unknown_logit = float(np.median(logits[-len(labels) :].max(axis=1))) / 4

    def compute_loss(calibration: Calibration) -> float:
        target_probs = calibration.probabilities(logits, subword_counts)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1 / len(targets)).mean()

    grid = product(np.geomspace(0.5, 16, 11).tolist(), np.geomspace(1, 256, 9).tolist())
    calibration = min(
        (Calibration(scale, half_trust, unknown_logit) for scale, half_trust in grid),
        key=compute_loss,
    )

    scores = calibration.probabilities(logits, subword_counts).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        (logits.argmax(axis=1) == targets)[order]
    ) >= config.precision * np.arange(1, len(order) + 1)
    if meets_precision[-1] or not meets_precision.any():
        return calibration
    return replace(
        calibration,
        threshold=max(float(scores[order][meets_precision][-1]), calibration.threshold),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
