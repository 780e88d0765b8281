"""A linear model that selects one candidate option per row and labels it, e.g. a token's head and its relation.

Each row and each of its options is represented by a struct of attributes. A feature template such as "tag head_tag"
crosses some of them and has one learned weight per value and class. The softmax runs over all options and classes.
Null options are skipped, and every row must have at least one non-null option.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, arrow_udf, col, lit, struct

from presslens.workers import broadcast_object

# The weights are broadcast to every executor, so the number of classes is capped.
MAX_ANSWERS = 128

_MINIBATCH_SIZE = 64
_ROWS_PER_PASS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training on a sample of at most `max_examples` labelled rows.

    Features are hashed into 2 ** `hash_bits` buckets, regardless of data size.
    """

    max_examples: int = 40_000
    hash_bits: int = 17
    epochs: int = 3
    learning_rate: float = 0.1


def attribute_struct(**attributes: Column | str) -> Column:
    """Build a struct of hashed attributes. Any type is accepted, since values are only compared for equality."""
    return struct(*(F.hash(value).alias(name) for name, value in attributes.items()))


class _OptionFeatures(NamedTuple):
    """Hashed features for the non-null options of a batch of rows.

    `buckets` holds the hash bucket per feature template and option, `bounds` the row offsets, and `places` each
    option's original index within its row.
    """

    buckets: np.ndarray
    bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        row_attrs: pa.Array,
        options: pa.Array,
        templates: Sequence[str],
        num_buckets: int,
    ) -> Self:
        offsets, flat_options = (
            np.append(0, options.value_lengths().to_numpy().cumsum()),
            options.flatten(),
        )
        valid_idx = np.flatnonzero(
            flat_options.is_valid().to_numpy(zero_copy_only=False)
        )
        bounds, flat_options = (
            np.searchsorted(valid_idx, offsets),
            flat_options.drop_null(),
        )
        counts = np.diff(bounds)
        values = {
            field.name: np.repeat(row_attrs.field(field.name).to_numpy(), counts)
            for field in row_attrs.type
        }
        values |= {
            field.name: flat_options.field(field.name).to_numpy()
            for field in flat_options.type
        }
        hashes = np.empty((len(templates), len(flat_options)), np.uint32)
        for template_idx, (template_hashes, template) in enumerate(
            zip(hashes, templates)
        ):
            template_hashes[:] = template_idx
            for name in template.split():
                template_hashes ^= values[name].view(np.uint32)
                template_hashes *= 0x9E3779B1
        return cls(
            hashes >> 33 - num_buckets.bit_length(),
            bounds,
            valid_idx - np.repeat(offsets[:-1], counts),
        )

    def chances(
        self, weights: np.ndarray, start_row: int, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax probability of each option and class for a slice of rows, along with its row offsets."""
        bounds = self.bounds[start_row : start_row + num_rows + 1]
        starts = bounds[:-1] - bounds[0]
        counts = np.diff(bounds)
        scores = np.zeros((counts.sum(), weights.shape[1]), np.float32)
        for buckets in self.buckets[:, bounds[0] : bounds[-1]]:
            scores += weights.take(buckets, axis=0)
        exp_scores = np.exp(
            scores
            - np.repeat(np.maximum.reduceat(scores.max(axis=1), starts), counts)[
                :, None
            ]
        )
        return (
            exp_scores
            / np.repeat(np.add.reduceat(exp_scores.sum(axis=1), starts), counts)[
                :, None
            ],
            bounds,
        )


@dataclass(frozen=True)
class ChoiceModel:
    """A trained model: feature templates (`clues`), classes (`answers`) and a weight per hash bucket and class."""

    clues: tuple[str, ...]
    answers: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        templates: Sequence[str],
        default_class: str,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on rows of `traits`, `options`, `right` (a correctness flag per option) and `answer` (the class).

        Rows are sampled by the hash column `lot`. Without usable examples, the model selects the first option
        and predicts `default_class`.
        """
        # Arrow rejects a null struct unless its fields are nullable too.
        nullable_options = col("options").cast(dict(examples.dtypes)["options"])
        valid_examples = examples.select(
            "lot", "traits", nullable_options, "right", "answer"
        )
        valid_examples = valid_examples.filter(
            col("answer").isNotNull() & array_contains("right", True)
        )
        sample = _sample_bottom_k(valid_examples, config.max_examples)
        classes = sorted(sample["answer"].unique().to_pylist()) or [default_class]
        if len(classes) > MAX_ANSWERS:
            raise ValueError(
                f"more than {MAX_ANSWERS} different answers: is this the right column?"
            )
        weights = np.zeros((2**config.hash_bits, len(classes)), np.float32)
        if len(sample):
            row_attrs, options, flags = (
                sample[name].combine_chunks() for name in ("traits", "options", "right")
            )
            features = _OptionFeatures.of(row_attrs, options, templates, len(weights))
            row_idx = np.repeat(np.arange(len(sample)), np.diff(features.bounds))
            is_correct = flags.values.fill_null(False).take(
                flags.offsets.to_numpy()[row_idx] + features.places
            )
            targets = np.searchsorted(classes, sample["answer"].to_pylist())[row_idx]
            _fit_adagrad(
                weights,
                features,
                is_correct.to_numpy(zero_copy_only=False),
                targets,
                config,
            )
        return cls(tuple(templates), tuple(classes), weights)

    def choose(
        self, spark: SparkSession, row_attrs: Column | str, options: Column | str
    ) -> Column:
        """Predict a struct of the best `option` (zero-based, first on ties), its `answer` and `confidence` (0 to 1)."""
        broadcast_model = broadcast_object(spark, self)

        @arrow_udf("option int, answer string, confidence double")
        def predict_batch(row_attrs: pa.Array, options: pa.Array) -> pa.Array:
            return broadcast_model.value.best(row_attrs, options)

        return predict_batch(row_attrs, options)

    def best(self, row_attrs: pa.Array, options: pa.Array) -> pa.Array:
        """Compute the predictions of `choose` for one Arrow batch on an executor."""
        features = _OptionFeatures.of(row_attrs, options, self.clues, len(self.weights))
        predictions = []
        for start_row in range(0, len(row_attrs), _ROWS_PER_PASS):
            probs, bounds = features.chances(self.weights, start_row, _ROWS_PER_PASS)
            max_probs = probs.max(axis=1)
            starts = bounds[:-1] - bounds[0]
            maxima_idx = np.flatnonzero(
                max_probs
                == np.repeat(np.maximum.reduceat(max_probs, starts), np.diff(bounds))
            )
            best_idx = maxima_idx[np.searchsorted(maxima_idx, starts)]
            predictions.append(
                (
                    features.places[bounds[0] + best_idx],
                    probs[best_idx].argmax(axis=1),
                    max_probs[best_idx],
                )
            )
        option_idx, class_idx, confidence = map(np.concatenate, zip(*predictions))
        fields = (
            option_idx.astype(np.int32),
            pa.array(self.answers).take(class_idx),
            confidence.astype(float).round(4),
        )
        return pa.StructArray.from_arrays(fields, ["option", "answer", "confidence"])


def as_single_option(df: DataFrame) -> DataFrame:
    """Add a single dummy option to rows with `traits`, so the model acts as a plain classifier."""
    return df.withColumns(
        {"options": array(attribute_struct(always=lit(0))), "right": lit([True])}
    )


def _sample_bottom_k(df: DataFrame, k: int) -> pa.Table:
    """Collect the `k` rows with the lowest `lot` hash, in ascending order.

    Every partition sends its lowest rows to a single task. The hashes are uniformly distributed, so rows far above
    the expected cutoff are filtered out first.
    """
    fraction = 2 * k / max(df.count(), 1)
    if fraction < 1:
        sample = (
            df.filter(col("lot") / 2.0**64 + 0.5 <= fraction)
            .orderBy("lot")
            .limit(k)
            .toArrow()
        )
        if len(sample) == k:
            return sample
    return df.orderBy("lot").limit(k).toArrow()


def _fit_adagrad(
    weights: np.ndarray,
    features: _OptionFeatures,
    is_correct: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Update `weights` in place to maximise the total probability of the correct options with the target class."""
    sum_sq_grads = np.full_like(weights, 1e-3)
    for _ in range(config.epochs):
        for start_row in range(0, len(features.bounds) - 1, _MINIBATCH_SIZE):
            errors, bounds = features.chances(weights, start_row, _MINIBATCH_SIZE)
            batch_slice = slice(bounds[0], bounds[-1])
            target_idx = np.arange(len(errors)), targets[batch_slice]
            gold_probs = (errors[target_idx] + 1e-12) * is_correct[batch_slice]
            errors[target_idx] -= gold_probs / np.repeat(
                np.add.reduceat(gold_probs, bounds[:-1] - bounds[0]), np.diff(bounds)
            )

            option_idx, class_idx = np.nonzero(np.abs(errors) > 1e-3)
            weight_idx = (
                features.buckets[:, batch_slice][:, option_idx].astype(np.int64)
                * weights.shape[1]
                + class_idx
            )
            unique_idx, inverse_idx = np.unique(weight_idx.ravel(), return_inverse=True)
            gradient = np.bincount(
                inverse_idx, np.tile(errors[option_idx, class_idx], len(weight_idx))
            )
            sum_sq_grads.ravel()[unique_idx] += gradient**2
            weights.ravel()[unique_idx] -= (
                config.learning_rate
                * gradient
                / np.sqrt(sum_sq_grads.ravel()[unique_idx])
            )
