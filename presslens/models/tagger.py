"""A named entity tagger that is trained on annotated tokens and generalizes to unseen words.

The model is a logistic regression over hashed features of a token's spelling and its neighbours.
A label depends only on the model and the tokens of the sentence.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lead,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from presslens.functions.labels import OUTSIDE, is_recognized
from presslens.models.clues import CONTEXT_OFFSETS, Clues
from presslens.models.regression import ExampleBlock, fit
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import (
    sentence_window,
    build_token_arrays,
    explode_token_arrays,
)
from presslens.scaling import with_column_no_pushdown
from presslens.workers import map_batches, broadcast_object

# The weights are broadcast to every executor, so the number of labels is capped.
MAX_LABELS = 100


@dataclass(frozen=True)
class TrainedTagger(Tagger):
    """A model-based drop-in replacement for the lexicon tagger."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        labelled_tokens: DataFrame,
        iterations: int = 15,
        penalty: float = 0.3,
        hash_bits: int = 15,
    ) -> "TrainedTagger":
        """Train on labelled tokens, treating null and empty labels as "O".

        `penalty` is the L2 regularization strength, expressed as a number of examples regardless of corpus
        size. Features are hashed into 2 ** `hash_bits` buckets; a large corpus benefits from more.
        """
        label = when(is_recognized(col("label")), col("label")).otherwise(OUTSIDE)
        distinct_labels = [
            row.label
            for row in labelled_tokens.select(label.alias("label"))
            .distinct()
            .take(MAX_LABELS + 1)
        ]
        labels = sorted({OUTSIDE, *distinct_labels})
        num_features = 2**hash_bits
        if len(labels) > MAX_LABELS:
            raise ValueError(
                f"more than {MAX_LABELS} labels: is this the right column?"
            )

        examples = labelled_tokens.select(
            *_context_columns(), (array_position(lit(labels), label) - 1).cast("byte")
        )
        # A placeholder example without features makes the model predict "O" when the training set is empty.
        placeholder = ExampleBlock(
            np.zeros((0, 1), np.uint8), np.array([labels.index(OUTSIDE)])
        )
        blocks = _to_example_blocks(examples, num_features).union(
            labelled_tokens.sparkSession.sparkContext.parallelize([placeholder], 1)
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights, intercepts = fit(
                blocks, len(labels), num_features, iterations, penalty
            )
        finally:
            blocks.unpersist()

        hasher = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=num_features
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="label", labels=labels
        )
        return cls(
            PipelineModel(
                [hasher, _build_regression_model(weights, intercepts), label_decoder]
            )
        )

    @classmethod
    def load(cls, path: str) -> "TrainedTagger":
        """Load a tagger written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def tag(self, tokens: DataFrame) -> DataFrame:
        broadcast_weights = self._share_weights(tokens.sparkSession)
        unlabelled = tokens.drop("label")

        @arrow_udf("int")
        def predict_class(*context: pa.Array) -> pa.Array:
            return pa.array(
                Clues.of_tokens(*context).best_classes(*broadcast_weights.value),
                pa.int32(),
            )

        with_context = unlabelled.withColumn("label", struct(*_context_columns()))
        label = lit(self._labels())[
            predict_class(*(col("label")[name] for name in CONTEXT_OFFSETS))
        ]
        return with_column_no_pushdown(with_context, "label", label)

    def tag_for_chunking(self, texts: DataFrame) -> DataFrame:
        """Tag whole sentences without a shuffle, keeping only entity tokens and words that may extend a mention."""
        broadcast_weights = self._share_weights(texts.sparkSession)
        outside_idx = self._labels().index(OUTSIDE)

        @arrow_udf("array<int>")
        def predict_candidate_classes(padded_tokens: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(padded_tokens).fill_null(0).to_numpy()
            tokens = pc.ascii_ltrim(padded_tokens.flatten(), " ")
            sentence_ids = np.arange(len(lengths)).repeat(lengths)
            classes = Clues.of_sentences(tokens, sentence_ids).best_classes(
                *broadcast_weights.value
            )
            candidate_classes = pa.array(
                classes,
                pa.int32(),
                mask=~_mention_candidate_mask(
                    tokens, sentence_ids, classes != outside_idx
                ),
            )
            return pa.ListArray.from_arrays(
                pa.array(np.append(0, lengths.cumsum()), pa.int32()), candidate_classes
            )

        tokens = explode_token_arrays(
            with_column_no_pushdown(
                build_token_arrays(texts), "label", predict_candidate_classes("padded")
            )
        )
        class_idx = get("label", col("tok_idx"))
        label = lit(self._labels())[class_idx].alias("label")
        return tokens.filter(class_idx.isNotNull()).select(
            *tokens.drop("label").columns, label
        )

    def _labels(self) -> list[str]:
        return self.model.stages[-1].getLabels()

    def _share_weights(self, spark: SparkSession) -> Broadcast:
        """Broadcast the weights (one row per feature) and intercepts so that tasks can score tokens directly.

        This bypasses `LogisticRegressionModel.transform`. When most weights are zero, that model stores
        them in a sparse format that requires a full scan for every token.
        """
        _, regression, _ = self.model.stages
        weights = np.ascontiguousarray(
            regression.coefficientMatrix.toArray().T, dtype=np.float32
        )
        return broadcast_object(spark, (weights, regression.interceptVector.toArray()))


def _context_columns() -> list[Column]:
    """Build the `CONTEXT_OFFSETS` columns for token rows. Invalid UTF-8 is replaced because Arrow rejects it."""
    token = make_valid_utf8("token")
    return [
        (lead(token, offset).over(sentence_window()) if offset else token).alias(name)
        for name, offset in CONTEXT_OFFSETS.items()
    ]


def _to_example_blocks(examples: DataFrame, num_features: int) -> RDD:
    """Convert each batch to an `ExampleBlock`. Expects the `CONTEXT_OFFSETS` columns followed by the class index."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *context, classes = batch.columns
            block = ExampleBlock(
                Clues.of_tokens(*context).features(num_features), classes.to_numpy()
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return map_batches(examples, serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _build_regression_model(
    weights: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Wrap the weights in a pipeline stage so that Spark can save and load them."""
    coefficients = DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
    java_args = (
        "tagger_regression",
        coefficients,
        DenseVector(intercepts),
        len(intercepts),
        True,
    )
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, *java_args)
    )


def _mention_candidate_mask(
    tokens: pa.Array, sentence_ids: np.ndarray, is_entity: np.ndarray
) -> np.ndarray:
    """Return a mask of entity tokens and the runs of possibly capitalised words that directly follow them.

    Any non-ASCII initial counts as possibly capitalised, which leaves the exact check to chunking.
    """
    before_a, up_to_z, is_ascii = (
        np.asarray(pc.less(tokens, bound)) for bound in ("A", "[", "\x80")
    )
    is_run_start = (
        is_entity
        | before_a
        | (is_ascii & ~up_to_z)
        | (np.diff(sentence_ids, prepend=-1) != 0)
    )
    return is_entity[is_run_start][is_run_start.cumsum() - 1]
