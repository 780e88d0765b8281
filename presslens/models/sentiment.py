"""A five-class sentiment model trained on rated sentences.

The classes are ordinal, so the model is a linear regression: each word stem contributes a learned
offset from neutral, and the result is rounded to the nearest class.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    rint,
    transform,
)

from presslens.operators.words import (
    MOST_NEGATIVE,
    MOST_POSITIVE,
    NEUTRAL,
    first_fragment_tokens,
    classify_sentiment,
)
from presslens.scaling import materialize

# Matches a German inflectional suffix after a stem of at least three characters.
_INFLECTION = r"(?<=...)(?:e[mnrs]?|s)\z"


@dataclass(frozen=True)
class SentimentModel:
    """Rates a text from 0 (very negative) to 4 (very positive) based on its first fragment."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        rated_sentences: DataFrame,
        iterations: int = 15,
        penalty: float = 2.0,
        hash_bits: int = 16,
    ) -> "SentimentModel":
        """Train on the `sentence` and `rating` columns, skipping rows without a valid rating.

        `penalty` is the regularization strength, expressed as a number of examples. It shrinks the
        weights of the many words without sentiment to zero. Stems are hashed into 2 ** `hash_bits`
        features, regardless of corpus size.
        """
        valid_sentences = rated_sentences.filter(
            col("rating").between(MOST_NEGATIVE, MOST_POSITIVE)
        )
        # An empty placeholder example lets training produce a neutral model when there are no valid ratings.
        placeholder = rated_sentences.sparkSession.range(1, numPartitions=1).select(
            array().cast("array<string>"), lit(0)
        )
        polarity = (col("rating") - NEUTRAL).alias("leaning")
        examples = materialize(
            valid_sentences.select(
                _stems(col("sentence")).alias("stems"), polarity
            ).union(placeholder)
        )
        num_examples = examples.count()
        regression = LinearRegression(
            labelCol="leaning",
            fitIntercept=False,
            standardization=False,
            solver="l-bfgs",
            maxIter=iterations,
            regParam=penalty / num_examples,
            elasticNetParam=0.7,
        )
        hasher = HashingTF(
            inputCol="stems", outputCol="features", numFeatures=2**hash_bits
        )
        return cls(Pipeline(stages=[hasher, regression]).fit(examples))

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def rate(self, df: DataFrame, text_col: str = "sentence") -> DataFrame:
        """Add the `predicted` sentiment class for `text_col`. A text with an empty first fragment is neutral."""
        scored = self.model.transform(df.withColumn("stems", _stems(col(text_col))))
        return scored.select(
            *df.columns, classify_sentiment(rint("prediction")).alias("predicted")
        )


def _stems(text: Column) -> Column:
    words = first_fragment_tokens(coalesce(text, lit("")))
    return transform(words, lambda word: regexp_replace(lower(word), _INFLECTION, ""))
