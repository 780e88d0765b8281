"""Named entity tagging for tokens."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from presslens.functions.labels import OUTSIDE, is_recognized
from presslens.functions.text import is_capitalised
from presslens.operators.tokens import repartition_by_sentence, tokenize
from presslens.scaling import broadcast_if_small


class Tagger(ABC):
    """Base class for entity taggers. Implement `tag` to add a custom tagger."""

    @abstractmethod
    def tag(self, tokens: DataFrame) -> DataFrame:
        """Assign a non-null `label` to every token, preserving all rows and all other columns."""

    def tag_for_chunking(self, sentences: DataFrame) -> DataFrame:
        """Tokenize and tag sentences. Implementations may drop tokens that cannot affect any mention."""
        return self.tag(tokenize(repartition_by_sentence(sentences)))


class LexiconTagger(Tagger):
    """Tag tokens by exact-match lexicon lookup. Conflicting entries resolve to the minimum label."""

    def __init__(self, lexicon: DataFrame):
        entries = lexicon.select("token", "label").filter(
            col("token").isNotNull() & is_recognized(col("label"))
        )
        self.labels = broadcast_if_small(
            entries.groupBy("token").agg(F.min("label").alias("label")), entries
        )

    def tag(self, tokens: DataFrame) -> DataFrame:
        return fill_missing_labels(
            tokens.drop("label").join(self.labels, "token", "left")
        )

    def tag_for_chunking(self, sentences: DataFrame) -> DataFrame:
        """Tag sentences without repartitioning and keep only the tokens needed for chunking (about 20%).

        Keeps entity tokens, capitalised words that may follow an entity, and the word before each
        run of capitalised words, which is needed to tell that the run does not follow an entity.
        """
        offsets = {"before": -1, "after": 1, "two_after": 2}
        is_cap, prev_is_cap, next_is_cap, next2_is_cap = (
            is_capitalised(col(name)) for name in ("token", *offsets)
        )
        prev_labels = self.labels.toDF("entity_before", "label_before")
        tokens = self.tag(tokenize(sentences, offsets))
        joined = tokens.join(
            prev_labels, when(is_cap, col("before")) == col("entity_before"), "left"
        )
        is_needed = when(
            is_cap, col("label_before").isNotNull() | prev_is_cap
        ).otherwise(next_is_cap & next2_is_cap)
        return joined.filter((col("label") != OUTSIDE) | is_needed).drop(
            *offsets, *prev_labels.columns
        )


def fill_missing_labels(tokens: DataFrame) -> DataFrame:
    """Replace null values in the existing `label` column with "O"."""
    return tokens.withColumn("label", coalesce("label", lit(OUTSIDE)))


def filter_entities(df: DataFrame) -> DataFrame:
    """Keep the tokens or chunks whose `label` is a recognized entity type."""
    return df.filter(is_recognized(col("label")))
