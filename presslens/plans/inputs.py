"""Input tables and shared helpers for the named queries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from presslens.operators.postings import Indexer
from presslens.operators.tagging import LexiconTagger, Tagger, fill_missing_labels
from presslens.scaling import repartition_small_scan
from presslens.sources.tables import read_table

# One in every N texts is held out from training for model evaluation.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Collection:
    """Accessor for the input tables in one folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def dealt_out(self, name: str) -> DataFrame:
        """Read a table, repartitioning small scans to parallelize expensive per-row work that has no shuffle."""
        return repartition_small_scan(self[name])

    def news(self) -> DataFrame:
        """Read the articles, repartitioned as needed for text processing."""
        return self.dealt_out("articles")

    def tagger(self) -> Tagger:
        """Build a tagger from the collection's lexicon."""
        return LexiconTagger(self["entity_lexicon"])

    def indexer(self) -> Indexer:
        """Build an indexer from the collection's lexicon and gazetteer."""
        return Indexer.of(self.tagger(), self["gazetteer"])

    def texts(self, name: str) -> DataFrame:
        """Read an annotated table, renaming `text_id` to `article_id` so texts can be processed as articles."""
        return self[name].withColumnRenamed("text_id", "article_id")

    def annotated(self) -> DataFrame:
        """Read the manually labelled tokens, filling in missing labels."""
        return fill_missing_labels(self.texts("tagged_tokens"))


def is_held_out(id_column: str) -> Column:
    """Return whether the ID in `id_column` belongs to the holdout set."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def restore_text_id(df: DataFrame) -> DataFrame:
    """Rename `article_id` back to `text_id` in a result derived from `Collection.annotated`."""
    return df.withColumnRenamed("article_id", "text_id")
