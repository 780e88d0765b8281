"""Data quality checks for the input data, the lexicon and the indexing rules."""

from pyspark.sql import DataFrame, SparkSession

from presslens.analytics import audits, lexicon
from presslens.folders import make_unique_path
from presslens.plans.inputs import Collection
from presslens.sources.tables import write_table


def empty_body_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles with no body text."""
    return audits.find_empty_bodies(Collection(spark, folder)["articles"])


def news_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles per section for each data quality issue that would drop or inflate postings."""
    return audits.build_quality_report(Collection(spark, folder).news())


def title_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find title hashes shared by multiple articles."""
    return audits.title_hash_collisions(Collection(spark, folder)["articles"])


def posting_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much title repetition inflates each entity's posting count."""
    tables = Collection(spark, folder)
    return audits.posting_inflation(tables.news(), tables.indexer())


def false_genitive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify archived genitive stems as real names or false positives."""
    return audits.detect_false_genitives(Collection(spark, folder)["posting_archive"])


def alias_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the uses of each country alias and flag ambiguous aliases."""
    tables = Collection(spark, folder)
    return audits.count_alias_usage(tables.news(), tables.tagger(), tables["gazetteer"])


def missed_demonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Find demonyms that produce no posting."""
    tables = Collection(spark, folder)
    return audits.missed_demonyms(tables.news(), tables.tagger(), tables["gazetteer"])


def lexicon_from_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Build a tagger lexicon from the annotated corpus, write it as a table, and read it back."""
    derived_lexicon = lexicon.lexicon_from_tags(
        Collection(spark, folder)["tagged_tokens"]
    )
    return write_table(derived_lexicon, make_unique_path(spark, "lexicon"))


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown capitalised words that frequently follow entities."""
    tables = Collection(spark, folder)
    return lexicon.find_entity_suffix_candidates(tables.news(), tables.tagger())


def lexicon_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Infer labels for unknown words from the labelled words in the same enumeration."""
    tables = Collection(spark, folder)
    return lexicon.bootstrap_lexicon(tables.news(), tables["entity_lexicon"])


def tagger_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the lexicon tagger against the named entities in the annotated corpus."""
    tables = Collection(spark, folder)
    return lexicon.evaluate_tagger(tables.annotated(), tables.tagger())
