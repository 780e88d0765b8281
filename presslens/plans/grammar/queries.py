"""Grammatical analysis of titles and bodies, using models trained on the annotated corpora.

Held-out texts from those corpora are processed along with the articles, so a model can be evaluated from its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from presslens.models.coreference import CoreferenceResolver
from presslens.models.parser import DependencyParser
from presslens.operators import grammar
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TOKEN_KEY,
    repartition_by_sentence,
    explode_tokens,
    extract_titles_and_sentences,
)
from presslens.operators.words import learn_word_classes, tag_word_classes
from presslens.plans.inputs import Collection, is_held_out


def dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dependency tree of every title and fragment as weighted edges between words."""
    return _flatten_corpus_key(
        grammar.extract_dependency_edges(_parse_trees(Collection(spark, folder)))
    )


def clause_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Extract (subject, relation, target) triples from every clause."""
    return _flatten_corpus_key(
        grammar.extract_clause_triples(
            _parse_trees(Collection(spark, folder)), col("article_id.held_out")
        )
    )


def natural_logic_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the natural logic polarity (entailment direction) of every token."""
    tables = Collection(spark, folder)
    word_classes = learn_word_classes(tables["tagged_tokens"])
    return grammar.with_inference_polarity(
        tag_word_classes(_tokenize_articles(tables["articles"]), word_classes)
    )


def pronoun_coreference(spark: SparkSession, folder: str) -> DataFrame:
    """Group each article's names, descriptions and pronouns into coreference chains."""
    tables = Collection(spark, folder)
    held_out = is_held_out("article_id")
    texts, spans = (
        tables.texts(name) for name in ("marked_articles", "marked_mentions")
    )
    word_classes = learn_word_classes(tables["tagged_tokens"])
    resolver = CoreferenceResolver.train(
        texts.filter(~held_out), spans.filter(~held_out), tables.tagger(), word_classes
    )
    articles = _add_corpus_key(tables.news().select(*texts.columns), held_out=False)
    return _flatten_corpus_key(
        resolver.resolve(
            articles.union(_add_corpus_key(texts.filter(held_out), held_out=True))
        )
    )


def _parse_trees(tables: Collection) -> DataFrame:
    treebank = tables.texts("parsed_tokens")
    held_out = is_held_out("article_id")
    parser = DependencyParser.train(
        treebank.filter(~held_out), learn_word_classes(tables["tagged_tokens"])
    )
    held_out_trees = _add_corpus_key(
        parser.trees(treebank.filter(held_out).select(*TOKEN_KEY, "token")),
        held_out=True,
    )
    return _add_corpus_key(
        parser.trees(_tokenize_articles(tables["articles"])), held_out=False
    ).union(held_out_trees)


def _tokenize_articles(articles: DataFrame) -> DataFrame:
    return explode_tokens(
        repartition_by_sentence(
            extract_titles_and_sentences(articles).select(*SENTENCE_KEY, "sentence")
        )
    )


def _add_corpus_key(rows: DataFrame, held_out: bool) -> DataFrame:
    """Make `article_id` a composite key with `held_out`, so IDs from different tables don't collide."""
    return rows.withColumn(
        "article_id", struct(lit(held_out).alias("held_out"), "article_id")
    )


def _flatten_corpus_key(rows: DataFrame) -> DataFrame:
    return rows.select("article_id.*", *rows.drop("article_id").columns)
