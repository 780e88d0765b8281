"""Extract mentions, names and countries, and build postings from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from presslens.analytics import coverage
from presslens.functions.labels import is_recognized
from presslens.operators import annotation, chunking, countries, postings, words
from presslens.operators.tokens import (
    TOKEN_KEY,
    explode_tokens,
    extract_titles_and_sentences,
)
from presslens.plans.inputs import Collection, restore_text_id


def entity_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inverted index, with one row per occurrence of an entity in an article."""
    tables = Collection(spark, folder)
    return tables.indexer().postings(tables.news())


def tag_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every article token with its label from the lexicon."""
    tables = Collection(spark, folder)
    tagged = tables.tagger().tag(
        explode_tokens(extract_titles_and_sentences(tables.news()))
    )
    return tagged.select(
        *TOKEN_KEY, "token", "label", is_recognized(col("label")).alias("recognized")
    )


def keep_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles' entity tokens and the capitalised words that follow them."""
    mention_tokens = chunking.filter_mention_tokens(
        _tagged_tokens(Collection(spark, folder))
    )
    return mention_tokens.select(*TOKEN_KEY, "token", "label")


def chunk_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each mention token in the articles to a chunk."""
    chunked = chunking.chunk_tokens(_tagged_tokens(Collection(spark, folder)))
    return chunked.select(*TOKEN_KEY, "token", "label", "chunk_idx", "chunk_label")


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract single-word and multi-word entity mentions from every title and fragment."""
    tables = Collection(spark, folder)
    mentions = chunking.extract_mentions(
        extract_titles_and_sentences(tables.news()), tables.tagger()
    )
    return mentions.select(*TOKEN_KEY, "kind", "text", "label")


def genitive_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return all mentions, plus the stem of each possible genitive."""
    variants = chunking.with_genitive_stems(extract_mentions(spark, folder))
    return variants.select(*TOKEN_KEY, "kind", "variant", "text", "label")


def country_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every country that a body mention matches, either exactly or with a suffix."""
    tables = Collection(spark, folder)
    matches = tables.indexer().country_mentions(tables.news())
    return matches.select(*TOKEN_KEY, "variant", "suffix", "text", "country")


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each search term's country, if any, by exact alias match."""
    tables = Collection(spark, folder)
    return countries.look_up_countries(
        tables["search_requests"].select("request_id", "term"), tables["gazetteer"]
    )


def sentence_annotation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strip markup from bodies and annotate each fragment with its words, its mentions and the title's mentions."""
    tables = Collection(spark, folder)
    return annotation.annotate_sentences(tables.news(), tables.tagger())


def column_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Add an array of mentions to each rated sentence."""
    tables = Collection(spark, folder)
    return annotation.with_mentions(
        tables["rated_sentences"], tables.tagger(), "sentence_id", "sentence"
    )


def chunk_maximal(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the maximal chunks from the annotated corpus."""
    chunks = chunking.aggregate_chunks(
        chunking.chunk_tokens(Collection(spark, folder).annotated())
    )
    num_tokens = size("words").alias("tokens")
    return restore_text_id(
        chunks.select(*TOKEN_KEY, "text", "label", "begin_pos", "end_pos", num_tokens)
    )


def tagged_text_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per text in the annotated corpus, using its manual labels."""
    tables = Collection(spark, folder)
    country_aliases = countries.build_inflected_aliases(tables["gazetteer"])
    return restore_text_id(
        postings.count_labelled_postings(tables.annotated(), country_aliases)
    )


def mention_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Group the names in each annotated text that refer to the same entity."""
    return restore_text_id(
        annotation.mention_chains(Collection(spark, folder).annotated())
    )


def relation_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Extract relation triples from adjacent names and the words linking them in the annotated corpus."""
    return restore_text_id(
        annotation.relation_triples(Collection(spark, folder).annotated())
    )


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's coverage by section and month."""
    tables = Collection(spark, folder)
    return coverage.country_coverage(tables.news(), tables.indexer())


def person_country_links(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the countries that co-occur with each person in the same sentence."""
    tables = Collection(spark, folder)
    return coverage.person_country_links(tables.news(), tables.indexer())


def entity_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly sentiment of the sentences that mention each entity."""
    tables = Collection(spark, folder)
    return coverage.entity_sentiment(
        tables.news(), tables.tagger(), tables["polarity_words"]
    )


def entity_context_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent verb and adjective lemmas in the sentences that mention each entity."""
    tables = Collection(spark, folder)
    word_classes = words.learn_word_classes(tables["tagged_tokens"])
    return coverage.rank_context_lemmas(
        tables.news(), tables.tagger(), word_classes, tables["lemma_forms"]
    )


def _tagged_tokens(tables: Collection) -> DataFrame:
    return tables.tagger().tag_for_chunking(extract_titles_and_sentences(tables.news()))
