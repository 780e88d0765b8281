"""Sentence splitting, tokenization and word-level annotation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslens.folders import make_unique_path
from presslens.functions import hashing
from presslens.operators import annotation, tokens, words
from presslens.operators.tokens import SENTENCE_KEY, TOKEN_KEY
from presslens.plans.inputs import Collection, restore_text_id
from presslens.sources.lines import quarantine
from presslens.sources.news import NEWS_FIELDS, parse_news, select_rejected_lines


def news_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every feed line into a status and fields. Rejected lines are also quarantined."""
    lines = Collection(spark, folder)["feed_lines"]
    quarantine(select_rejected_lines(lines), make_unique_path(spark, "rejected-news"))
    return parse_news(lines).select("line_id", "status", *NEWS_FIELDS)


def body_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Remove slashes from every article body."""
    return tokens.clean_bodies(Collection(spark, folder)["articles"]).select(
        "article_id", "body"
    )


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split every cleaned body into fragments."""
    return tokens.extract_sentences(Collection(spark, folder)["articles"]).select(
        *SENTENCE_KEY, "sentence"
    )


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens of all titles and fragments with their character offsets."""
    sentences = tokens.extract_titles_and_sentences(Collection(spark, folder).news())
    return tokens.tokenize(sentences).select(
        *TOKEN_KEY, "token", "begin_pos", "end_pos"
    )


def title_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the title hash that postings use to reference each article."""
    articles = Collection(spark, folder)["articles"]
    return articles.select(
        "article_id", hashing.title_hash(col("title")).alias("title_hash")
    )


def markup_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text from every web page."""
    return annotation.extract_page_text(
        Collection(spark, folder).dealt_out("pages")
    ).select("page_id", "text", "tokens")


def pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every article token with its part of speech, as learned from the annotated corpus."""
    tables = Collection(spark, folder)
    return words.tag_word_classes(
        _news_tokens(tables), words.learn_word_classes(tables["tagged_tokens"])
    )


def lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatize every article token."""
    tables = Collection(spark, folder)
    return words.lemmatize(_news_tokens(tables), tables["lemma_forms"])


def sentiment_class(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the sentiment of each article's first fragment using the polarity lexicon."""
    tables = Collection(spark, folder)
    return words.score_first_fragment_sentiment(
        tables["articles"], tables["polarity_words"]
    )


def words_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the text of each annotated sentence, both in full and with only its entity words."""
    return restore_text_id(
        annotation.build_sentence_text(Collection(spark, folder).annotated())
    )


def list_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Prepend the title's entity words to those of each annotated sentence."""
    return restore_text_id(
        annotation.prepend_title_entity_words(Collection(spark, folder).annotated())
    )


def _news_tokens(tables: Collection) -> DataFrame:
    sentences = tokens.extract_titles_and_sentences(tables.news())
    return tokens.explode_tokens(sentences).select(*TOKEN_KEY, "token")
