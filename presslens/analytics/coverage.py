"""News coverage metrics for countries and named entities. Uses article bodies only, not titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from presslens.functions.labels import OUTSIDE, PERSON
from presslens.functions.times import published_month
from presslens.operators.archive import with_month
from presslens.operators.chunking import (
    chunk_tokens,
    names,
    aggregate_chunks,
    with_genitive_stems,
)
from presslens.operators.countries import with_country_hits
from presslens.operators.postings import Indexer
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TOKEN_KEY,
    explode_tokens,
    extract_sentences,
)
from presslens.operators.words import (
    NEUTRAL,
    lemmatize,
    classify_sentiment,
    tag_word_classes,
    with_polarity,
)
from presslens.scaling import materialize, tiled_join, top_k

# Part-of-speech tags of the context words that describe an entity.
CONTEXT_POS_TAGS = ("VERB", "ADJ")


def country_coverage(articles: DataFrame, indexer: Indexer) -> DataFrame:
    """Count matching `articles` and `words` per month, section and country, and compute the article `share`."""
    keyed_articles = articles.withColumn(
        "desk", struct(published_month(col("published")).alias("month"), "section")
    )
    mentions = (
        indexer.country_mentions(keyed_articles)
        .select(*TOKEN_KEY, "desk", "country")
        .distinct()
    )
    country_counts = mentions.groupBy("desk", "country").agg(
        count_distinct("article_id").alias("articles"), count("*").alias("words")
    )
    return country_counts.join(keyed_articles.groupBy("desk").count(), "desk").select(
        "desk.*",
        "country",
        "articles",
        "words",
        (col("articles") / col("count")).alias("share"),
    )


def person_country_links(articles: DataFrame, indexer: Indexer) -> DataFrame:
    """Rank countries for each person by the number of sentences that mention both."""
    chunks = aggregate_chunks(
        chunk_tokens(indexer.tagger.tag_for_chunking(extract_sentences(articles)))
    )
    person = when((col("label") == PERSON) & (col("place") == 0), col("text"))
    words = chunks.select("*", posexplode_outer("words").alias("place", "word")).select(
        *SENTENCE_KEY, person.alias("person"), col("word").alias("text")
    )
    sentence_entities = (
        with_country_hits(with_genitive_stems(words), indexer.countries)
        .select(*SENTENCE_KEY, "person", explode_outer("hits.country").alias("country"))
        .groupBy(*SENTENCE_KEY)
        .agg(
            collect_set("person").alias("persons"),
            collect_set("country").alias("countries"),
        )
    )
    # A person pairs with at most one country per gazetteer row, which bounds both the explode and the window.
    pair_counts = (
        sentence_entities.withColumn("person", explode("persons"))
        .withColumn("country", explode("countries"))
        .groupBy("person", "country")
        .agg(
            count("*").alias("sentences"),
            count_distinct("article_id").alias("articles"),
        )
    )
    rank_window = Window.partitionBy("person").orderBy(desc("sentences"), "country")
    return pair_counts.withColumn("rank", row_number().over(rank_window))


def entity_sentiment(
    articles: DataFrame, tagger: Tagger, polarity_words: DataFrame
) -> DataFrame:
    """Aggregate sentence counts and sentiment per entity, label and month."""
    sentences = extract_sentences(with_month(articles))
    polar_words = with_polarity(explode_tokens(sentences), polarity_words).filter(
        "polarity is not null"
    )
    sentence_polarity = polar_words.groupBy(*SENTENCE_KEY).agg(
        F.sum("polarity").alias("leaning")
    )
    return (
        names(tagger.tag_for_chunking(sentences), first("month").alias("month"))
        .select(*SENTENCE_KEY, col("text").alias("entity"), "label", "month")
        .distinct()
        .join(sentence_polarity, list(SENTENCE_KEY), "left")
        .withColumn("tone", classify_sentiment(col("leaning")))
        .groupBy("entity", "label", "month")
        .agg(
            count("*").alias("sentences"),
            count_if(col("tone") < NEUTRAL).alias("negative"),
            count_if(col("tone") > NEUTRAL).alias("positive"),
            avg("tone").alias("mean_class"),
        )
    )


def rank_context_lemmas(
    articles: DataFrame,
    tagger: Tagger,
    word_classes: DataFrame,
    lemma_forms: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` verb and adjective lemmas for each entity by sentence co-occurrence."""
    sentences = extract_sentences(articles.select("article_id", "body"))
    non_entity_tokens = tagger.tag(explode_tokens(sentences)).filter(
        col("label") == OUTSIDE
    )
    context_tokens = tag_word_classes(non_entity_tokens, word_classes).filter(
        col("tag").isin(*CONTEXT_POS_TAGS)
    )

    def distinct_per_sentence(df: DataFrame, column: str) -> DataFrame:
        deduplicated = df.select(*SENTENCE_KEY, column).distinct()
        return materialize(
            deduplicated.select(struct(*SENTENCE_KEY).alias("sentence"), column)
        )

    entities = distinct_per_sentence(
        names(tagger.tag_for_chunking(sentences)).withColumnRenamed("text", "entity"),
        "entity",
    )
    lemmas = distinct_per_sentence(lemmatize(context_tokens, lemma_forms), "lemma")
    counts = tiled_join(entities, lemmas, "sentence").groupBy("entity", "lemma").count()
    ranked = top_k(counts, ["entity"], [desc("count"), "lemma"], k)
    return ranked.select("entity", "rank", "lemma", col("count").alias("sentences"))
