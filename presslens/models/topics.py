"""Unsupervised topic clustering based on the people and organisations that articles mention."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from presslens.functions.labels import ORGANIZATION, PERSON
from presslens.models.vectors import compute_article_vectors, compute_entity_vectors
from presslens.operators.chunking import extract_mentions
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import extract_titles_and_sentences
from presslens.scaling import materialize


def assign_article_topics(
    articles: DataFrame,
    tagger: Tagger,
    num_topics: int = 12,
    dimensions: int = 48,
    smoothing_passes: int = 2,
) -> DataFrame:
    """Return the `topic` and entity count (`features`) of each article that mentions a person or organisation.

    Articles on the same topic rarely share an entity, so entities are first embedded by co-occurrence and
    the articles are clustered in that space. Articles with the same entities get the same topic.
    """
    mentions = extract_mentions(extract_titles_and_sentences(articles), tagger)
    article_entities = materialize(
        mentions.filter(col("label").isin(PERSON, ORGANIZATION))
        .select(col("article_id").alias("article"), col("text").alias("entity"))
        .distinct()
    )
    entity_counts = article_entities.groupBy("article").agg(
        count("*").cast("int").alias("features")
    )
    article_vectors = materialize(
        compute_article_vectors(
            article_entities,
            compute_entity_vectors(article_entities, dimensions, smoothing_passes),
            dimensions,
        )
    )
    return entity_counts.join(
        _cluster(article_vectors, num_topics), "article"
    ).withColumnRenamed("article", "article_id")


def _cluster(article_vectors: DataFrame, num_topics: int) -> DataFrame:
    """Assign a `topic` to each `article` by running k-means on the `vector` column."""
    if article_vectors.isEmpty():
        return article_vectors.select("article", lit(0).alias("topic"))
    points = article_vectors.withColumn("point", array_to_vector("vector"))
    model = KMeans(
        featuresCol="point", predictionCol="topic", k=num_topics, maxIter=10, seed=0
    ).fit(points)
    return model.transform(points).select("article", "topic")
