"""Model training and inference. Models and tables are written to a unique path in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from presslens.folders import make_unique_path
from presslens.jobs.indexing import write_counted_postings
from presslens.models import neighbours, topics
from presslens.models.sentiment import SentimentModel
from presslens.models.tagger import TrainedTagger
from presslens.operators.postings import Indexer
from presslens.operators.tokens import TOKEN_KEY
from presslens.plans.inputs import Collection, restore_text_id, is_held_out
from presslens.sources.tables import write_table


def tag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tagger on the training split, save it, and predict a label for every annotated token."""
    tokens = (
        Collection(spark, folder)
        .annotated()
        .withColumn("held_out", is_held_out("article_id"))
    )
    tagger = TrainedTagger.train(tokens.filter("not held_out"))
    tagger.save(make_unique_path(spark, "tagger"))
    predictions = tagger.tag(tokens.select(*TOKEN_KEY, "token", "held_out"))
    return restore_text_id(predictions.withColumnRenamed("label", "predicted"))


def model_entity_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a tagger, index all articles with the saved model, and read the postings back."""
    tables = Collection(spark, folder)
    run_dir = make_unique_path(spark, "model-postings")
    TrainedTagger.train(tables.annotated()).save(f"{run_dir}/tagger")
    indexer = Indexer.of(TrainedTagger.load(f"{run_dir}/tagger"), tables["gazetteer"])
    write_counted_postings(tables.news(), indexer, f"{run_dir}/postings")
    return spark.read.parquet(f"{run_dir}/postings")


def sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on the training split, save it, and predict a rating for every sentence."""
    sentences = Collection(spark, folder).dealt_out("rated_sentences")
    sentences = sentences.withColumn("held_out", is_held_out("sentence_id"))
    model = SentimentModel.train(sentences.filter("not held_out"))
    model.save(make_unique_path(spark, "sentiment"))
    return model.rate(sentences).select("sentence_id", "held_out", "predicted")


def article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one of twelve topics to each article that mentions a person or an organisation."""
    tables = Collection(spark, folder)
    return topics.assign_article_topics(tables.news(), tables.tagger())


def entity_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Write an embedding for each frequent entity in the archive, and return its five nearest neighbours."""
    embeddings = neighbours.embed_entities(Collection(spark, folder)["posting_archive"])
    return neighbours.find_nearest_neighbours(
        write_table(embeddings, make_unique_path(spark, "entity-vectors"))
    )
