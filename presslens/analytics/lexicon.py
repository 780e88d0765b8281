"""Build, expand and evaluate the entity lexicon."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    posexplode_outer,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from presslens.folders import make_unique_path
from presslens.functions import text
from presslens.functions.labels import OUTSIDE, PERSON, is_recognized
from presslens.operators.chunking import chunk_tokens, names
from presslens.operators.tagging import LexiconTagger, Tagger, fill_missing_labels
from presslens.operators.tokens import (
    TOKEN_KEY,
    explode_tokens,
    extract_titles_and_sentences,
)
from presslens.scaling import (
    materialize_lookup_with_count,
    materialize_lookup,
    materialize,
)
from presslens.sources.tables import no_rows, write_table

MIN_VOTES = 2
MIN_CANDIDATE_ARTICLES = 2

# German "and", which typically joins two entities of the same type.
CONJUNCTION = "und"


def lexicon_from_tags(annotated: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return tokens annotated with the same entity label in more than half of their occurrences."""
    entity_votes = when(is_recognized(col("label")), col("count"))
    return (
        annotated.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            max_by("label", entity_votes).alias("label"),
            F.max(entity_votes).alias("votes"),
            F.sum("count").alias("occurrences"),
        )
        .filter((col("votes") >= min_votes) & (2 * col("votes") > col("occurrences")))
    )


def find_new_entries(candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the `token` and `label` of candidates that have no entity label in the lexicon yet."""
    return candidates.join(LexiconTagger(lexicon).labels, "token", "left_anti").select(
        "token", "label"
    )


def find_entity_suffix_candidates(
    articles: DataFrame, tagger: Tagger, min_articles: int = MIN_CANDIDATE_ARTICLES
) -> DataFrame:
    """Find unlabelled capitalised tokens that follow entities in multiple articles, and how often they do so."""
    texts = extract_titles_and_sentences(articles)
    suffix_counts = (
        chunk_tokens(tagger.tag_for_chunking(texts))
        .filter(col("label") == OUTSIDE)
        .groupBy("token")
        .agg(
            F.count("*").alias("followers"),
            count_distinct("article_id").alias("articles"),
            count_if(col("chunk_label") == PERSON).alias("in_person"),
        )
        .filter(col("articles") >= min_articles)
    )
    capitalised = explode_tokens(texts).filter(text.is_capitalised(col("token")))
    total_counts = capitalised.groupBy("token").agg(F.count("*").alias("occurrences"))
    return suffix_counts.join(total_counts, "token").withColumn(
        "share", col("followers") / col("occurrences")
    )


def evaluate_tagger(annotated: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute precision, recall and F1 per label. A prediction is correct only if span and label match exactly."""
    span_key = [*TOKEN_KEY, "last_idx", "label"]
    gold = names(fill_missing_labels(annotated)).select(
        *span_key, lit(True).alias("is_true")
    )
    predicted = names(tagger.tag(annotated.drop("label"))).select(
        *span_key, lit(True).alias("is_found")
    )
    counts = (
        gold.join(predicted, span_key, "full")
        .groupBy("label")
        .agg(
            F.count("is_true").alias("true_names"),
            F.count("is_found").alias("found_names"),
            count_if(col("is_true") & col("is_found")).alias("correct"),
        )
    )
    return counts.withColumns(
        {
            "name_precision": try_divide("correct", "found_names"),
            "name_recall": try_divide("correct", "true_names"),
            "f1": 2 * col("correct") / (col("true_names") + col("found_names")),
        }
    )


def find_conjoined_tokens(articles: DataFrame) -> DataFrame:
    """Return distinct capitalised (`token`, `neighbour`) pairs joined by "und", in both directions."""
    candidate_sentences = extract_titles_and_sentences(articles).filter(
        col("sentence").contains(CONJUNCTION)
    )
    before, after = col("before"), col("after")
    pairs = (
        candidate_sentences.select(text.tokens(col("sentence")).alias("words"))
        .select("words", posexplode_outer("words").alias("place", "word"))
        .filter(col("word") == CONJUNCTION)
        .select(
            get("words", col("place") - 1).alias("before"),
            get("words", col("place") + 1).alias("after"),
        )
        .filter(
            (before != after) & text.is_capitalised(before) & text.is_capitalised(after)
        )
    )
    return (
        pairs.select(stack(lit(2), before, after, after, before))
        .toDF("token", "neighbour")
        .distinct()
    )


def bootstrap_lexicon(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Propagate labels between conjoined tokens until an iteration assigns no new labels.

    A token gets a label once at least half of its `neighbours` have it; ties go to the label that sorts
    first. `found_in` is the iteration number. Labels never change once assigned.

    Only tokens labelled in the previous iteration vote. Their votes are added to those pending for unlabelled tokens.
    """
    spark = articles.sparkSession
    seeds = LexiconTagger(lexicon).labels
    edges = materialize(
        find_conjoined_tokens(articles).join(seeds, "token", "left_anti")
    )
    degrees = materialize_lookup(
        edges.groupBy("token").agg(F.count("*").alias("neighbours"))
    )

    labels_path = make_unique_path(spark, "labels")
    schema = StructType.fromDDL("token string, label string, neighbours bigint")
    labelled = no_rows(spark, schema)
    pending_votes = no_rows(spark, schema).toDF("token", "label", "votes")
    frontier = seeds
    for iteration in count(1):
        new_votes = edges.join(frontier.toDF("neighbour", "label"), "neighbour").join(
            labelled, "token", "left_anti"
        )
        votes = pending_votes.union(new_votes.select("token", "label", lit(1))).groupBy(
            "token", "label"
        )
        vote_counts = materialize(votes.agg(F.sum("votes").alias("votes")))
        eligible = (
            vote_counts.join(degrees, "token")
            .filter("2 * votes >= neighbours")
            .groupBy("token")
        )
        new_labels = eligible.agg(
            F.min("label").alias("label"), F.max("neighbours").alias("neighbours")
        )
        frontier, num_new = materialize_lookup_with_count(
            write_table(new_labels, f"{labels_path}/found_in={iteration}").drop(
                "neighbours"
            )
        )
        labelled = spark.read.schema(schema).parquet(labels_path)
        if not num_new:
            return labelled.select("token", "label", "found_in", "neighbours")
        pending_votes = vote_counts.join(frontier, "token", "left_anti")
