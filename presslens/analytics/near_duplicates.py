"""Find article pairs with nearly identical entity sets across the whole archive."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    xxhash64,
)

from presslens.functions.hashing import set_fingerprint
from presslens.functions.records import ARTICLE_KEY
from presslens.operators.archive import distinct_entity_articles
from presslens.operators.entity_sets import (
    MAX_ENTITIES_PER_SLICE,
    build_entity_sets,
    passes_sketch_filter,
    compute_overlaps,
    sketch_word_columns,
    add_column_suffix,
)
from presslens.scaling import materialize_lookup, materialize, tiled_join


def find_related_articles(
    postings: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_entities: int = 10,
    recall: float = 0.96,
    rows_per_band: int = 4,
    slice_entities: int = MAX_ENTITIES_PER_SLICE,
) -> DataFrame:
    """Return article pairs whose entity sets have a Jaccard `similarity` of at least `threshold`.

    MinHash LSH generates candidates: a pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. Set sizes and parity sketches prune most false positives in the
    join, and the rest are verified, so every reported similarity is exact. More rows per band reduce false
    positives at the cost of more hashing, which pays off on larger archives.

    Articles with identical entity sets are deduplicated to one representative for the search.
    """
    entity_articles = materialize(distinct_entity_articles(postings))
    articles = entity_articles.groupBy("article").agg(
        set_fingerprint(col("entity")).alias("content")
    )
    articles = materialize(articles.filter(col("content.size") >= min_entities))
    representatives = materialize_lookup(
        articles.groupBy("content").agg(
            F.min("article").alias("delegate"), count("*").alias("copies")
        )
    )
    representative_entities = entity_articles.join(
        representatives.select(col("delegate").alias("article")), "article", "left_semi"
    )

    entity_sets = build_entity_sets(representative_entities, slice_entities)
    lsh_pairs = _find_candidate_pairs(
        _minhash_bands(
            representative_entities, float(threshold), recall, rows_per_band
        ),
        entity_sets,
    )
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = ceil(
        (col("size_a") + col("size_b"))
        * overlap_ratio.numerator
        / overlap_ratio.denominator
    )
    candidates = lsh_pairs.filter(passes_sketch_filter(min_overlap)).selectExpr(
        "article_a as a", "article_b as b"
    )
    overlap = col("shared")
    union_size = col("size_a") + col("size_b") - col("shared")
    similar_pairs = (
        compute_overlaps(candidates, entity_sets)
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("a", "b", (overlap / union_size).alias("similarity"))
    )
    self_pairs = representatives.filter("copies > 1").select(
        "delegate", "delegate", lit(1.0)
    )
    group_members = articles.join(representatives, "content").select(
        "delegate", "article"
    )
    return _expand_representative_pairs(
        materialize(similar_pairs.union(self_pairs)), group_members
    )


def _minhash_bands(
    entity_articles: DataFrame, threshold: float, recall: float, rows_per_band: int
) -> DataFrame:
    """Compute each article's LSH `buckets`, one per band, using enough bands to reach the target recall."""
    band_match_prob = threshold**rows_per_band
    num_bands = (
        1
        if band_match_prob >= 1
        else math.ceil(math.log(1 - recall) / math.log(1 - band_match_prob))
    )
    minhashes = [
        F.min(xxhash64("code", lit(seed))) for seed in range(num_bands * rows_per_band)
    ]
    bucket_keys = [
        xxhash64(*minhashes[band * rows_per_band : (band + 1) * rows_per_band])
        for band in range(num_bands)
    ]
    return (
        entity_articles.select("article", xxhash64("entity").alias("code"))
        .groupBy("article")
        .agg(array(*bucket_keys).alias("buckets"))
    )


def _find_candidate_pairs(bands: DataFrame, entity_sets: DataFrame) -> DataFrame:
    """Return article pairs that share an LSH bucket, with their set sizes and sketches."""
    with_sketches = materialize(
        bands.join(
            entity_sets.select("article", "size", *sketch_word_columns()).distinct(),
            "article",
        )
    )
    bucketed = with_sketches.withColumn("bucket", explode_outer("buckets")).drop(
        "buckets"
    )
    return tiled_join(
        *(add_column_suffix(bucketed, suffix, ["bucket"]) for suffix in "ab"), "bucket"
    ).filter("article_a < article_b")


def _expand_representative_pairs(
    representative_pairs: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Expand representative pairs into all corresponding article pairs, with the smaller article key first."""
    with_first = materialize(
        tiled_join(representative_pairs, group_members.toDF("a", "first"), "a")
    )
    pairs = tiled_join(with_first, group_members.toDF("b", "second"), "b").filter(
        "a != b or first < second"
    )
    article_a = least("first", "second")
    article_b = greatest("first", "second")
    return pairs.select(
        *[article_a[field].alias(f"{field}_a") for field in ARTICLE_KEY],
        *[article_b[field].alias(f"{field}_b") for field in ARTICLE_KEY],
        "similarity",
    )
