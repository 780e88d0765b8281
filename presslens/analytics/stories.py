"""Cluster articles into story threads by publication time and entity overlap.

The set-similarity join avoids an all-pairs comparison. Prefix filtering on rare entities generates candidates,
cheap bounds prune most of them, and the rest are verified against the full entity sets. No match is missed.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from presslens.functions.records import ARTICLE_KEY, POSTING_KEY
from presslens.functions.times import epoch_minute, published_time
from presslens.operators.archive import filter_valid_dates
from presslens.operators.entity_sets import (
    MAX_ENTITIES_PER_SLICE,
    build_entity_sets,
    passes_sketch_filter,
    compute_overlaps,
    sketch_word_columns,
    add_column_suffix,
)
from presslens.operators.graph import connected_components
from presslens.scaling import (
    TILE_ROWS,
    materialize_lookup_with_count,
    materialize_lookup,
    materialize,
)


@dataclass(frozen=True)
class StoryRule:
    """Thresholds for linking two articles into the same story."""

    similarity: Fraction = Fraction(1, 2)
    min_shared: int = 5
    max_minutes: int = 4320

    def needed_overlap(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum entity overlap required for articles of these sizes."""
        return self._at_least(size_a + size_b, self.similarity / (1 + self.similarity))

    def needed_with_any(self, size: Column) -> Column:
        """Return a lower bound on the overlap an article of this size needs to match any other."""
        return self._at_least(size, self.similarity)

    def _at_least(self, size: Column, ratio: Fraction) -> Column:
        return greatest(
            lit(self.min_shared), ceil(size * ratio.numerator / ratio.denominator)
        )


def assign_story_threads(
    postings: DataFrame,
    rule: StoryRule = StoryRule(),
    crowd: int = TILE_ROWS,
    slice_entities: int = MAX_ENTITIES_PER_SLICE,
) -> DataFrame:
    """Label each article that has a valid date with its thread's earliest article and size.

    A thread is a connected component of articles linked by `rule`. The result is exact.
    """
    distinct_postings = filter_valid_dates(postings.select(*POSTING_KEY).distinct())
    article_entities = materialize(
        distinct_postings.select("entity", struct(*ARTICLE_KEY).alias("article"))
    )
    entity_sets = build_entity_sets(article_entities, slice_entities)
    threads = connected_components(_build_story_edges(entity_sets, rule, crowd)).toDF(
        "article", "thread"
    )

    earliest = F.min(struct("article.published", "article.title_hash"))
    thread_stats = threads.groupBy("thread").agg(
        earliest.alias("earliest"), count("*").alias("size")
    )
    threads_with_stats = threads.join(materialize_lookup(thread_stats), "thread")
    return (
        entity_sets.select("article")
        .distinct()
        .join(threads_with_stats, "article", "left")
        .select(
            "article.*",
            coalesce("earliest.title_hash", "article.title_hash").alias(
                "thread_title_hash"
            ),
            coalesce("earliest.published", "article.published").alias(
                "thread_published"
            ),
            coalesce("size", lit(1)).alias("thread_size"),
        )
    )


def _build_story_edges(
    entity_sets: DataFrame, rule: StoryRule, crowd: int
) -> DataFrame:
    """Build enough edges between articles `a` and `b` to connect every thread.

    Prefix filtering: two articles with n shared entities share one outside the n - 1 most frequent of each.
    Articles are therefore indexed only by their rarer entities, in buckets keyed by entity and time period.
    Each article probes those buckets and the adjacent periods for smaller articles.
    """
    index_entries, probe_entries = _build_bucket_entries(entity_sets, rule)
    bucket_sizes = index_entries.groupBy("bucket").count()
    hot_buckets, num_hot_buckets = materialize_lookup_with_count(
        bucket_sizes.filter(col("count") > crowd).select("bucket")
    )
    if not num_hot_buckets:
        return _verify_candidate_pairs(
            _find_candidate_pairs(probe_entries, index_entries, ["bucket"]),
            entity_sets,
            rule,
        )

    # A hot bucket mostly holds versions of one story and would produce a quadratic number of pairs. Comparing
    # each probe with one pseudorandom pivot article per bucket merges most of them into one component (`camp`).
    pivots = index_entries.join(hot_buckets, "bucket", "left_semi").groupBy("bucket")
    pivot = min_by(
        struct(*index_entries.drop("bucket").columns), xxhash64("bucket", "article")
    )
    pivots = materialize_lookup(
        pivots.agg(pivot.alias("host")).select("bucket", "host.*")
    )
    pivot_pairs = add_column_suffix(probe_entries, "a", ["bucket"]).join(
        add_column_suffix(pivots, "b", ["bucket"]), "bucket"
    )
    components = materialize_lookup(
        connected_components(
            _verify_candidate_pairs(pivot_pairs, entity_sets, rule)
        ).toDF("article", "camp")
    )

    cross_component_pairs = _find_cross_component_pairs(
        probe_entries, index_entries, components, hot_buckets, crowd
    )
    return _verify_candidate_pairs(cross_component_pairs, entity_sets, rule).union(
        components
    )


def _build_bucket_entries(
    entity_sets: DataFrame, rule: StoryRule
) -> tuple[DataFrame, DataFrame]:
    """Return the index-side and probe-side bucket entries for each article.

    `reach` is an upper bound on a pair's overlap when this entry's entity is the rarest one they share.
    """
    size = col("size")
    is_single_slice = col("slices") == 1
    entries = (
        entity_sets.withColumn(
            "minute", epoch_minute(published_time(col("article.published")))
        )
        .select("*", posexplode("entities").alias("place", "entity"))
        .select(
            "article",
            "size",
            "minute",
            "entity",
            when(is_single_slice, col("place") + 1).otherwise(size).alias("reach"),
            *sketch_word_columns(),
        )
    )
    period = floor(col("minute") / max(rule.max_minutes, 1))
    index_bucket, *adjacent_buckets = (
        xxhash64("entity", period + offset) for offset in (0, -1, 1)
    )
    index_entries = entries.filter(
        col("reach") >= rule.needed_overlap(size, size)
    ).withColumn("bucket", index_bucket)
    probe_entries = entries.filter(
        col("reach") >= rule.needed_with_any(size)
    ).withColumn("bucket", explode(array(index_bucket, *adjacent_buckets)))
    return index_entries.drop("entity"), probe_entries.drop("entity")


def _find_candidate_pairs(
    probe_entries: DataFrame, index_entries: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Pair each probe article `a` with the indexed articles `b` that sort before it by (size, article)."""
    pairs = add_column_suffix(probe_entries, "a", join_keys).join(
        add_column_suffix(index_entries, "b", join_keys).hint("merge"), join_keys
    )
    return pairs.filter(
        "size_a > size_b or (size_a = size_b and article_a > article_b)"
    )


def _find_cross_component_pairs(
    probe_entries: DataFrame,
    index_entries: DataFrame,
    components: DataFrame,
    hot_buckets: DataFrame,
    crowd: int,
) -> DataFrame:
    """Run `_find_candidate_pairs`, excluding pairs that are already in the same component.

    Hot buckets are split into tiles. Non-negative tiles hold the bucket's largest component, whose
    members skip them when probing. Negative tiles hold the remaining articles.
    """

    def with_component(entries: DataFrame) -> DataFrame:
        return entries.join(components, "article", "left").withColumn(
            "camp", coalesce("camp", "article")
        )

    tile_layouts = materialize_lookup(
        with_component(index_entries.join(hot_buckets, "bucket", "left_semi"))
        .groupBy("bucket", "camp")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("camp", "count").alias("main_camp"),
            ceil(F.max("count") / crowd).alias("main_tiles"),
            ceil((F.sum("count") - F.max("count")) / crowd).alias("other_tiles"),
        )
    )
    in_main_component = col("camp").eqNullSafe(col("main_camp"))
    main_tiles = coalesce("main_tiles", lit(0))
    other_tiles = greatest("other_tiles", lit(1))
    salt = xxhash64("article")
    index_tile = when(in_main_component, pmod(salt, main_tiles)).otherwise(
        -1 - pmod(salt, other_tiles)
    )
    probe_tiles = explode(
        sequence(-other_tiles, when(in_main_component, 0).otherwise(main_tiles) - 1)
    )

    def with_tile(entries: DataFrame, tile: Column) -> DataFrame:
        return (
            with_component(entries)
            .join(tile_layouts, "bucket", "left")
            .select(*entries.columns, "camp", tile.alias("tile"))
        )

    return _find_candidate_pairs(
        with_tile(probe_entries, probe_tiles),
        with_tile(index_entries, index_tile),
        ["bucket", "tile"],
    ).filter("camp_a != camp_b")


def _verify_candidate_pairs(
    pairs: DataFrame, entity_sets: DataFrame, rule: StoryRule
) -> DataFrame:
    """Return the candidate pairs that satisfy `rule`. Cheap filters prune most of them during the join."""
    min_overlap = rule.needed_overlap(col("size_a"), col("size_b"))
    candidates = pairs.filter(
        (F.abs(col("minute_a") - col("minute_b")) <= rule.max_minutes)
        & passes_sketch_filter(min_overlap)
        & (least("reach_a", "reach_b") >= min_overlap)
    )
    overlaps = compute_overlaps(
        candidates.withColumnsRenamed({"article_a": "a", "article_b": "b"}), entity_sets
    )
    return overlaps.filter(col("shared") >= min_overlap).select("a", "b")
