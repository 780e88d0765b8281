"""Build ordered lists per key, even for heavily skewed keys.

One entity can account for a third of all postings, so no single task sorts or collects a whole list entry
by entry. Entries are sorted across the cluster and packed into bounded segments, which is the intended
storage format. When a list is needed as a single value, its segments are concatenated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
)

from presslens.functions.lists import collect_in_order
from presslens.functions.records import ARTICLE_KEY, format_article
from presslens.functions.times import published_day
from presslens.operators.archive import count_copies
from presslens.scaling import replicate_rows

MAX_SEGMENT_ENTRIES = 50_000
MAX_SEGMENT_BYTES = 16 * 2**20

# Maximum length of a title hash including its comma, and maximum copies of a hash per run.
_HASH_BYTES, _RUN_COPIES = 12, 64


def assign_segments(
    entries: DataFrame,
    sort_cols: Sequence[str],
    segment_entries: int = MAX_SEGMENT_ENTRIES,
) -> DataFrame:
    """Add a `place` ID that increases in sort order, and a `segment` ID for each bounded range of `place` values.

    `sort_cols` must uniquely identify a row, so that a retried task assigns the same IDs.
    """
    sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_entries = sorted_entries.withColumn("place", monotonically_increasing_id())
    return sorted_entries.withColumn("segment", expr(f"place div {segment_entries}"))


def concat_ordered(text: Column | str, separator: str, sort_col: str) -> Column:
    """Return an aggregate expression that joins a group's strings with `separator`, ordered by `sort_col`."""
    return array_join(
        collect_in_order(col(text) if isinstance(text, str) else text, sort_col),
        separator,
    )


def build_posting_list_segments(
    postings: DataFrame, segment_entries: int = MAX_SEGMENT_ENTRIES
) -> DataFrame:
    """Build the inverted index: each entity's distinct articles in time order, split into numbered segments."""
    entries = assign_segments(
        count_copies(postings), ["entity", "published", "title_hash"], segment_entries
    )
    return entries.groupBy("entity", "segment").agg(
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        F.sum("copies").alias("postings"),
        count("*").alias("articles"),
        concat_ordered(
            format_article(col("published"), col("title_hash")), ",", "place"
        ).alias("posting_list"),
    )


def merge_posting_list_segments(segments: DataFrame) -> DataFrame:
    """Merge the output of `build_posting_list_segments` into one row per entity."""
    return segments.groupBy("entity").agg(
        F.sum("postings").alias("postings"),
        F.sum("articles").alias("articles"),
        concat_ordered("posting_list", ",", "segment").alias("posting_list"),
    )


def build_daily_hash_segments(
    postings: DataFrame, segment_bytes: int = MAX_SEGMENT_BYTES
) -> DataFrame:
    """Build numbered segments of title hashes per entity and day, sorted ascending and including duplicates.

    No segment exceeds `segment_bytes` (or one hash, if larger), even if a posting has millions of copies.
    """
    hashes_per_segment = max(segment_bytes // _HASH_BYTES, 1)
    run_length = min(hashes_per_segment, _RUN_COPIES)
    runs = replicate_rows(
        count_copies(postings), ceil(col("copies") / run_length), "run"
    ).withColumns(
        {
            "copies": least(
                col("copies") - (col("run") - 1) * run_length, lit(run_length)
            ),
            "day": published_day(col("published")),
        }
    )
    entries = assign_segments(
        runs,
        ["entity", "day", "title_hash", "published", "run"],
        hashes_per_segment // run_length,
    )
    return entries.groupBy("entity", "day", "segment").agg(
        F.sum("copies").alias("postings"),
        concat_ordered(
            _repeat_by_copies(col("title_hash").cast("string"), ","), ",", "place"
        ).alias("title_hashes"),
    )


def daily_title_hashes(
    postings: DataFrame, segment_bytes: int = MAX_SEGMENT_BYTES
) -> DataFrame:
    """Return the segments from `build_daily_hash_segments` merged into one row per entity and day."""
    by_day = build_daily_hash_segments(postings, segment_bytes).groupBy("entity", "day")
    return by_day.agg(
        F.sum("postings").alias("postings"),
        concat_ordered("title_hashes", ",", "segment").alias("title_hashes"),
    )


def article_entity_lists(
    postings: DataFrame, segment_entries: int = MAX_SEGMENT_ENTRIES
) -> DataFrame:
    """Build the forward index: each article's entities in ascending order, with and without duplicates."""
    entries = assign_segments(
        count_copies(postings), [*ARTICLE_KEY, "entity"], segment_entries
    )
    segments = entries.groupBy(*ARTICLE_KEY, "segment").agg(
        F.sum("copies").alias("postings"),
        count("*").alias("entities"),
        concat_ordered(_repeat_by_copies(col("entity"), "\t"), "\t", "place").alias(
            "all_entities"
        ),
        concat_ordered("entity", "\t", "place").alias("distinct_entities"),
    )
    return segments.groupBy(*ARTICLE_KEY).agg(
        F.sum("postings").alias("postings"),
        F.sum("entities").alias("entities"),
        concat_ordered("all_entities", "\t", "segment").alias("all_entities"),
        concat_ordered("distinct_entities", "\t", "segment").alias("distinct_entities"),
    )


def _repeat_by_copies(text: Column, separator: str) -> Column:
    """Repeat the text `copies` times, joined by `separator`."""
    return concat(
        text, repeat(concat(lit(separator), text), (col("copies") - 1).cast("int"))
    )
