"""Represent articles as entity sets for pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    least,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from presslens.operators.archive import count_articles_per_entity
from presslens.scaling import Lookup, materialize_lookup, materialize

# Approximate maximum number of entities in one slice of an article.
MAX_ENTITIES_PER_SLICE = 4096

# The number of 64-bit words in an article's parity sketch.
SKETCH_WORDS = 3


def build_entity_sets(
    memberships: DataFrame, entities_per_slice: int = MAX_ENTITIES_PER_SLICE
) -> DataFrame:
    """Aggregate memberships by `article` into its `size`, its `entities` and a parity `sketch`.

    Entities are sorted by descending frequency. Those unique to one article count towards the size
    but are omitted from the list. Each entity flips one bit of the sketch, selected by its hash.

    Nearly every article fits in one row. Oversized ones are split by entity hash; `slices` is a power of two.
    """
    sizes = memberships.groupBy("article").agg(count("*").alias("full_size"))
    num_slices = F.pow(2, ceil(log2(col("full_size") / entities_per_slice))).cast(
        "long"
    )
    oversized_articles = sizes.filter(col("full_size") > entities_per_slice).withColumn(
        "slices", num_slices
    )
    shared_entity = when(col("articles") > 1, struct("articles", "entity"))
    return materialize(
        Lookup(count_articles_per_entity(memberships))
        .onto(memberships, "entity")
        .join(materialize_lookup(oversized_articles), "article", "left")
        .fillna(1, ["slices"])
        .groupBy("article", "slices", pmod(xxhash64("entity"), "slices").alias("slice"))
        .agg(
            coalesce(first("full_size"), count("*")).alias("size"),
            sort_array(collect_list(shared_entity), asc=False)["entity"].alias(
                "entities"
            ),
            array(*map(_sketch_word, range(SKETCH_WORDS))).alias("sketch"),
        )
    )


def sketch_word_columns() -> list[Column]:
    """Return one column per sketch word. The values are null for articles with multiple slices."""
    return [
        when(col("slices") == 1, col("sketch")[word]).alias(f"sketch{word}")
        for word in range(SKETCH_WORDS)
    ]


def passes_sketch_filter(min_overlap: Column) -> Column:
    """Check whether articles `a` and `b` could share `min_overlap` entities, given their sizes and sketches.

    The Hamming distance between two sketches is a lower bound on the number of entities in only one of the articles.
    """
    hamming_distance = sum(
        bit_count(col(f"sketch{word}_a").bitwiseXOR(col(f"sketch{word}_b")))
        for word in range(SKETCH_WORDS)
    )
    max_distance = col("size_a") + col("size_b") - 2 * min_overlap
    return (least("size_a", "size_b") >= min_overlap) & (
        coalesce(hamming_distance, lit(0)) <= max_distance
    )


def add_column_suffix(df: DataFrame, suffix: str, keys: list[str]) -> DataFrame:
    """Append `_<suffix>` to every non-key column, marking it as side `a` or `b` of a pair."""
    return df.toDF(
        *[name if name in keys else f"{name}_{suffix}" for name in df.columns]
    )


def compute_overlaps(candidates: DataFrame, entity_sets: DataFrame) -> DataFrame:
    """Return each distinct article pair (`a`, `b`) with `size_a`, `size_b` and the exact `shared` entity count."""

    def select_side(side: str) -> DataFrame:
        suffixed_cols = [
            col(name).alias(f"{name}_{side}")
            for name in ("size", "slices", "slice", "entities")
        ]
        return entity_sets.select(col("article").alias(side), *suffixed_cols)

    may_overlap = (
        pmod(col("slice_a") - col("slice_b"), least("slices_a", "slices_b")) == 0
    )
    return (
        candidates.select("a", "b")
        .distinct()
        .join(select_side("a"), "a")
        .join(select_side("b"), "b")
        .filter(may_overlap)
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(size(array_intersect("entities_a", "entities_b"))).alias("shared"))
    )


def _sketch_word(word: int) -> Column:
    bit_offset = pmod(F.hash("entity"), lit(64 * SKETCH_WORDS)) - 64 * word
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    return bit_xor(when(bit_offset.between(0, 63), bit_mask).otherwise(0))
