"""Entity and article embeddings, learned from which entities occur in which articles.

Each article is initialized with a random vector derived from its hash, and each entity is the sum of its
article vectors (random indexing). Each smoothing pass recomputes articles as the sum of their entities and
entities as the sum of their articles, which moves entities with similar co-occurrences closer together.
The mean article vector is subtracted in each pass; otherwise all vectors would converge to its direction.
Only joins and sums over the article-entity rows are needed, with no pairwise expansion or centralized model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    expr,
    lit,
    rint,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from presslens.scaling import Lookup

# Components are quantized to multiples of 1/QUANTIZATION_SCALE. This makes their sums and dot products
# exact, so results do not depend on aggregation order.
QUANTIZATION_SCALE = 2**14


def compute_entity_vectors(
    article_entities: DataFrame, dimensions: int, smoothing_passes: int
) -> DataFrame:
    """Compute an approximately unit-length `vector` per `entity`. `article_entities` is scanned multiple times."""
    bits = array(
        *[
            xxhash64("article", lit(hash_idx))
            for hash_idx in range(dimensions // 64 + 1)
        ]
    )
    sign_sums = ", ".join(
        f"sum(2 * getbit(bits[{i // 64}], {i % 64}) - 1)" for i in range(dimensions)
    )
    entity_vectors = _normalize_vectors(
        article_entities.withColumn("bits", bits), "entity", expr(f"array({sign_sums})")
    )
    for _ in range(smoothing_passes):
        article_lookup = Lookup(
            compute_article_vectors(article_entities, entity_vectors, dimensions)
        )
        mean_vector = _mean_vector(article_lookup.rows, dimensions)
        centred_sum = zip_with(
            _sum_vectors(dimensions),
            mean_vector,
            lambda total, mean: total - count("*") * mean,
        )
        entity_vectors = _normalize_vectors(
            article_lookup.onto(article_entities, "article"), "entity", centred_sum
        )
    return entity_vectors


def compute_article_vectors(
    article_entities: DataFrame, entity_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute a `vector` per `article` as the normalized sum of its entity vectors, omitting articles with none."""
    return _normalize_vectors(
        Lookup(entity_vectors).onto(article_entities, "entity"),
        "article",
        _sum_vectors(dimensions),
    )


def _sum_vectors(dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise sum of a group's vectors."""
    return expr(
        "array({})".format(", ".join(f"sum(vector[{i}])" for i in range(dimensions)))
    )


def _mean_vector(vectors: DataFrame, dimensions: int) -> Column:
    """Compute the quantized mean of all vectors and return it as a literal column."""
    mean = transform(
        _sum_vectors(dimensions), lambda total: _quantize(try_divide(total, count("*")))
    )
    return lit(vectors.agg(mean).first()[0]).cast("array<double>")


def _quantize(component: Column) -> Column:
    return rint(component * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _normalize_vectors(df: DataFrame, key: str, sum_expr: Column) -> DataFrame:
    """Aggregate `sum_expr` by `key` and scale it to unit length. A zero vector becomes the first basis vector."""
    totals = df.groupBy(key).agg(sum_expr.cast("array<double>").alias("total"))
    norm = sqrt(aggregate("total", lit(0.0), lambda acc, x: acc + x * x))

    def normalize_component(x: Column, axis: Column) -> Column:
        return coalesce(
            _quantize(try_divide(x, "length")), (axis == 0).cast("double")
        ).cast("float")

    return totals.withColumn("length", norm).select(
        key, transform("total", normalize_component).alias("vector")
    )
