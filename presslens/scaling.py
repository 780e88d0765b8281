"""Utilities for keeping Spark plans efficient on large and skewed data."""

from collections.abc import Sequence
from copy import copy
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from presslens.folders import get_file_size, make_unique_path, get_shared_folder

BROADCAST_LIMIT_SETTING = "spark.presslens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Target bytes per task for sorts and aggregations whose input size is known.
TASK_BYTES_SETTING = "spark.presslens.taskBytes"
DEFAULT_TASK_BYTES = 128 * 2**20

# Per-row overhead in a broadcast hash table, excluding column data.
ROW_OVERHEAD_BYTES = 32

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 512
TILE_KEY = ("left_band", "right_band")

# Fraction of rows sampled to detect hot keys.
_HOT_KEY_SAMPLE_FRACTION = 1 / 64

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target number of bytes per task."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count needed for `size_bytes`, with the shuffle partition count as the minimum."""
    return max(get_shuffle_partitions(spark), ceil(size_bytes / get_task_bytes(spark)))


def repartition_for_expansion(
    df: DataFrame, *keys: Column | str, size_bytes: int = 0
) -> DataFrame:
    """Repartition by `keys` before a step that expands the data to roughly `size_bytes` in memory.

    The partition count is explicit because Spark would otherwise coalesce partitions based on their
    pre-expansion size. It scales with `size_bytes`, so larger inputs get more tasks instead of spilling.
    """
    return df.repartition(estimate_partitions(df.sparkSession, size_bytes), *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that is too small to use all cores. Large scans are never shuffled."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < cores
        and sum(get_file_size(spark, file) for file in files) < cores * _SPLIT_BYTES
    )
    return scan.repartition(cores) if is_small else scan


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from re-evaluating it.

    Spark inlines a regular column's expression into every filter on it and pushes those filters
    below aggregations, where there are more rows. It does not do this for generator output.
    """
    return df.withColumn(name, explode(array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replicate_rows(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row `count` times (at least once), numbered from 1. Explodes twice to keep arrays small."""
    block_size, block_start = 2**16, col(name)
    blocks = df.withColumn(name, explode(sequence(lit(1), count, lit(block_size))))
    return blocks.withColumn(
        name, explode(sequence(block_start, least(block_start + block_size - 1, count)))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so the result can be reused and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared folder and read it back.

    Use this for iterative self-joins. A checkpoint inherits its plan's size estimate, which each
    iteration raises to a power until query planning stalls.
    """
    path = make_unique_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size(df: DataFrame) -> Row:
    """Return the row count (`rows`) and the estimated in-memory size as a hash table (`size_bytes`)."""
    row_bytes = sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(ROW_OVERHEAD_BYTES),
    )
    return df.agg(
        F.count("*").alias("rows"),
        coalesce(F.sum(row_bytes), lit(0)).alias("size_bytes"),
    ).first()


def prepare_join_side(df: DataFrame, size_bytes: int) -> DataFrame:
    """Prepare a DataFrame of known size for a join with a larger, possibly skewed table.

    It is broadcast if it fits the limit and repartitioned otherwise, because Spark only splits
    skewed partitions when both sides of the join come directly from a shuffle.
    """
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else repartition_for_expansion(df)
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Apply `prepare_join_side` to a word list, using the size of its `source_df` as an upper bound."""
    return prepare_join_side(df, estimate_size(source_df).size_bytes)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for joins and broadcast it if it fits the limit."""
    return materialize_lookup_with_count(df)[0]


def materialize_lookup_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize_lookup`, but also return the row count."""
    lookup = Lookup(df)
    return lookup.rows, lookup.count


class Lookup:
    """A materialized lookup table for joins with potentially skewed data.

    Set `is_stored` if the input is already materialized, e.g. by `materialize_as_table`, to skip the checkpoint.
    """

    def __init__(self, df: DataFrame, is_stored: bool = False):
        materialized = df if is_stored else materialize(df)
        self.count, size_bytes = estimate_size(materialized)
        self.is_small = fits_broadcast(df.sparkSession, size_bytes)
        self.rows = broadcast(materialized) if self.is_small else materialized

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy of this lookup with its columns renamed."""
        view = copy(self)
        view.rows = self.rows.toDF(*names)
        return view

    def onto(self, df: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join `df` with this lookup (inner, left, semi or anti), by broadcast if small, else by `salted_join`."""
        return (
            df.join(self.rows, list(keys), how)
            if self.is_small
            else salted_join(df, self.rows, keys, how)
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys`, salting hot keys in `df` and replicating their lookup rows for each salt value.

    A key is hot if it has more rows than an average partition, so there are fewer hot keys than partitions
    and they are safe to broadcast. They are detected by sampling, which evaluates the keys an extra time.
    Null keys never match but can still be hot. The salt is derived from a row's values and partition ID,
    so duplicate rows are also spread out and a retried task assigns the same salts.
    """
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    num_salts = coalesce("lanes", lit(1))
    sample = df.select(struct(*keys).alias("hot_key")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = materialize(sample.groupBy("hot_key").count())
    rows_per_partition = (
        counts.agg(F.sum("count")).first()[0] or 1
    ) / get_shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(
        counts.select(
            "hot_key", F.ceil(col("count") / rows_per_partition).alias("lanes")
        ).filter("lanes > 1")
    )
    is_hot = [col(key).eqNullSafe(col("hot_key")[key]) for key in keys]

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, is_hot, "left")
            .withColumn("lane", salt)
            .drop("hot_key", "lanes")
        )

    salted = add_salt(df, pmod(row_hash, num_salts))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "lane"], how).drop("lane")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based `rank` column.

    For `k` up to 1000, Spark applies the group limit before the shuffle, so skewed groups stay small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_group_share(
    df: DataFrame, name: str, value_col: str, among: Sequence[str]
) -> DataFrame:
    """Add the relative frequency of each row's `value_col` within its `among` group. These columns must be non-null.

    The counts are joined back because a window function would send an entire skewed group to one task.
    """
    df = materialize(df)
    value_counts = Lookup(
        df.groupBy(*among, value_col).agg(F.count("*").alias("alike"))
    )
    group_totals = Lookup(
        value_counts.rows.groupBy(*among).agg(F.sum("alike").alias("in_group"))
    )
    with_counts = group_totals.onto(value_counts.onto(df, *among, value_col), *among)
    return with_counts.select(*df.columns, (col("alike") / col("in_group")).alias(name))


def assign_join_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add the `TILE_KEY` columns to both sides of a many-to-many join to spread hot keys across tasks.

    On each side, a hot key's rows are hashed into bands, and each left/right pair of bands forms a tile.
    Every matching pair of rows shares exactly one tile. Both inputs are evaluated twice.
    """
    all_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    band_counts = all_keys.groupBy(key).agg(
        F.ceil(count_if("is_left") / tile_rows).alias("left_bands"),
        F.ceil(count_if(~col("is_left")) / tile_rows).alias("right_bands"),
    )
    hot_keys = materialize_lookup(
        band_counts.filter("left_bands > 1 or right_bands > 1")
    )

    def assign_bands(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_bands, num_other_bands = (
            greatest(f"{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        tiled = df.join(hot_keys, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_bands).alias(f"{this_side}_band"),
            explode(sequence(lit(0), num_other_bands - 1)).alias(f"{other_side}_band"),
        )
        return repartition_for_expansion(tiled, key, *TILE_KEY)

    return assign_bands(left, "left", "right"), assign_bands(right, "right", "left")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a many-to-many key, splitting hot keys into tiles to limit skew."""
    left, right = assign_join_tiles(left, right, key, tile_rows)
    return left.join(right.hint("merge"), [key, *TILE_KEY]).drop(*TILE_KEY)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size as a fixed 8-byte slot plus any variable-length or nested content."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        return 8 + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, AtomicType):
        return 8
    else:
        raise TypeError(f"can't measure a column of type {data_type.simpleString()}")
    return 8 + coalesce(content_bytes, lit(0))
