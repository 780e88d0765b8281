"""Helpers for starting streaming queries and locating their output and checkpoints."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslens.scaling import get_shuffle_partitions
from presslens.streaming.change_log import ChangeLog

# These streams accept arbitrarily late data, so use RocksDB to let their state grow beyond the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_path(folder: str) -> str:
    """Return the path of the output table within a stream's folder."""
    return f"{folder}/table"


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` with the new or updated rows of each micro-batch.

    `interval` is the trigger interval, such as "1 minute". If None, the query processes all available data and stops.
    """
    return _start_stream(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(batch_fn),
        folder,
        interval,
    )


def append_to_files(df: DataFrame, folder: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink writes each row exactly once."""
    writer = df.writeStream.format("parquet").option("path", table_path(folder))
    return _start_stream(df.sparkSession, writer, folder, interval)


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows committed by `append_to_files`."""
    return spark.read.schema(schema).parquet(table_path(folder))


def append_to_change_log(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: ChangeLog,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch and append the result to a change log exactly once."""
    return for_each_batch(
        df,
        lambda batch, batch_id: table.append(aggregate(batch), batch_id),
        folder,
        interval,
    )


def make_count_reducer(*count_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that sums `count_cols`, grouping by all other columns."""
    return lambda df: df.groupBy(df.drop(*count_cols).columns).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, regardless of how late its duplicates arrive."""
    return deduplicate_before_shuffle(df).dropDuplicates()


def deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch on the map side, without keeping state.

    Spark's streaming deduplication shuffles every row, which would send all duplicates of a hot key to
    a single task.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(columns, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _start_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query, temporarily applying defaults for unset session configs. The query keeps its own copy of them."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return triggered_writer.option(
            "checkpointLocation", f"{folder}/progress"
        ).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
