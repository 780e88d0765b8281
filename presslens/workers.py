"""Helpers for running the library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

from presslens.folders import make_unique_path, write_file_atomically

# Several copies of each batch are held off-heap and in Python, so Spark's 64 MB default uses too much memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20

_PACKAGE_DIR = Path(__file__).parent
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, and ship the package so executors can import it without installing it.

    A package that was loaded from an archive is already available to executors and is not shipped again.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_unique_path(spark, 'library')}.zip"
    write_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _prepared_contexts.add(sc)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a library class. Its size must not grow with the data volume."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow` after making the library importable on executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)
