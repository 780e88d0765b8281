"""A partitioned Parquet table with atomic multi-partition overwrites.

Overwriting Parquet in place loses data if the job fails midway. Instead, each write goes to its own
folders, and a small commit file then records the current write ID for each partition:

    <path>/month=201601/write=<id>/part-*.parquet
    <path>/_commits/0000000001.json

Interrupted writes are never committed or read. `superseded_folders` lists unreferenced folders; without them the
table is a plain Parquet folder. `clean_up` deletes those written by this process. Concurrent writers are unsupported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from presslens import folders
from presslens.sources.tables import no_rows

# IDs of the writes started by this process. Only their folders are ever deleted.
_own_writes: set[str] = set()


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at a given version."""

    version: int = 0
    # Maps each partition to its current write ID, or to None if it was written with no rows.
    writes: dict[str, str | None] = field(default_factory=dict)


class SnapshotTable:
    """A table at `path`, partitioned by a low-cardinality column with path-safe values, such as months or buckets.

    Each file is sorted by the `sort_by` columns to enable data skipping for filters on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_column = partition_column
        self.sort_by = sort_by

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = folders.count_matching(self.spark, f"{self.path}/_commits/*.json")
        if version == 0:
            return Snapshot()
        return Snapshot(
            version,
            json.loads(folders.read_text_file(self.spark, self._commit_path(version)))[
                "writes"
            ],
        )

    def read(
        self, partitions: Iterable[str] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read `partitions` (default: all) as of `snapshot` (default: latest)."""
        writes = (snapshot or self.snapshot()).writes
        selected = writes if partitions is None else partitions
        paths = [
            self._folder(partition, writes[partition])
            for partition in selected
            if writes.get(partition)
        ]
        if not paths:
            return no_rows(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def stage(
        self, df: DataFrame, base: Snapshot, partitions: Iterable[str] = ()
    ) -> Snapshot:
        """Write `df` without committing and return a snapshot in which it replaces the affected partitions.

        Any partition listed in `partitions` that has no rows in `df` becomes empty.
        """
        # The prefix stops Spark from inferring a numeric type for an ID such as 12e34.
        write_id = f"w{uuid.uuid4().hex}"
        _own_writes.add(write_id)
        output_df = df.select(*self.schema.names).withColumn("write", lit(write_id))
        partition_cols = [self.partition_column, "write"]
        output_df.sortWithinPartitions(*partition_cols, *self.sort_by).write.mode(
            "append"
        ).partitionBy(partition_cols).parquet(self.path)
        new_writes = dict(map(self._parse_folder, self._folders(write_id)))
        return Snapshot(
            base.version + 1, base.writes | dict.fromkeys(partitions) | new_writes
        )

    def commit(self, staged: Snapshot) -> None:
        """Commit a staged snapshot. Fails if another commit was made after its base snapshot."""
        folders.write_file_atomically(
            self.spark,
            self._commit_path(staged.version),
            json.dumps(asdict(staged)).encode(),
        )

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Stage and commit in one step."""
        self.commit(self.stage(df, self.snapshot(), partitions))

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

        Other partitions are neither read nor written. `changes` is evaluated more than once, so it
        should be materialized.
        """
        base = self.snapshot()
        affected_partitions = self.partitions_of(changes)
        self.commit(
            self.stage(
                merge_fn(self.read(affected_partitions, base), changes),
                base,
                affected_partitions,
            )
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct partition values in `df`."""
        return sorted(
            str(value)
            for (value,) in df.select(self.partition_column).distinct().collect()
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes. Only call this while no writer is running."""
        current_writes = self.snapshot().writes.items()
        return [
            folder
            for folder in self._folders("*")
            if self._parse_folder(folder) not in current_writes
        ]

    def clean_up(self) -> list[str]:
        """Delete superseded folders written by this process and return those left by other processes.

        Earlier snapshots can no longer be read afterwards.
        """
        for folder in self.superseded_folders():
            if self._parse_folder(folder)[1] in _own_writes:
                file_system, hadoop_path = folders.resolve_hadoop_path(
                    self.spark, folder
                )
                file_system.delete(hadoop_path, True)
        return self.superseded_folders()

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _folder(self, partition: str, write_id: str) -> str:
        return f"{self.path}/{self.partition_column}={partition}/write={write_id}"

    def _folders(self, write_id: str) -> list[str]:
        return folders.list_matching_paths(self.spark, self._folder("*", write_id))

    @staticmethod
    def _parse_folder(folder: str) -> tuple[str, str]:
        partition, write_id = (
            name.partition("=")[2] for name in folder.split("/")[-2:]
        )
        return partition, write_id
