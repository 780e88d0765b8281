"""A streaming output table stored as a merge-on-read log of per-batch changes.

Each batch writes only its own changes. To limit the number of folders to read, tiered compaction merges every
8 batches into one run (a range of consecutive batches), every 8 of those into a run of 64, and so on. Each row
is therefore rewritten a logarithmic number of times, and no step has to enumerate all batches. Layout:

    <path>/<first batch>-<last batch>/<attempt>/part-*.parquet
    <path>/<first batch>-<last batch>/_done, a marker containing the committed attempt ID
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from presslens import folders
from presslens.sources.tables import no_rows

# Number of runs merged per compaction. This is part of the storage format.
FAN_IN = 8

# Enough compaction levels for a billion batches.
_LEVELS = 10


class ChangeLog:
    """A change log at `path`. `fold` merges changes; it must preserve the schema and accept its own output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.fold = fold

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append the next batch (IDs start at 0). Idempotent: replaying a committed batch does not rewrite it."""
        if self._is_done(batch := range(batch_id, batch_id + 1)):
            # A stateful query only commits its state if the batch is evaluated.
            changes.write.format("noop").mode("append").save()
        elif sum(map(len, self._live_runs())) < batch_id:
            raise RuntimeError(
                f"{self.path} lacks batches before number {batch_id}: is it this stream's table?"
            )
        else:
            self._write(batch, changes)
        stop, run_length = batch_id + 1, FAN_IN
        while stop % run_length == 0:
            self._compact(range(stop - run_length, stop))
            run_length *= FAN_IN

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._folded(self._live_runs())

    def superseded_folders(self) -> list[str]:
        """List the folders of runs superseded by compaction. Only call this while the stream is stopped."""
        live_names = {self._folder(run).rpartition("/")[2] for run in self._live_runs()}
        all_folders = folders.list_matching_paths(self.spark, f"{self.path}/*-*")
        return [
            folder
            for folder in all_folders
            if folder.rpartition("/")[2] not in live_names
        ]

    def _live_runs(self) -> list[range]:
        """Return the fewest runs that cover all committed batches, longest first."""
        runs, start, run_length = [], 0, FAN_IN**_LEVELS
        while run_length:
            if self._is_done(run := range(start, start + run_length)):
                runs.append(run)
                start = run.stop
            else:
                run_length //= FAN_IN
        return runs

    def _compact(self, batches: range) -> None:
        run_length = len(batches) // FAN_IN
        if not self._is_done(batches):
            self._write(
                batches,
                self._folded(
                    [
                        range(start, start + run_length)
                        for start in batches[::run_length]
                    ]
                ),
            )

    def _folded(self, runs: list[range]) -> DataFrame:
        paths = [
            f"{self._folder(run)}/{folders.read_text_file(self.spark, self._marker(run))}"
            for run in runs
        ]
        changes = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else no_rows(self.spark, self.schema)
        )
        return self.fold(changes).select(*self.schema.names)

    def _write(self, batches: range, rows: DataFrame) -> None:
        attempt_id = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(
            f"{self._folder(batches)}/{attempt_id}"
        )
        folders.write_file_atomically(
            self.spark, self._marker(batches), attempt_id.encode()
        )

    def _is_done(self, batches: range) -> bool:
        return folders.exists(self.spark, self._marker(batches))

    def _folder(self, batches: range) -> str:
        return f"{self.path}/{batches[0]:010d}-{batches[-1]:010d}"

    def _marker(self, batches: range) -> str:
        return f"{self._folder(batches)}/_done"
