"""Tests for file readers and writers, and for atomic commits in `SnapshotTable`."""

from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from presslens.folders import get_shared_folder
from presslens.operators.countries import build_alias_dictionary
from presslens.sources import posting_files
from presslens.sources.gazetteer import read_gazetteer
from presslens.sources.lines import read_lines
from presslens.sources.snapshot_table import SnapshotTable
from tests import awkward, examples
from tests.comparison import row_multiset


def test_gazetteer_file_and_dataframe_produce_same_alias_dictionary(
    spark, gazetteer, tmp_path
):
    loaded_df = read_gazetteer(spark, examples.write_gazetteer(tmp_path))
    assert row_multiset(build_alias_dictionary(loaded_df)) == row_multiset(
        build_alias_dictionary(gazetteer)
    )


def test_gazetteer_preserves_line_order_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [f"Land{i}\tder Bürger" for i in range(300)]
    gazetteer = read_gazetteer(
        spark,
        examples.write_lines(
            tmp_path / "many.tsv", "Country\tPeopleOrAdjective", *lines
        ),
    )
    assert [row.country for row in gazetteer.orderBy("ordinal").collect()] == [
        f"Land{i}" for i in range(300)
    ]


def test_posting_lines_round_trip(spark, tmp_path):
    rows = (
        list(
            product(
                ["A &", "A&&B", "&", " x ", "7&&1", "Zoë😀"],
                [0, -(2**31)],
                ["201601010000"],
            )
        )
        * 2
    )
    posting_files.write_posting_lines(
        examples.table(spark, "posting_archive", rows), str(tmp_path / "out")
    )
    parsed_df = posting_files.parse_postings(read_lines(spark, str(tmp_path / "out")))
    assert row_multiset(posting_files.select_valid_postings(parsed_df)) == Counter(rows)


def test_postings_csv_round_trip(spark, tmp_path):
    entities = [
        "a,b",
        '"',
        '""',
        'a\\"b',
        "\\",
        " a ",
        "#",
        "\ufeff",
        "\u00a0",
        "\x00",
        "Zoë😀",
        "a\r\nb",
        "\r",
        "\\N",
    ]
    rows = list(product(entities, [-1], [*awkward.EDGE_CASE_TIMES, " ", '""', "\\N"]))
    postings = examples.table(spark, "posting_archive", rows).repartitionByRange(
        len(entities), "entity"
    )
    posting_files.write_postings_csv(postings, str(tmp_path / "out"))
    assert row_multiset(
        posting_files.read_postings_csv(spark, str(tmp_path / "out"))
    ) == Counter(rows)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


class TestSnapshotTable:
    SCHEMA = "month string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = SnapshotTable(spark, str(tmp_path / "a table"), self.SCHEMA, "month")
        table.replace(self.rows(table, ("001201", 1), ("201602", 2), ("unknown", 3)))
        return table

    def rows(self, table, *rows):
        return examples.create_df(table.spark, self.SCHEMA, rows)

    def test_replace_overwrites_only_written_and_specified_partitions(self, table):
        initial_snapshot = table.snapshot()
        table.replace(self.rows(table, ("201602", 20)), partitions=["unknown"])
        assert row_multiset(table.read()) == Counter([("001201", 1), ("201602", 20)])
        assert table.read(snapshot=initial_snapshot).count() == 3
        assert len(table.superseded_folders()) == 2

    def test_failed_and_uncommitted_writes_are_not_visible(self, table):
        initial_rows = row_multiset(table.read())
        table.stage(self.rows(table, ("201602", 20)), table.snapshot())
        with pytest.raises(Exception, match="lost"):
            table.replace(
                self.rows(table, ("201602", 20)).withColumn(
                    "value", raise_error("lost").cast("int")
                )
            )
        assert row_multiset(table.read()) == initial_rows

    def test_commit_rejects_stale_snapshot(self, table):
        stale_snapshot = table.stage(self.rows(table, ("201602", 20)), table.snapshot())
        table.replace(self.rows(table, ("201603", 4)))
        with pytest.raises(FileExistsError):
            table.commit(stale_snapshot)

    def test_clean_up_deletes_only_unreferenced_writes_from_current_run(self, table):
        other_run_folder = Path(table.path, "month=201602", "write=of-another-run")
        other_run_folder.mkdir()
        table.stage(self.rows(table, ("201603", 4)), table.snapshot())
        table.merge(
            self.rows(table, ("201602", 7)),
            lambda existing_df, new_df: existing_df.unionByName(new_df),
        )

        assert [Path(folder).name for folder in table.clean_up()] == [
            other_run_folder.name
        ]
        assert other_run_folder.exists()
        assert row_multiset(table.spark.read.parquet(table.path), "value") == Counter(
            [(1,), (2,), (3,), (7,)]
        )
