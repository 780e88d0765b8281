"""Streaming tests covering late data, restarts and batch replay after a crash."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest

from presslens.scaling import BROADCAST_LIMIT_SETTING
from presslens.sources.lines import stream_lines
from presslens.sources.tables import stream_table
from presslens.streaming import change_log, entities, news, posting_lines
from presslens.streaming.change_log import ChangeLog
from presslens.streaming.running import make_count_reducer
from tests import examples
from tests.comparison import row_multiset


class StreamFeeder:
    """Writes input batches as files and runs a streaming query to completion after each one."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = str(root / "stream")
        self.inbox.mkdir()

    def run_on_lines(self, start_query: Callable, *batches: list[str]) -> None:
        def write_batch(batch_idx: int, lines: list[str]) -> None:
            examples.write_lines(self.inbox / f"{batch_idx}.txt", *lines)

        self._run(
            lambda: start_query(stream_lines(self.spark, str(self.inbox)), self.folder),
            write_batch,
            batches,
        )

    def run_on_table(
        self, table_name: str, start_query: Callable, *batches: list[tuple]
    ) -> None:
        def write_batch(_: int, rows: list[tuple]) -> None:
            examples.table(self.spark, table_name, rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(self.inbox))

        self._run(
            lambda: start_query(
                stream_table(self.spark, str(self.inbox), table_name), self.folder
            ),
            write_batch,
            batches,
        )

    def _run(
        self, start_query: Callable, write_batch: Callable, batches: tuple
    ) -> None:
        for batch_idx, batch in enumerate(batches):
            write_batch(batch_idx, batch)
            start_query().awaitTermination()
            if batch_idx == 0:
                self._forget_first_batch()

    def _forget_first_batch(self) -> None:
        """Delete the first batch's checkpoint commit to simulate a crash between writing and committing it."""
        for file_name in ("0", ".0.crc"):
            Path(self.folder, "progress", "commits", file_name).unlink()


@pytest.fixture
def feed(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamFeeder(spark, tmp_path)


def test_news_lines_are_indexed_exactly_once(spark, feed, indexer):
    line = ",,,201601010000,Mira"
    feed.run_on_lines(
        lambda lines, folder: news.start_indexing(lines, indexer, folder),
        [line, line, "kurz"],
        [line],
    )
    assert row_multiset(
        news.postings_table(spark, feed.folder).read(), "entity", "origin"
    ) == {("Mira", "body"): 3}
    assert row_multiset(
        news.rejected_table(spark, feed.folder).read(), "file_name", "line"
    ) == {("0.txt", "kurz"): 1}


def test_article_counts_in_four_sliding_windows_even_when_late(
    spark, feed, indexer, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    feed.run_on_table(
        "articles",
        lambda articles, folder: news.start_country_windows(articles, indexer, folder),
        [
            (1, None, None, None, "201602010600", "Velmar lobt Velmar"),
            (2, None, None, None, "bald", "Velmar"),
        ],
        [(3, "Velmar", None, None, "201602010559", "Velmar")],
    )
    counts = news.country_windows_table(spark, feed.folder).read()
    assert sorted(
        row_multiset(counts, "window_start", "hits", "articles").elements()
    ) == [
        ("201601310600", 1, 1),
        ("201601311200", 3, 2),
        ("201601311800", 3, 2),
        ("201602010000", 3, 2),
        ("201602010600", 2, 1),
    ]


def test_postings_are_deduplicated_across_restarts(spark, feed):
    first = "A&&1&&201601010000"
    second = "A&&1&&201613010000"
    feed.run_on_lines(
        posting_lines.start_distinct_postings,
        [first, first, "A&&1"],
        [f"{first}\t{second}"],
    )
    expected = [("A", 1, "201601010000"), ("A", 1, "201613010000")]
    assert row_multiset(
        posting_lines.read_distinct_postings(spark, feed.folder)
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_alerts_are_deduplicated_and_count_requests_with_matching_date_range(
    spark, feed, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    date_ranges = [
        (None, None),
        ("2016-01-02", "2016-01-02"),
        ("2016-01-02", None),
        ("2016-01-03", "2016-01-01"),
    ]
    requests = examples.create_df(
        spark, "from_day string, to_day string", date_ranges
    ).selectExpr("'A' as term", "date(from_day) as from_day", "date(to_day) as to_day")
    feed.run_on_lines(
        lambda lines, folder: posting_lines.start_watchlist_alerts(
            lines, requests, folder
        ),
        ["A&&1&&201601022359", "B&&1&&201601020000", "A&&1&&201613010000"],
        ["A&&1&&201601022359", "A&&2&&201601012359", "A&&3&&201601030000"],
    )
    alerts = posting_lines.read_alerts(spark, feed.folder)
    assert row_multiset(alerts, "title_hash", "watchers") == Counter(
        [(1, 3), (2, 1), (3, 2)]
    )


def test_hourly_counts_deduplicate_articles_across_batches(spark, feed):
    feed.run_on_table(
        "posting_archive",
        entities.start_hourly_counts,
        [
            ("A", 1, "201601010005"),
            ("A", 1, "201601010005"),
            ("B", 1, "201601010100"),
            ("A", 1, None),
        ],
        [("A", 1, "201601010005"), ("A", 2, "201601010059"), ("A", 1, "201512312359")],
    )
    expected = [
        ("A", "2016010100", 4, 2),
        ("A", "2015123123", 1, 1),
        ("B", "2016010101", 1, 1),
    ]
    assert row_multiset(entities.hourly_table(spark, feed.folder).read()) == Counter(
        expected
    )


def test_late_row_updates_earliest_article_of_entity(spark, feed):
    feed.run_on_table(
        "posting_archive",
        entities.start_register,
        [("A", 1, "201603010000"), ("B", 5, "201602010000")],
        [("A", 7, "201601010000"), ("A", -7, "201601010000"), ("A", 0, "000000000000")],
    )
    expected = [
        ("A", "201601010000", -7, "201603010000", 3),
        ("B", "201602010000", 5, "201602010000", 1),
    ]
    assert row_multiset(entities.register_table(spark, feed.folder).read()) == Counter(
        expected
    )


def test_late_row_merges_episodes_if_no_gap_exceeds_one_day(spark, feed):
    feed.run_on_table(
        "posting_archive",
        entities.start_episodes,
        [("A", 1, "201601011200"), ("A", 1, "201601031200"), ("A", 1, "201601041201")],
        [("A", 1, "201601021200"), ("A", 1, "201601011200")],
    )
    expected = [
        ("A", "201601011200", "201601031200", 4),
        ("A", "201601041201", "201601041201", 1),
    ]
    assert row_multiset(entities.episodes_table(spark, feed.folder).read()) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "start",
    [entities.start_hourly_counts, entities.start_register, entities.start_episodes],
)
def test_batches_are_written_incrementally(spark, feed, start):
    large_batch = [(f"E{i}", 1, "201601010000") for i in range(2000)]
    feed.run_on_table(
        "posting_archive",
        start,
        large_batch,
        [("E1", 2, "201601010000"), ("E2", 2, "201601010000")],
    )
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{feed.folder}/table")
        .count()
        == 2002
    )


def test_change_log_is_compacted_and_commit_markers_stay_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "FAN_IN", 3)
    log = ChangeLog(
        spark, str(tmp_path), "key bigint, total bigint", make_count_reducer("total")
    )
    assert log.read().isEmpty()
    for batch_id in [0, 1, 2, 2, *range(3, 13), 12]:
        log.append(
            examples.create_df(
                spark, "key bigint, total bigint", [(batch_id % 2, batch_id)]
            ),
            batch_id,
        )

    assert dict(log.read().collect()) == {0: 42, 1: 36}
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 3
    assert len(log.superseded_folders()) == 15
    assert {marker.stat().st_size for marker in tmp_path.glob("*/_done")} == {32}
    with pytest.raises(RuntimeError, match="lacks batches"):
        log.append(log.read(), 14)
