"""Tests for the batch jobs, including failure recovery and idempotent reruns. Malformed input lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from presslens import cli
from presslens.jobs import indexing, monthly_postings, stored_articles, stored_index
from presslens.operators.archive import with_month
from presslens.operators.grouping import merge_posting_list_segments
from presslens.operators.postings import Indexer
from presslens.operators.tagging import LexiconTagger
from presslens.sources.snapshot_table import SnapshotTable
from tests import examples
from tests.brute_force import string_hash
from tests.comparison import row_multiset


@pytest.fixture
def backlog(spark):
    return examples.articles(
        spark,
        ("Mira", "201601312359", "Jonas lobt Ada. Velmar"),
        ("Ruhe", "201602010000", "nichts"),
        ("Ost", "201603010000", "Hafenrat"),
        ("Weiß", "irgendwann", "Ada Weiß"),
    )


def inject_commit_failure(monkeypatch):
    def failing_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(SnapshotTable, "commit", failing_commit)


def test_index_command_converts_news_files_to_posting_lines(spark, lexicon, tmp_path):
    article = 'Mira,Politik,u,201601010000,"Lob, aus Velmar"'
    examples.write_lines(tmp_path / "news-1.csv", article, 'kaputt,"offen')
    examples.write_lines(tmp_path / "news-2.csv", article, "", ",,,,Weiß")
    lexicon.write.parquet(str(tmp_path / "lexicon"))
    gazetteer_path = examples.write_gazetteer(tmp_path)
    paths = {
        "news": "news-*.csv",
        "gazetteer": gazetteer_path,
        "lexicon": "lexicon",
        "output": "out",
    }
    command = [
        "index",
        *[f"--{option}={tmp_path / path}" for option, path in paths.items()],
    ]
    cli.main(command)

    output_lines = [
        line
        for part in Path(tmp_path / "out").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    postings = [
        f"{entity}&&{string_hash('Mira')}&&201601010000"
        for entity in ("Mira", "Velmar", "Velmar")
    ]
    assert Counter(output_lines) == Counter([*postings, *postings, "Weiß&&0&&null"])
    rejected_df = spark.read.parquet(str(tmp_path / "out_rejected"))
    expected_rejects = [("news-1.csv", "bad_quotes"), ("news-2.csv", "too_few_fields")]
    assert row_multiset(rejected_df, "file_name", "reason") == Counter(expected_rejects)
    with pytest.raises(FileExistsError):
        cli.main(command)


@pytest.mark.parametrize(
    "endings", [[""] * 4, ["\r"] * 4, ["\r", ""] * 2], ids=["unix", "windows", "mixed"]
)
def test_line_endings_do_not_affect_postings_or_report(spark, tmp_path, endings):
    records = [',,,,"Mira\r. Ost"', "", ',,,,"offen', ",,,,"]
    examples.write_lines(
        tmp_path / "news" / "a.csv",
        *(record + ending for record, ending in zip(records, endings)),
    )
    examples.write_lines(tmp_path / "news" / "b.csv", "kurz")
    examples.write_collection(tmp_path)
    paths = {
        "gazetteer": examples.write_gazetteer(tmp_path),
        "lexicon": "entity_lexicon.parquet",
    }
    paths |= {name: name for name in ("news", "output", "report")}
    cli.main(
        ["index", *[f"--{option}={tmp_path / path}" for option, path in paths.items()]],
        spark,
    )

    output_lines = row_multiset(spark.read.text(str(tmp_path / "output")))
    assert output_lines == Counter(
        (f"{entity}&&0&&null",) for entity in ("Mira", "Ost", "OstMarien")
    )
    report = row_multiset(spark.read.parquet(str(tmp_path / "report")))
    assert report == Counter(
        [("a.csv", 4, 2, 1, 1, 10, 3), ("b.csv", 1, 0, 0, 1, 0, 0)]
    )


def test_mentions_command_accepts_arbitrary_columns_and_ids(spark, tmp_path):
    rows = [("a", "Mira", 1), ("a", "Mira", 2), ("a", "Ost", 3), (None, "Ost", 4)]
    examples.create_df(
        spark, "token string, label string, found int", rows
    ).write.parquet(str(tmp_path / "rows"))
    examples.write_collection(tmp_path)
    path_args = [
        f"--rows={tmp_path}/rows",
        f"--output={tmp_path}/out",
        f"--lexicon={tmp_path}/entity_lexicon.parquet",
    ]
    cli.main(
        ["mentions", *path_args, "--id-column=token", "--text-column=label"], spark
    )
    mentions = {"Mira": "Mira&&PERSON", "Ost": "Ost&&LOCATION"}
    assert row_multiset(spark.read.parquet(str(tmp_path / "out"))) == Counter(
        (*row, mentions[row[1]]) for row in rows
    )


def test_expire_is_idempotent_and_keeps_cutoff_and_undated_postings(
    spark, tmp_path, monkeypatch, capsys
):
    path = str(tmp_path)
    retained_times = [
        "201511150000",
        "201511150000",
        "201512010000",
        "201502290000",
        None,
    ]
    postings = [
        ("A", 1, published)
        for published in ["201510310000", "201511142359", *retained_times]
    ]
    stored_index.compact(examples.table(spark, "posting_archive", postings), path)
    command = ["expire", f"--table={path}", "--before=201511150000"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        cli.main(command, spark)
    cli.main(command, spark)
    cli.main(["dead-folders", f"--table={path}"], spark)
    assert len(capsys.readouterr().out.splitlines()) == 3

    table = stored_index.index_table(spark, path)
    assert table.clean_up() == []
    assert dict(
        spark.read.parquet(path).select("published", "copies").collect()
    ) == Counter(retained_times)
    assert spark.read.parquet(path).count() == table.read().count()
    files_before = sorted(tmp_path.rglob("*"))
    stored_index.expire(spark, path, "201511150000").clean_up()
    assert sorted(tmp_path.rglob("*")) == files_before


def test_query_command_writes_named_query_result(spark, sample, tmp_path):
    cli.main(
        [
            "query",
            "empty_body_audit",
            "--tables",
            sample,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "article_id",
        "title",
        "published",
        "reason",
    ]


def test_csv_export_fails_if_output_folder_exists(backlog, indexer, tmp_path):
    with pytest.raises(FileExistsError):
        indexing.export_postings_csv(backlog, indexer, str(tmp_path))


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, backlog, indexer, tmp_path, monkeypatch
):
    path = str(tmp_path)
    assert monthly_postings.backfill(backlog, indexer, path, max_months=2) == [
        "201601",
        "201602",
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        monthly_postings.backfill(backlog, indexer, path)

    assert monthly_postings.backfill(backlog, indexer, path) == ["201603", "unknown"]
    assert monthly_postings.backfill(backlog, indexer, path) == []
    assert row_multiset(
        monthly_postings.postings_table(spark, path).read()
    ) == row_multiset(with_month(indexer.postings(backlog)))


def test_incremental_lexicon_update_matches_full_rebuild(
    spark, backlog, indexer, lexicon, gazetteer, tmp_path
):
    table = monthly_postings.postings_table(spark, str(tmp_path))
    monthly_postings.backfill(backlog, indexer, table.path)
    initial_snapshot = table.snapshot()
    proposed_words = examples.table(
        spark, "entity_lexicon", [("Ada", "PERSON"), ("Weiß", "LOCATION")]
    )
    changes = monthly_postings.add_lexicon_words(
        backlog, lexicon, proposed_words, gazetteer, table.path
    )

    assert row_multiset(changes) == Counter(
        [(1, "Ada", 0, 1), (4, "Ada", 0, 1), (4, "Ada Weiß", 0, 1)]
    )
    rebuilt_df = Indexer.of(
        LexiconTagger(lexicon.union(proposed_words.limit(1))), gazetteer
    ).postings(backlog)
    assert row_multiset(table.read()) == row_multiset(with_month(rebuilt_df))
    assert table.snapshot().writes["201603"] == initial_snapshot.writes["201603"]


def test_lexicon_update_does_not_mark_months_as_backfilled(
    spark, backlog, indexer, lexicon, gazetteer, tmp_path
):
    path = str(tmp_path)
    proposed_words = examples.table(spark, "entity_lexicon", [("Ada", "PERSON")])
    monthly_postings.backfill(backlog, indexer, path, max_months=1)
    monthly_postings.add_lexicon_words(
        backlog, lexicon, proposed_words, gazetteer, path
    )
    assert list(monthly_postings.postings_table(spark, path).snapshot().writes) == [
        "201601"
    ]


def test_merge_replaces_article_postings_idempotently(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "index")
    january = "201601010000"
    march = "201603010000"
    archive = [
        ("Alt", 1, january),
        ("Alt", 1, january),
        ("Alt", 2, january),
        ("Alt", 1, None),
    ]
    stored_index.compact(examples.table(spark, "posting_archive", archive), path)
    lines = [
        f"Neu&&1&&{january}\tNeu&&1&&{january}",
        f"Neu&&3&&{march}",
        "Neu&&1&&null",
        "Neu&&1&&null",
    ]
    batch_df = examples.table(spark, "posting_lines", enumerate(lines))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        stored_index.merge_posting_lines(batch_df, path)

    expected = Counter(
        [
            ("Neu", 1, january, 2),
            ("Alt", 2, january, 1),
            ("Alt", 1, None, 1),
            ("Neu", 3, march, 1),
        ]
    )
    for _ in range(2):
        assert (
            row_multiset(
                stored_index.merge_posting_lines(batch_df, path).read().drop("month")
            )
            == expected
        )
    assert row_multiset(spark.read.parquet(f"{path}_rejected"), "record") == {
        ("Neu&&1&&null",): 2
    }


def test_compaction_is_not_committed_on_posting_count_mismatch(
    spark, tmp_path, monkeypatch
):
    count_copies = stored_index.count_copies
    monkeypatch.setattr(
        stored_index, "count_copies", lambda postings: count_copies(postings.distinct())
    )
    with pytest.raises(RuntimeError, match="1 postings of 2"):
        stored_index.compact(
            examples.table(spark, "posting_archive", [("A", 1, None)] * 2),
            str(tmp_path),
        )
    assert stored_index.index_table(spark, str(tmp_path)).read().isEmpty()


def test_inverted_index_deduplicates_articles_and_sorts_by_time(spark, tmp_path):
    lines = [
        "A&&10&&201601010000",
        "A&&9&&201601010000\tA&&9&&201601010000",
        "A&&11&&201501010000",
        "A&&9",
    ]
    stored_index.invert_posting_files(
        spark, examples.write_lines(tmp_path / "in.txt", *lines), str(tmp_path / "out")
    )
    index = merge_posting_list_segments(spark.read.parquet(str(tmp_path / "out")))
    assert row_multiset(index) == Counter(
        [("A", 4, 3, "201501010000:11,201601010000:9,201601010000:10")]
    )
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "out_rejected")), "record"
    ) == Counter([("A&&9",)])


def test_upsert_moves_updated_article_to_new_month_partition(spark, tmp_path):
    path = str(tmp_path / "articles")
    existing_rows = [
        (1, "alt", None, "u1", "201601010000", ""),
        (2, "bleibt", None, "u2", "201603010000", ""),
    ]
    initial_snapshot = stored_articles.store_articles(
        examples.table(spark, "articles", existing_rows), path
    ).snapshot()
    lines = [
        "neu,,u1,201602010000,",
        "zu alt,,u2,201602010000,",
        "ohne,,,201602010000,",
        "kurz",
    ]
    feed = examples.table(
        spark, "feed_lines", [(i, "f", line) for i, line in enumerate(lines)]
    )

    for _ in range(2):
        table = stored_articles.upsert_feed(feed, path)
        assert row_multiset(table.read(), "title", "month") == Counter(
            [("neu", "201602"), ("bleibt", "201603")]
        )
    assert table.snapshot().writes["201603"] == initial_snapshot.writes["201603"]
    assert row_multiset(
        spark.read.parquet(f"{path}_rejected/without_url"), "title"
    ) == {("ohne",): 1}
    assert row_multiset(spark.read.parquet(f"{path}_rejected/lines"), "line") == {
        ("kurz",): 1
    }
