"""Test the deletion-neighbourhood join against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from collections.abc import Sequence

import pytest

from presslens.llm import queries
from presslens.llm.line_dedup import deduplicate_lines
from tests.comparison import row_multiset
from tests.llm.texts import create_documents_df, random_prose, split_words


def within_edit_distance(a: Sequence[str], b: Sequence[str], max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, checking the length difference first."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def brute_force_dedup(
    texts: list[str | None],
    max_edits: int,
    min_chars: int,
    max_word_edits: int = 1,
    min_words: int = 10,
) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        checks = (line, other, max_edits, min_chars), (
            split_words(line),
            split_words(other),
            max_word_edits,
            min_words,
        )
        return any(
            min(len(a), len(b)) >= min_len and within_edit_distance(a, b, edits)
            for a, b, edits, min_len in checks
        )

    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        output_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            if not split_words(line):
                output_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                n_near += 1
            else:
                output_lines.append(line)
            seen.add(line)
        result.append((doc_id, text and "\n".join(output_lines), n_exact, n_near))
    return result


@pytest.mark.parametrize(
    ("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 9), (2, 1), (3, 8)]
)
def test_matches_brute_force_on_small_alphabet(spark, max_edits, min_chars):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        return "".join(rng.choices("aab 😀", k=rng.randrange(14)))

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(50)]
    actual_df = deduplicate_lines(
        create_documents_df(spark, enumerate(texts)).select("doc_id", "text"),
        max_edits,
        min_chars,
        True,
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(texts, max_edits, min_chars)


@pytest.mark.parametrize(("max_word_edits", "min_words"), [(1, 1), (1, 10), (2, 1)])
def test_matches_brute_force_on_small_vocabulary(spark, max_word_edits, min_words):
    rng = random.Random(min_words)
    thresholds = {"max_word_edits": max_word_edits, "min_words": min_words}

    def generate_line() -> str:
        words = rng.choices(
            ["harbour", "sea", "é\xa0😀"], [8, 4, 1], k=rng.randrange(15)
        )
        return "".join(word + rng.choice([" ", " ", " ", "  ", "\t"]) for word in words)

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(50)]
    actual_df = deduplicate_lines(
        create_documents_df(spark, enumerate(texts)).select("doc_id", "text"),
        with_counts=True,
        **thresholds,
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(texts, 1, 20, **thresholds)


def test_removes_lines_within_one_word_edit_of_earlier_line(spark, tmp_path):
    line = "the ferry left the old harbour before the storm reached that coast"
    short_line = "the ferry leaves at noon"
    edits = [
        ("that", "the"),
        ("old ", ""),
        ("storm", "winter storm"),
        ("the ferry", "one ferry"),
        (" ", " \t"),
    ]
    near_duplicates = [line.replace(*edit) for edit in edits]
    distinct = [
        line.replace("left", "entered").replace("before", "after"),
        short_line,
        short_line.replace("noon", "dusk"),
    ]
    create_documents_df(
        spark, enumerate([line, *near_duplicates, *distinct])
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.deduplicated_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in actual] == [
        (line, 0, 0),
        *[("", 0, 1)] * len(near_duplicates),
        *((text, 0, 0) for text in distinct),
    ]


def test_matches_brute_force_on_edge_cases_without_broadcasts(
    spark, odd_corpus, texts, without_broadcasts
):
    assert sorted(
        queries.deduplicated_lines(spark, odd_corpus).collect()
    ) == brute_force_dedup(texts, 1, 20)


def test_handles_long_lines_many_variants_and_null_or_duplicate_ids(spark):
    long_line = random_prose(random.Random(0), 15_000)
    variants = [
        (100 + n, f"this is page {chr(0x4E00 + n)} of the same site")
        for n in range(500)
    ]
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"own\n{long_line[:70_000]}{long_line[70_001:]}"),
        (None, "own\nlast"),
        (3, f"##{long_line}"),
    ]
    rows.append((4, f"#{long_line}#"))
    expected = [
        (1, long_line),
        (1, long_line),
        (2, "own"),
        (None, "last"),
        (3, ""),
        rows[-1],
        variants[0],
    ]
    expected += [(doc_id, "") for doc_id, _ in variants[1:]]
    assert row_multiset(
        deduplicate_lines(create_documents_df(spark, rows + variants)), "doc_id", "text"
    ) == Counter(expected)


def test_handles_long_runs_of_one_character(spark):
    lines = [
        "-" * 100_000,
        "-" * 100_001,
        "-" * 100_003,
        f"{'-' * 50_000}+{'-' * 49_999}",
    ]
    non_empty_df = deduplicate_lines(
        create_documents_df(spark, enumerate(lines))
    ).filter("text != ''")
    assert row_multiset(non_empty_df, "doc_id") == Counter([(0,), (2,)])
