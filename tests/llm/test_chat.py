"""Test reply trees against a reference traversal, and chat templates by round trip. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql.functions import col, lit

from presslens.llm import chat
from presslens.llm.corpus import CONVERSATIONS_SCHEMA
from tests.comparison import row_multiset
from tests.examples import create_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
EDGE_CASE_STRINGS = [
    *chat.CONTROL_STRINGS,
    "<\\/s>",
    "[\\\\INST]",
    "<",
    "[",
    "\\",
    "|im_end|>",
    "$1",
    "\n",
    "😀",
    "﻿",
    "hi ",
]


def collect_chats(chats_df):
    formatted = col("formatted")
    turns = chat.parse_turns(formatted)
    loss_texts = chat.extract_masked_texts(formatted, col("loss_spans"))
    return chats_df.withColumns({"turns": turns, "loss": loss_texts}).collect()


def test_formats_conversation_with_loss_spans(spark):
    turns_df = create_df(
        spark,
        CONVERSATIONS_SCHEMA,
        [(1, 5, "assistant", "a</s>"), (1, 2, "user", "😀")],
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "<|im_start|>user<|im_sep|>😀<|im_end|><|im_start|>assistant<|im_sep|>a<\\/s><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a<\\/s>"]


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts_df = create_df(
        spark,
        "text string",
        [("".join(rng.choices(EDGE_CASE_STRINGS, k=6)),) for _ in range(2000)],
    )
    escaped_col = chat.escape(col("text"))
    for text, escaped, restored in texts_df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_selects_top_branches_of_random_trees(spark):
    rng = random.Random(1)
    messages = []
    paths = defaultdict(dict)
    for conv_id in range(25):
        for message_id in range(rng.randint(1, 40)):
            parent_id = rng.choice(
                [None, *range(max(message_id - 3, 0), message_id)][-3:]
            )
            role = rng.choice(["user", "assistant", "<|im_sep|>"])
            text = "".join(rng.choices(EDGE_CASE_STRINGS, k=3))
            messages.append(
                (conv_id, message_id, parent_id, role, text, rng.randint(0, 2))
            )
            paths[conv_id][message_id] = [
                *paths[conv_id].get(parent_id, []),
                messages[-1],
            ]

    expected = {}
    parent_keys = {(msg[0], msg[2]) for msg in messages}
    for conv_id, tree in paths.items():
        branches = [
            path
            for node_id, path in tree.items()
            if (conv_id, node_id) not in parent_keys
        ]
        branches.sort(
            key=lambda path: (
                -Fraction(sum(msg[5] for msg in path), len(path)),
                -len(path),
                path[-1][1],
            )
        )
        for rank, path in enumerate(branches[:3], 1):
            expected[conv_id, rank] = [msg[3:5] for msg in path], [
                msg[4] for msg in path if msg[3] == "assistant"
            ]

    actual = collect_chats(
        chat.format_chats(create_df(spark, MESSAGES_SCHEMA, messages), branches=3)
    )
    assert {
        (row.conv_id, row.rank): (row.turns, row.loss) for row in actual
    } == expected


def test_handles_orphans_cycles_nulls_and_duplicate_ids(spark, without_broadcasts):
    messages = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 2, 1, "assistant", "poor", 0.0),
            (1, 2, 1, "assistant", "good", 1.0),
        ],
        *[
            (2, 1, 2, "user", "loop", 9.0),
            (2, 2, 1, "user", "loop", 9.0),
            (2, 3, 2, "user", "below", 9.0),
        ],
        *[
            (2, 4, None, "user", "sound", float("nan")),
            (3, 1, 1, "user", "itself", 1.0),
            (None,) * 6,
        ],
    ]
    actual = collect_chats(
        chat.format_chats(create_df(spark, MESSAGES_SCHEMA, messages), branches=5)
    )
    assert {row.conv_id: (row.n_turns, row.turns) for row in actual} == {
        1: (2, [("user", "orphan"), ("assistant", "good")]),
        2: (1, [("user", "sound")]),
        None: (1, [("", "")]),
    }
    assert len(actual) == 3


def test_handles_long_conversations_tied_null_and_duplicate_turns_and_extra_columns(
    spark,
):
    long_chat = [(1, turn, "assistant", f"{turn} " * 50) for turn in range(700)]
    edge_cases = [
        (2, 0, "assistant", None),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 7, None, "b"),
        (2, None, "", ""),
    ]
    turns_df = create_df(
        spark, CONVERSATIONS_SCHEMA, (long_chat + edge_cases)[::-1]
    ).withColumns({"score": lit("x"), "node": lit(1)})
    actual = {
        row.conv_id: row.turns
        for row in collect_chats(chat.format_conversations(turns_df))
    }
    assert actual == {
        1: [row[2:] for row in long_chat],
        2: [(role or "", text or "") for _, _, role, text in edge_cases],
    }


def test_handles_deep_tree_branching_at_every_turn(spark):
    """The paths total 200 million messages, so only the selected branches can be materialized."""
    depth = 20_000
    messages_df = spark.range(2 * depth).selectExpr(
        "1L as conv_id",
        "id as message_id",
        "nullif(id - id % 2 - 2, -2) as parent_id",
        "'assistant' as role",
        "string(id) as text",
        "1.0 - id % 2 as score",
    )
    main_branch = [str(2 * turn) for turn in range(depth)]
    actual = {
        row.rank: (row.score, row.loss)
        for row in collect_chats(chat.format_chats(messages_df, branches=2))
    }
    assert actual == {
        1: (1.0, main_branch),
        2: ((depth - 1) / depth, [*main_branch[:-1], str(2 * depth - 1)]),
    }


def test_ranks_branches_of_prompt_with_many_replies(spark, without_broadcasts):
    replies = [
        (1, n, 0, "assistant", f"reply {n}", float(n % 1000)) for n in range(1, 5000)
    ]
    messages_df = create_df(
        spark, MESSAGES_SCHEMA, [(1, 0, None, "user", "hi", None), *replies]
    )
    actual = row_multiset(
        chat.format_chats(messages_df, branches=2),
        "rank",
        "leaf_id",
        "score",
        "n_turns",
    )
    assert actual == Counter([(1, 999, 999.0, 2), (2, 1999, 999.0, 2)])


def test_empty_input_returns_no_conversations(spark):
    assert (
        row_multiset(
            chat.format_conversations(create_df(spark, CONVERSATIONS_SCHEMA, []))
        )
        == Counter()
    )
