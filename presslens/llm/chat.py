"""Convert reply trees into training conversations with a loss mask, using only built-in Spark functions.

A turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. If a role or text contains one of these
markers, or one from another common template, a backslash is inserted after the marker's first character.
An already escaped marker gets one more backslash, so escaping is always reversible.

Paths are built from segments by pointer jumping. A segment is one row covering the messages from a `node` towards
the root, with their sums and the next ancestor, `above`. Each root-to-leaf path is resolved and ranked as one segment,
and only selected paths are expanded. So cost scales with message count even if a long thread branches at every turn.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    desc_nulls_last,
    encode,
    first,
    lag,
    length,
    lit,
    nullif,
    nvl2,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
)

from presslens.functions.lists import let
from presslens.llm.corpus import or_empty
from presslens.scaling import (
    Lookup,
    materialize_lookup,
    materialize_as_table,
    replicate_rows,
    top_k,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

# Matches the first character of a control string, whether or not it is already escaped.
_CONTROL_START = "|".join(
    rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})" for text in CONTROL_STRINGS
)

# Columns summed along a path segment: total score, non-null score count and message count.
_PATH_SUM_TYPES = {"total": "decimal(34, 9)", "scored": "bigint", "n_turns": "bigint"}


def escape(text: Column) -> Column:
    """Escape every control string by inserting a backslash after its first character."""
    return regexp_replace(text, _CONTROL_START, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"({_CONTROL_START})\\", "$1")


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select and format the top `branches` root-to-leaf paths of each conversation.

    The input has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`.
    The output has `conv_id`, `leaf_id`, `rank`, `score`, `n_turns`, the `formatted` text, and `loss_spans`: the
    zero-based `start` and `length`, in code points, of each assistant text. Paths are ranked by mean
    non-null score, then by length (longest first), then by leaf id.

    A null role or text is treated as empty, and null is a valid conversation or message id. A message whose
    parent is null or missing is a root; messages in or below a cycle are excluded. Duplicate message ids are
    resolved by keeping the greatest row by score, parent, role and text. A task only ever collects one selected
    path at a time, since that path becomes a single value.
    """
    # Decimal sums are order-independent, so paths with equal scores tie exactly.
    precedence = struct(
        col("score").try_cast("decimal(24, 9)").alias("score"), "parent_id"
    ).alias("standing")
    edges = messages.groupBy("conv_id", "message_id").agg(
        F.max(precedence).alias("standing")
    )
    path_nodes = _select_best_path_nodes(
        edges.select("conv_id", "message_id", "standing.*"), branches
    )
    return _render(
        path_nodes,
        messages.select("conv_id", "message_id", precedence, *_content_columns()),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations with `conv_id`, `turn`, `role` and `text` columns, as in `format_chats`.

    Rows are ordered by turn, nulls last, then by role and text. Duplicate rows are kept as separate turns.
    """
    turn_counts = turns.groupBy("conv_id").agg(count("*").cast("int").alias("turns"))
    nodes = replicate_rows(turn_counts, col("turns"), "message_id")
    edges = nodes.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0)}
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    message_columns = {"message_id": row_number().over(turn_window), "standing": lit(0)}
    return _render(
        _select_best_path_nodes(edges, 1),
        turns.select("conv_id", "turn", *_content_columns()).withColumns(
            message_columns
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(replace(turn, lit(TURN_START)), re.escape(ROLE_END))
        return let(
            parts,
            lambda fields: struct(
                unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
            ),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss mask span.

    Spans are sliced from fixed-width UTF-32 to avoid scanning from the start of the text. Each slice
    includes the preceding character, because decoding would drop a leading byte order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        padded = decode(
            substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return unescape(substr(padded, lit(2)))

    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _content_columns() -> list[Column]:
    return [or_empty(name).alias(name) for name in ("role", "text")]


def _node_key(id_col: str) -> Column:
    """Build a null-safe join key for a message by wrapping its ids in a struct."""
    return struct("conv_id", col(id_col).alias("message_id"))


def _select_best_path_nodes(edges: DataFrame, branches: int) -> DataFrame:
    """Return each `node` on the top-ranked paths with its `height` and `path` metadata, without reading text."""
    base_segments = materialize_as_table(
        edges.select(
            _node_key("message_id").alias("node"),
            when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("above"),
            *_cast_path_sums(
                coalesce("score", lit(0)), col("score").isNotNull(), lit(1)
            ),
        )
    )
    jump_tables = _build_jump_tables(base_segments)
    paths = _resolve_root_paths(base_segments, jump_tables).withColumn(
        "mean", try_divide("total", "scored")
    )
    top_paths = top_k(
        paths,
        ["node.conv_id"],
        [desc_nulls_last("mean"), desc("n_turns"), "node"],
        branches,
    )

    leaf_id = col("node.message_id").alias("leaf_id")
    score = col("mean").cast("double").alias("score")
    path = struct(leaf_id, "rank", score, "n_turns").alias("path")
    return _expand_path_nodes(
        materialize_as_table(top_paths.select("node", path)), jump_tables
    )


def _build_jump_tables(segments: DataFrame) -> list[Lookup]:
    """Build tables of all segments of 1, 2, 4, ... messages, each by self-joining the previous table.

    If a join no longer reduces the row count, all remaining nodes lead into a cycle.
    """
    jump_tables, previous_count = [], None
    while (jump_table := Lookup(segments, is_stored=True)).count not in (
        0,
        previous_count,
    ):
        jump_tables.append(jump_table)
        segments = materialize_as_table(_extend_segments(segments, jump_table, "inner"))
        previous_count = jump_table.count
    return jump_tables


def _resolve_root_paths(
    base_segments: DataFrame, jump_tables: list[Lookup]
) -> DataFrame:
    """Return each leaf-to-root segment. Only leaves below a cycle match every jump table, and they are dropped."""
    paths = base_segments.join(
        base_segments.select(col("above").alias("node")).distinct(), "node", "anti"
    )
    for jump_table in reversed(jump_tables):
        # Materialize before a salted join, which reads its input twice and would recompute all upstream joins.
        paths = _extend_segments(
            paths if jump_table.is_small else materialize_as_table(paths),
            jump_table,
            "left",
        )
    return paths.filter(col("n_turns") < 2 ** len(jump_tables))


def _extend_segments(segments: DataFrame, jump_table: Lookup, how: str) -> DataFrame:
    """Extend each segment with its continuation in `jump_table`. The join key may be arbitrarily skewed."""
    joined = jump_table.renamed(
        "above", "onward", *(f"more_{name}" for name in _PATH_SUM_TYPES)
    ).onto(segments, "above", how=how)
    sums = _cast_path_sums(
        *(col(name) + coalesce(f"more_{name}", lit(0)) for name in _PATH_SUM_TYPES)
    )
    return joined.select(
        "node", nvl2("more_n_turns", "onward", "above").alias("above"), *sums
    )


def _cast_path_sums(*values: Column) -> list[Column]:
    return [
        value.cast(dtype).alias(name)
        for value, (name, dtype) in zip(values, _PATH_SUM_TYPES.items(), strict=True)
    ]


def _expand_path_nodes(leaves: DataFrame, jump_tables: list[Lookup]) -> DataFrame:
    """Expand each leaf into all nodes on its path to the root. Each jump table doubles the resolved nodes."""
    path_nodes = leaves.withColumn("height", lit(0))
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = stack(
            lit(2), "node", "height", "above", col("height") + 2**level
        )
        path_nodes = path_nodes.join(jump_table.rows, "node", "left").select(
            "path", node_and_ancestor.alias("node", "height")
        )
        path_nodes = path_nodes.filter("node is not null")
    return path_nodes


def _render(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Render one row per path with `formatted` and `loss_spans`, collecting only the texts on selected paths."""
    turns = messages.join(
        materialize_lookup(path_nodes), _node_key("message_id") == col("node")
    )
    turns = turns.withColumn("rank", col("path.rank"))
    path_window = Window.partitionBy("conv_id", "rank").orderBy(
        *map(desc, ("height", "standing", "role", "text"))
    )
    deduplicated = turns.withColumn(
        "height_before", lag("height", 1, -1).over(path_window)
    ).filter("height != height_before")

    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    rendered = deduplicated.withColumns({"header": header, "body": escape(col("text"))})
    cumulative_window = path_window.rowsBetween(Window.unboundedPreceding, 0)
    end_offset = F.sum(length("header") + length("body") + len(TURN_END)).over(
        cumulative_window
    )
    with_offsets = rendered.withColumn(
        "start", (end_offset - len(TURN_END) - length("body")).cast("int")
    )

    turn = struct("start", concat("header", "body", lit(TURN_END)).alias("text"))
    span = when(
        col("role") == "assistant", struct("start", length("body").alias("length"))
    )
    chats = with_offsets.groupBy("conv_id", "rank").agg(
        first("path").alias("path"),
        concat_ws("", sort_array(collect_list(turn))["text"]).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )
    return chats.select("conv_id", "path.*", "formatted", "loss_spans")
