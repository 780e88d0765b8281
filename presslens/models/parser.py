"""A dependency parser trained on a treebank.

Token features are computed with window functions over each sentence. Every token gets a few candidate heads: the
nearest nouns and verbs on either side at any distance, its direct neighbours, and the start of its enclosing list.
A model predicts a head and a relation per token, and the predictions are then repaired into a single valid tree.
The edges depend only on the model and the sentence's tokens.

The candidates are many times larger than the text, so they are generated per batch and are never sorted or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    last,
    lead,
    least,
    lit,
    log2,
    lower,
    right,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from presslens.functions.text import SENTENCE_DELIMITERS, is_capitalised
from presslens.models.choices import ChoiceModel, TrainingConfig, attribute_struct
from presslens.operators.tokens import (
    SENTENCE_KEY,
    TOKEN_KEY,
    sentence_window,
    cumulative_sentence_window,
)
from presslens.operators.words import tag_in_context
from presslens.scaling import with_column_no_pushdown
from presslens.workers import map_batches, broadcast_object

# Fallback relation for edges that are added only to complete a tree.
UNSPECIFIED_RELATION = "dep"

# Candidate heads of a token: the nth noun or verb before (negative) or after (positive) it.
_NOUN_STEPS = (-1, -2, -3, -4, 1, 2, 3)
_VERB_STEPS = (-1, -2, -3, 1, 2)

# Maps each candidate head attribute to the token attribute it is copied from.
_HEAD_ATTRIBUTES = {
    "head_tag": "tag",
    "head_word": "word",
    "head_last_letter": "last_letter",
    "head_before": "tag_before",
    "head_after": "tag_after",
    "head_opener": "opener",
    "head_opens_phrase": "opens_phrase",
    "head_conjunction": "conjunction",
}

# Attributes for the position of a candidate head relative to the token.
_RELATIVE_ATTRIBUTES = ("step", "side", "distance", "clauses", "phrases")

_WORD_FIELDS = {
    "tok_idx": "int",
    "token": "string",
    "head": "int",
    "relation": "string",
    "weight": "double",
}

_FEATURE_TEMPLATES = (
    "step tag",
    "step word",
    "step tag tag_before",
    "step tag tag_after",
    "step tag tag_before tag_after",
    "step tag word_before tag_two_before",
    "step word tag_after tag_two_after",
    "step word word_before tag_after",
    "step tag last_letter tag_after ending_after",
    "step tag ending tag_before",
    "step tag opener opens_phrase",
    "step tag opener opens_phrase bare_nouns after_verb",
    "step tag opener before_opener opens_phrase bare_nouns",
    "step tag conjunction bare_nouns opens_phrase tag_before",
    "step tag conjunction after_verb clauses",
    "side tag head_tag distance",
    "side word head_tag distance",
    "side tag head_tag clauses phrases",
    "side tag head_tag phrases head_opens_phrase opens_phrase",
    "side tag opener head_tag phrases head_opens_phrase",
    "side tag head_tag head_before head_after",
    "side tag head_tag phrases head_before tag_before",
    "side tag head_tag phrases head_last_letter head_after",
    "side tag head_tag phrases last_letter tag_after",
    "side tag conjunction head_tag head_opener head_opens_phrase clauses",
    "side word head_tag clauses head_conjunction",
    "side tag conjunction head_tag head_conjunction",
    "side tag opener head_word",
    "side tag distance head_word",
)


@dataclass(frozen=True)
class DependencyParser:
    """Holds the word classes from `learn_word_classes` and the model that predicts heads and relations."""

    word_classes: DataFrame
    model: ChoiceModel

    @classmethod
    def train(
        cls,
        treebank: DataFrame,
        word_classes: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on tokens with a `head_idx` (-1 for the root) and a `relation`. Either may be null."""
        head = when(col("head_idx") == -1, col("tok_idx")).otherwise(col("head_idx"))
        # Sample whole sentences first to avoid featurizing tokens beyond the training example limit.
        sampled = treebank.filter(
            (xxhash64(*SENTENCE_KEY) / 2.0**64 + 0.5) * treebank.count()
            <= config.max_examples
        )
        training_cols = (
            xxhash64(*TOKEN_KEY).alias("lot"),
            head.alias("head"),
            col("relation").alias("answer"),
        )
        candidates = _with_head_candidates(
            _featurize_tokens(sampled, word_classes, *training_cols)
        )
        examples = candidates.withColumn(
            "right", transform("heads", lambda candidate: candidate == col("head"))
        )
        return cls(
            word_classes,
            ChoiceModel.train(
                examples, _FEATURE_TEMPLATES, UNSPECIFIED_RELATION, config
            ),
        )

    def trees(self, tokens: DataFrame) -> DataFrame:
        """Parse each sentence into a row with a `tree` array of `tok_idx`, `token`, `head`, `relation` and `weight`.

        `head` is an index into that array; the root points to itself. `weight` is the model's confidence in the edge.
        """
        featurized = _featurize_tokens(tokens, self.word_classes)
        broadcast_model = broadcast_object(tokens.sparkSession, self.model)
        dtypes = dict(featurized.dtypes)
        node_schema = ", ".join(
            f"{name} {dtypes.get(name, dtype)}" for name, dtype in _WORD_FIELDS.items()
        )
        schema = ", ".join(
            [
                *(f"{name} {dtypes[name]}" for name in SENTENCE_KEY),
                f"tree array<struct<{node_schema}>>",
            ]
        )

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _predict_heads(batch, broadcast_model.value)
                for batch in _rebatch_by_sentence(batches)
            )

        return repair_trees(map_batches(featurized, parse_batches, schema))


def repair_trees(sentences: DataFrame) -> DataFrame:
    """Repair each `tree` that has cycles or does not have exactly one root.

    The highest-confidence root is kept. Other roots, and the first token of each cycle, are attached to it with
    weight 0. These component roots are found by pointer doubling, which takes log n passes for n tokens.
    """
    tree = col("tree")
    component_roots = col("tops")

    def double_pointers(paths: Column, _: Column) -> Column:
        def extend_path(path: Column) -> Column:
            next_path = paths[path["end"]]
            return struct(
                next_path["end"].alias("end"),
                least(path["least"], next_path["least"]).alias("least"),
            )

        return transform(paths, extend_path)

    def resolve_roots(paths: Column) -> Column:
        return transform(paths, lambda path: paths[path["end"]]["least"])

    def root_sort_key(root_idx: Column) -> Column:
        return struct(
            tree[root_idx]["head"] != root_idx,
            -tree[root_idx]["weight"],
            root_idx.alias("place"),
        )

    def repair_node(node: Column, idx: Column) -> Column:
        reattached = node.withField("head", col("root")).withField(
            "relation", lit(UNSPECIFIED_RELATION)
        )
        return when(
            component_roots[idx] == idx, reattached.withField("weight", lit(0.0))
        ).otherwise(node)

    initial_paths = transform(
        tree,
        lambda node: struct(node["head"].alias("end"), node["head"].alias("least")),
    )
    passes = array_repeat(lit(0), ceil(log2(size(tree))).cast("int"))
    with_components = with_column_no_pushdown(
        sentences,
        "tops",
        aggregate(passes, initial_paths, double_pointers, resolve_roots),
    )
    with_root = with_column_no_pushdown(
        with_components,
        "root",
        array_min(transform(array_distinct(component_roots), root_sort_key))["place"],
    )
    return with_root.withColumn("tree", transform(tree, repair_node)).drop(
        "tops", "root"
    )


def _featurize_tokens(
    tokens: DataFrame, word_classes: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return each token's attributes (`traits`), position and head type flags, plus any `extra_cols`.

    The window functions leave each sentence in one partition, so its tokens come out contiguous and in order.
    """
    tag = col("tag")
    is_noun = tag.isin("NOUN", "PROPN", "NUM")
    is_verb = tag == "VERB"
    continues_list = col("tag_before").isin("NOUN", "PROPN", "CONJ", ",")
    head_flags = {
        "noun": is_noun,
        "verb": is_verb,
        "other": ~is_noun & ~is_verb,
        "opens_list": is_noun & ~continues_list,
    }
    token_attrs = (
        "tag",
        "word",
        "ending",
        "last_letter",
        "opener",
        "before_opener",
        "opens_phrase",
        "conjunction",
    )
    context_attrs = (
        "tag_before",
        "tag_after",
        "tag_two_before",
        "tag_two_after",
        "word_before",
        "ending_after",
    )
    featurized = _with_phrase_features(tag_in_context(tokens, word_classes)).select(
        *(*TOKEN_KEY, "token", "place", "clause", "phrase"),
        *(flag.eqNullSafe(True).alias(name) for name, flag in head_flags.items()),
        attribute_struct(
            **{
                name: name
                for name in (*token_attrs, *context_attrs, "bare_nouns", "after_verb")
            }
        ).alias("traits"),
        *extra_cols,
    )
    return featurized.sortWithinPartitions(*TOKEN_KEY)


def _rebatch_by_sentence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches of featurized tokens so that no sentence is split across batches."""
    pending = []
    for batch in filter(len, batches):
        sentence_starts = np.flatnonzero(batch["place"].to_numpy() == 0)
        if len(sentence_starts) and (pending or sentence_starts[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, sentence_starts[-1])])
            pending = []
            batch = batch.slice(sentence_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _with_head_candidates(featurized: DataFrame) -> DataFrame:
    """Add each token's candidate heads: their `tok_idx` values as `heads` and their attributes as `options`."""
    dtypes, option_schema = dict(featurized.dtypes), ", ".join(
        f"{name} int" for name in (*_HEAD_ATTRIBUTES, *_RELATIVE_ATTRIBUTES)
    )
    dtypes |= {
        "heads": f"array<{dtypes['tok_idx']}>",
        "options": f"array<struct<{option_schema}>>",
    }

    def append_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_sentence(batches):
            head_rows, options = _generate_head_candidates(batch)
            head_indices = pa.ListArray.from_arrays(
                options.offsets, batch["tok_idx"].take(head_rows)
            )
            yield batch.append_column("heads", head_indices).append_column(
                "options", options
            )

    return map_batches(
        featurized,
        append_candidates,
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items()),
    )


def _predict_heads(tokens: pa.RecordBatch, model: ChoiceModel) -> pa.RecordBatch:
    """Return one row per sentence, with each token's predicted head and relation in `tree`."""
    positions, (head_rows, options) = tokens[
        "place"
    ].to_numpy(), _generate_head_candidates(tokens)
    best_option, relation, weight = model.best(tokens["traits"], options).flatten()
    head = positions[
        head_rows[options.offsets.to_numpy()[:-1] + best_option.to_numpy()]
    ]
    nodes = pa.StructArray.from_arrays(
        [tokens["tok_idx"], tokens["token"], head, relation, weight], list(_WORD_FIELDS)
    )
    sentence_starts = np.flatnonzero(positions == 0)
    trees = pa.ListArray.from_arrays(np.append(sentence_starts, len(positions)), nodes)
    return (
        tokens.select(SENTENCE_KEY).take(sentence_starts).append_column("tree", trees)
    )


def _generate_head_candidates(
    tokens: pa.RecordBatch,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the flattened row indices of all candidate heads, and a list of candidate attributes per token.

    A token's first candidate is the token itself, which represents the root.
    """
    column_names = ("place", "clause", "phrase", "noun", "verb", "other", "opens_list")
    positions, clause_ids, phrase_ids, is_noun, is_verb, is_other, opens_list = (
        np.asarray(tokens[name]) for name in column_names
    )
    rows = np.arange(len(positions))
    sentence_ids = np.cumsum(positions == 0)

    def find_nth_matches(
        mask: np.ndarray, offsets: tuple[int, ...]
    ) -> list[np.ndarray]:
        match_rows = np.concatenate([[-1], np.flatnonzero(mask), [-1]])
        running_count = np.cumsum(mask)
        return [
            match_rows.take(
                running_count + offset + (~mask if offset < 0 else 0), mode="clip"
            )
            for offset in offsets
        ]

    neighbours = (
        np.where(
            np.roll(is_other, -offset) & (rows + offset < len(rows)), rows + offset, -1
        )
        for offset in (-1, 1)
    )
    candidates = np.stack(
        [
            rows,
            *find_nth_matches(is_noun, _NOUN_STEPS),
            *find_nth_matches(is_verb, _VERB_STEPS),
            *neighbours,
            *find_nth_matches(opens_list, (0,)),
        ],
        1,
    )
    is_valid = (
        (candidates >= 0)
        & (candidates != rows[:, None])
        & (sentence_ids[candidates] == sentence_ids[:, None])
    )
    is_valid[:, 0] = True
    (token_rows, candidate_slots), head_rows = (
        np.nonzero(is_valid),
        candidates[is_valid],
    )

    def capped_distance(indices: np.ndarray, max_distance: int) -> np.ndarray:
        return np.minimum(
            np.abs(indices[head_rows] - indices[token_rows]), max_distance
        )

    relative_attrs = (
        candidate_slots,
        np.sign(head_rows - token_rows),
        capped_distance(positions, 6),
        capped_distance(clause_ids, 2),
        capped_distance(phrase_ids, 3),
    )
    head_attrs = (
        tokens["traits"].field(name).take(head_rows)
        for name in _HEAD_ATTRIBUTES.values()
    )
    fields = [*head_attrs, *(values.astype(np.int32) for values in relative_attrs)]
    options = pa.StructArray.from_arrays(
        fields, [*_HEAD_ATTRIBUTES, *_RELATIVE_ATTRIBUTES]
    )
    return head_rows, pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()), options
    )


def _with_phrase_features(tagged: DataFrame) -> DataFrame:
    """Add token features based on a heuristic segmentation into phrases and clauses."""
    tag = col("tag")
    word = col("word")
    prev_tag = col("tag_before")

    def value_at_offset(value: Column | str, offset: int) -> Column:
        return lead(value, offset, "").over(sentence_window())

    def forward_fill(flag_col: str, value: Column) -> Column:
        return last(when(col(flag_col), value), ignorenulls=True).over(
            cumulative_sentence_window()
        )

    def running_count(condition: Column | str) -> Column:
        return count_if(condition).over(cumulative_sentence_window())

    with_spelling = tagged.withColumns(
        {
            "word": lower("token"),
            "tag": when(tag == "PUNCT", col("token")).otherwise(tag),
            "ending": right("token", lit(3)),
            "last_letter": when(is_capitalised(col("token")), right("token", lit(1))),
        }
    )
    # News fragments lack their final punctuation, so lookahead must treat a delimiter as the end of the sentence.
    lookahead_tag = when(tag.isin(*SENTENCE_DELIMITERS), "").otherwise(tag)
    with_context = with_spelling.withColumns(
        {
            "place": row_number().over(sentence_window()) - 1,
            "tag_before": value_at_offset(tag, -1),
            "tag_two_before": value_at_offset(tag, -2),
            "tag_after": value_at_offset(lookahead_tag, 1),
            "tag_two_after": value_at_offset(lookahead_tag, 2),
            "word_before": value_at_offset(word, -1),
            "ending_after": value_at_offset("ending", 1),
        }
    )
    continues_phrase = (
        (
            prev_tag.isin("ADP", "DET", "NUM", "ADJ")
            & tag.isin("NUM", "ADJ", "NOUN", "PROPN")
        )
        | (prev_tag.isin("NOUN", "PROPN") & tag.isin("NOUN", "PROPN"))
        | ((prev_tag == "ADP") & tag.isin("DET", "PRON"))
    )
    with_boundaries = with_context.withColumns(
        {
            "opens_phrase": ~continues_phrase,
            "opens_clause": (tag == "CONJ") | prev_tag.isin(",", ";", ":"),
        }
    )
    opens_bare_noun_phrase = col("opens_phrase") & tag.isin(
        "DET", "NUM", "ADJ", "NOUN", "PROPN", "PRON"
    )
    function_word = when(tag.isin("ADP", "DET", "CONJ"), word).otherwise(tag)
    with_counts = with_boundaries.withColumns(
        {
            "phrase": running_count("opens_phrase"),
            "clause": running_count("opens_clause"),
            "opener": forward_fill("opens_phrase", function_word),
            "before_opener": forward_fill("opens_phrase", prev_tag),
            "conjunction": forward_fill(
                "opens_clause", when(tag == "CONJ", word).otherwise(tag)
            ),
            "bare_nouns": running_count(opens_bare_noun_phrase),
            "after_verb": running_count(prev_tag.isin("VERB", "AUX")),
        }
    )

    def count_within_clause(count_col: str, increment: Column) -> Column:
        return col(count_col) - coalesce(
            forward_fill("opens_clause", col(count_col) - increment.cast("int")), lit(0)
        )

    return with_counts.withColumns(
        {
            "bare_nouns": least(
                count_within_clause("bare_nouns", opens_bare_noun_phrase), lit(3)
            ),
            "after_verb": count_within_clause("after_verb", lit(False)) > 0,
        }
    )
