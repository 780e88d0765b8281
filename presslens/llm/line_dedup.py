"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): lines within
edit distance k share a variant obtained by deleting at most k tokens from each. Character and word tokens
are handled in the same join. Two lossless steps reduce its input. Exact duplicates are collapsed first, and
a line is a candidate only if it shares one of k + 1 segments with a different line, since k edits must leave
at least one segment intact.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from presslens.functions.lists import let
from presslens.llm.batches import (
    lengths_to_offsets,
    iter_chunk_ranges,
    expand_ranges,
    slice_text_batches,
)
from presslens.llm.corpus import WORD_PATTERN, document_key, join_decisions
from presslens.scaling import Lookup, materialize_as_table, repartition_for_expansion
from presslens.workers import map_batches

# Any odd number works as the polynomial hash base, because it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_VARIANTS_PER_BATCH = 2**18

# Sentinel join keys used in place of `gaps`, the hash of the deletion positions.
_ANY_PARTNER, _PARTNER_WITH_EDITS_LEFT = 0, 1


@dataclass(frozen=True)
class _EditDistanceRule:
    """Matches two lines that both have at least `min_length` tokens and are within `max_edits` edits.

    Tokens are words if `in_words` is set, and characters otherwise.
    """

    max_edits: int
    min_length: int
    in_words: bool = False

    def segments(self, line: Column) -> Column:
        """Return the line's segment hashes, or null if it is too short. Near duplicates share at least one."""

        def hash_segments(tokens: Column, length: Column) -> Column:
            slice_fn = F.slice if self.in_words else substring
            return when(
                length >= self.min_length,
                _segment_hashes(partial(slice_fn, tokens), length, self.max_edits),
            )

        if self.in_words:
            return let(
                regexp_extract_all(line, lit(WORD_PATTERN), 0),
                lambda words: hash_segments(words, size(words)),
            )
        return let(F.length(line), lambda length: hash_segments(line, length))

    def codes(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of integer token codes and the token count of each line."""
        tokenized = [self._units(line) for line in lines]
        if self.in_words:
            codes = np.fromiter(
                (
                    xxhash.xxh64_intdigest(word.encode())
                    for words in tokenized
                    for word in words
                ),
                np.uint64,
            )
        else:
            codes = (
                np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(
                    np.uint64
                )
                + 1
            )
        return codes, np.array([len(tokens) for tokens in tokenized])

    def holds(self, line: str, other: str) -> bool:
        """Return whether the two lines are near duplicates under this rule."""
        a, b = self._units(line), self._units(other)
        return min(len(a), len(b)) >= self.min_length and is_within_edit_distance(
            a, b, self.max_edits
        )

    def _units(self, line: str) -> Sequence[str]:
        return re.findall(WORD_PATTERN, line) if self.in_words else line


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    with_counts: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_word_edits: int = 1,
    min_words: int = 10,
) -> DataFrame:
    """Remove duplicate lines from each row. `with_counts` adds `exact_lines_removed` and `near_lines_removed`.

    Lines are split on line feeds and ordered by document, then by position. A line is removed if it matches
    any earlier line, even one that is itself removed. Two lines match if any of the following is true:

    - They are identical.
    - Both have at least `min_chars` characters and are within `max_edits` insertions, deletions and
      substitutions. Shorter lines are exempt because one character can change their meaning.
    - Both have at least `min_words` words and are within `max_word_edits` word-level edits, ignoring spacing.

    An edit limit of 0 disables that comparison. With a limit of k, a line of n characters or words generates
    about n ** k variants.

    Blank lines are always kept. A text may become empty, and null texts stay null. Rows with the same ID and
    text are treated as one document and get the same result. All other columns pass through unchanged.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    rules = [
        _EditDistanceRule(max_edits, min_chars),
        _EditDistanceRule(max_word_edits, min_words, in_words=True),
    ]
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("document"), col(text_col).alias("text"))
    lines = materialize_as_table(_compute_line_signatures(texts, rules))

    first_occurrences = lines.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, lines), rules
    ).withColumn("is_near", lit(True))
    duplicate_lookup = Lookup(
        first_occurrences.filter("copies > 1")
        .drop("copies")
        .join(near_duplicates, "digest", "full")
    )
    is_exact_duplicate = col("place") != col("first")
    duplicate_lines = duplicate_lookup.onto(lines, "digest").filter(
        is_exact_duplicate | col("is_near")
    )
    removals = duplicate_lines.groupBy(col("place.document").alias("document")).agg(
        collect_set("place.line_no").alias("line_nos"),
        size(collect_set(when(is_exact_duplicate, col("place.line_no")))).alias(
            "exact"
        ),
    )

    joined_df, decision_col = join_decisions(docs, doc_key, removals, "left")
    removal = col(decision_col)
    text = col(text_col)
    cleaned_cols = {
        text_col: when(removal.isNull(), text).otherwise(
            _drop_lines(text, removal["line_nos"])
        )
    }
    count_cols = {
        "exact_lines_removed": coalesce(removal["exact"], lit(0)),
        "near_lines_removed": coalesce(
            array_size(removal["line_nos"]) - removal["exact"], lit(0)
        ),
    }
    return joined_df.withColumns(
        cleaned_cols | count_cols if with_counts else cleaned_cols
    ).drop(decision_col)


def generate_deletion_variants(
    codes: np.ndarray, lengths: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Generate all variants with up to `max_edits` tokens deleted, in batches of bounded size.

    `codes` holds the concatenated token codes of all texts. Each batch contains the text indices, variant
    hashes, hashes of the deletion positions, and number of deletions. Variants are never materialized:
    each hash is computed in constant time from prefix sums.
    """
    bounds, (_, offsets) = lengths_to_offsets(lengths), expand_ranges(
        np.zeros_like(lengths), lengths
    )
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[offsets])])

    def expand(
        text_idx: np.ndarray,
        prefix_hash: np.ndarray,
        starts: np.ndarray,
        gap_hash: np.ndarray,
        deletions: int,
    ):
        """Yield variants recursively, deleting at or after `starts`. `prefix_hash` covers the tokens kept before it."""
        shift = np.uint64(pow(_HASH_BASE_INVERSE, deletions, 2**64))
        ends = bounds[text_idx + 1]
        yield text_idx, (prefix_hash + (sums[ends] - sums[starts]) * shift).view(
            np.int64
        ), gap_hash.view(np.int64), deletions
        if deletions == max_edits:
            return
        for first, last in iter_chunk_ranges(ends - starts, _VARIANTS_PER_BATCH):
            parent, pos = expand_ranges(
                starts[first:last], ends[first:last] - starts[first:last]
            )
            parent += first
            next_hash = prefix_hash[parent] + (sums[pos] - sums[starts[parent]]) * shift
            yield from expand(
                text_idx[parent],
                next_hash,
                pos + 1,
                gap_hash[parent] + powers[offsets[pos]],
                deletions + 1,
            )

    initial_hash = np.zeros(len(lengths), np.uint64)
    return expand(np.arange(len(lengths)), initial_hash, bounds[:-1], initial_hash, 0)


def is_within_edit_distance(a: Sequence[str], b: Sequence[str], max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`.

    Spark's built-in `levenshtein` takes quadratic time even with a threshold.
    """
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + x :], b[prefix_len + y :], max_edits - 1)
        for x, y in ((1, 1), (1, 0), (0, 1))
    )


def _compute_line_signatures(
    texts: DataFrame, rules: list[_EditDistanceRule]
) -> DataFrame:
    """Return each non-blank line's position (`place`), 128-bit `digest` and hashed `segments` for each rule."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    segments = [when(lit(rule.max_edits > 0), rule.segments(line)) for rule in rules]
    return lines.filter(line.rlike(WORD_PATTERN)).select(
        struct("document", "line_no").alias("place"),
        unhex(substring(sha2(line, 256), 1, 32)).alias("digest"),
        array(*segments).alias("segments"),
    )


def _segment_hashes(
    slice_fn: Callable[[Column, Column], Column], length: Column, max_edits: int
) -> Column:
    """Build blocking keys such that any two lines within `max_edits` share at least one.

    `slice_fn(start, width)` extracts a segment of the line. Segment width depends on the shorter line of a
    pair, so hashes are generated for every length that line could have. Either some segment i is intact with
    at most i edits before it, or the end of the line is unchanged.
    """
    hashes = []
    for shorter_length in (
        length - length_diff for length_diff in range(max_edits + 1)
    ):
        width = floor(greatest(shorter_length, lit(0)) / (max_edits + 1)).cast("int")
        hashes.append(
            xxhash64(
                shorter_length, lit(max_edits), slice_fn(length - width + 1, width)
            )
        )
        for index in range(max_edits):
            starts = (
                greatest(index * width + shift + 1, lit(1))
                for shift in range(-index, index + 1)
            )
            hashes += [
                xxhash64(shorter_length, lit(index), slice_fn(start, width))
                for start in starts
            ]
    return array(*hashes)


def _filter_shared_keys(df: DataFrame, key_col: str, line_id: Column) -> DataFrame:
    """Keep rows whose key is shared with a different line. Hot keys are aggregated without collecting their rows."""
    key_stats = df.groupBy(key_col).agg(
        (F.min(line_id) != F.max(line_id)).alias("is_shared")
    )
    return Lookup(key_stats.filter("is_shared").select(key_col)).onto(
        df, key_col, how="semi"
    )


def _find_candidate_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return an ID (`line`), `digest`, first `place` and `text` for each distinct line that shares a segment.

    Bit i of `measures` is set if the line shares a segment under rule i.
    """
    segments_by_rule = lines.select(
        "digest", "place", posexplode("segments").alias("measure", "segments")
    )
    segments = segments_by_rule.select(
        "digest", "place", "measure", explode("segments").alias("segment")
    )
    candidates = (
        _filter_shared_keys(segments, "segment", xxhash64("digest"))
        .groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            expr("bit_or(shiftleft(1, measure))").alias("measures"),
        )
    )
    candidates_by_doc = candidates.groupBy(col("place.document").alias("document")).agg(
        collect_list(struct("digest", "place", "measures")).alias("lines")
    )
    joined_df, decision_col = join_decisions(
        texts, col("document"), candidates_by_doc, "inner"
    )

    def attach_text(doc_lines: Column) -> Column:
        return transform(
            col(decision_col)["lines"],
            lambda line: line.withField("text", doc_lines[line["place"]["line_no"]]),
        )

    candidates_with_text = joined_df.select(
        inline(let(split("text", "\n"), attach_text))
    ).distinct()
    return materialize_as_table(
        candidates_with_text.withColumn("line", monotonically_increasing_id())
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, rules: list[_EditDistanceRule]
) -> DataFrame:
    """Return the `digest` of each candidate that is a near duplicate of an earlier one under any rule."""

    def generate_variants(
        batch: pa.RecordBatch, rule: _EditDistanceRule
    ) -> Iterator[pa.RecordBatch]:
        codes, lengths = rule.codes(_decode_strings(batch["text"]))
        for text_idx, variant_hash, gap_hash, deletions in generate_deletion_variants(
            codes, lengths, rule.max_edits
        ):
            columns = {
                "line": batch["line"].take(text_idx),
                "variant": variant_hash,
                "gaps": gap_hash,
            }
            yield pa.record_batch(
                columns
                | {"has_edits_left": np.full(len(text_idx), deletions < rule.max_edits)}
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for bit, rule in enumerate(rules):
                rule_candidates = batch.filter(
                    pa.array(batch["measures"].to_numpy() & (1 << bit) != 0)
                )
                if rule_candidates.num_rows:
                    yield from generate_variants(rule_candidates, rule)

    @arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        text_pairs = zip(_decode_strings(texts), _decode_strings(other_texts))
        return pa.array(
            [any(rule.holds(*pair) for rule in rules) for pair in text_pairs],
            pa.bool_(),
        )

    schema = "line bigint, variant bigint, gaps bigint, has_edits_left boolean"
    variants = map_batches(
        repartition_for_expansion(candidates.select("line", "text", "measures")),
        process_partition,
        schema,
    )
    shared_variants = _filter_shared_keys(variants, "variant", col("line")).join(
        candidates.select("line", "place"), "line"
    )
    pairs = materialize_as_table(
        _find_candidate_pairs(materialize_as_table(shared_variants))
    )
    # The join key `other` can be skewed: the earliest line in a near-duplicate cluster pairs with all the rest.
    other_lines = candidates.selectExpr("line as other", "text as other_text")
    other_text_lookup = Lookup(
        other_lines.join(pairs.select("other").distinct(), "other", "semi")
    )
    pairs_with_text = other_text_lookup.onto(
        pairs.join(candidates.drop("place"), "line"), "other"
    )
    return (
        pairs_with_text.filter(is_near_duplicate("text", "other_text"))
        .select("digest")
        .distinct()
    )


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each `line` with earlier `other` lines that share a deletion variant.

    If a line has any earlier near duplicates, at least one appears in its pairs. Lines with the same variant
    and deletion positions are interchangeable, so only the earliest is joined. Two variants that have both
    exhausted their edit budget must also have the same deletion positions, which prevents a long run of one
    character from matching itself at every position.
    """
    earliest = F.min(struct("place", "line")).alias("other")
    gap_hash = col("gaps")
    has_edits_left = col("has_edits_left")
    build_keys = array(
        lit(_ANY_PARTNER),
        when(has_edits_left, _PARTNER_WITH_EDITS_LEFT).otherwise(gap_hash),
    )
    probe_keys = when(has_edits_left, lit([_ANY_PARTNER])).otherwise(
        array(lit(_PARTNER_WITH_EDITS_LEFT), gap_hash)
    )

    representatives = variants.groupBy("variant", "gaps", "has_edits_left").agg(
        earliest
    )
    lookup = Lookup(
        representatives.select("variant", "other", explode(build_keys).alias("kind"))
    )
    matches = lookup.onto(
        variants.withColumn("kind", explode(probe_keys)), "variant", "kind"
    )
    return (
        matches.filter("other.place < place")
        .selectExpr("line", "other.line as other")
        .distinct()
    )


def _decode_strings(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _drop_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return concat_ws(
            "\n", transform(remaining_line_nos, lambda line_no: lines[line_no])
        )

    return let(split(text, "\n"), join_remaining_lines)
