"""Document-level quality rules and host-level quality scoring.

Uses only built-in Spark functions. Text statistics are computed map-side, so the text is never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from presslens.functions.lists import let
from presslens.llm.corpus import WORD_PATTERN, document_key, join_decisions, or_empty
from presslens.scaling import Lookup, materialize, materialize_as_table

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Lower and upper bounds on the prior strength (a document pseudo-count), regardless of between-host variance.
_PRIOR_STRENGTH = 2, 1000

# Extracts the host from a URL or bare hostname, dropping the scheme, user info, "www." and port.
_DOMAIN_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document is rejected if it has fewer than `min_words` words, or more than `max_repeat_percent` percent
    of its words are in repeated n-grams. The symbol and duplicate-line rules only affect its host's score.
    A host fails a rule if its excess failure rate, (host rate - mean rate) / (1 - mean rate), is above
    `host_tolerance`. The same check applies to the rate of failing any rule, so failures accumulate across rules.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    host_tolerance: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the `text_statistics` columns."""
        n_words = col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


def text_statistics(text: Column) -> Column:
    """Return a generator column that produces one row of statistics for a non-null text.

    `word_chars` counts the code points in words. `n_lines` counts lines containing a word, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words covered by 5-grams that occur more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return inline(
        zip_with(
            array(regexp_extract_all(text, lit(WORD_PATTERN), 0)),
            array(lines),
            build_stats,
        )
    )


def evaluate_hosts(
    doc_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each `domain` with its pass flag `host_ok`, its worst rule `host_rule` and that rule's `host_rate`.

    The failure rate is the posterior mean under a beta prior, so hosts with few documents shrink toward the
    mean rate. Each rule's prior is fitted across all hosts by the method of moments. Hosts are weighted
    equally in the fit, so a very large host cannot dominate the baseline it is compared against.

    The "any" rule fails for documents that fail at least one other rule, and is scored the same way.
    """
    failures = rules.failures()
    failures["any"] = reduce(or_, failures.values())
    host_counts = (
        doc_stats.filter("domain is not null")
        .groupBy("domain")
        .agg(
            F.count("*").alias("docs"),
            *(count_if(failed).alias(rule) for rule, failed in failures.items()),
        )
    )
    host_rule_counts = materialize(
        host_counts.unpivot(["domain", "docs"], list(failures), "rule", "failed")
    )

    rate = col("failed") / col("docs")
    mean = col("mean")
    sampling_factor = col("chance")
    moments = host_rule_counts.groupBy("rule").agg(
        avg(rate).alias("mean"),
        var_pop(rate).alias("variance"),
        avg(1 / col("docs")).alias("chance"),
    )
    # The intraclass correlation (share of variance due to hosts rather than sampling noise) is 1 / (strength + 1).
    intraclass_corr = try_divide(
        try_divide("variance", mean * (1 - mean)) - sampling_factor, 1 - sampling_factor
    )
    min_strength, max_strength = _PRIOR_STRENGTH
    strength = greatest(
        1 / greatest(intraclass_corr, lit(1 / (max_strength + 1))) - 1,
        lit(min_strength),
    )
    prior_per_rule = broadcast(
        moments.select("rule", "mean", strength.alias("strength"))
    )

    posterior_rate = (col("failed") + col("strength") * mean) / (
        col("docs") + col("strength")
    )
    excess_rate = F.round(
        coalesce(try_divide(posterior_rate - mean, 1 - mean), lit(0.0)), 9
    )
    worst_rule = F.max(
        struct(excess_rate.alias("excess"), "rule", posterior_rate.alias("rate"))
    ).alias("worst")
    return (
        host_rule_counts.join(prior_per_rule, "rule")
        .groupBy("domain")
        .agg(worst_rule)
        .select(
            "domain",
            (col("worst.excess") <= rules.host_tolerance).alias("host_ok"),
            col("worst.rule").alias("host_rule"),
            col("worst.rate").alias("host_rate"),
        )
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` columns, `base_failed`, `kept` and the host result for each input row.

    `host_col` holds a URL or hostname. A document is kept if both it and its host pass. Null or empty text
    has zero counts and fails. If the host is missing, `domain` and the host result are null and only document-level
    rules apply. Duplicate rows are all counted. Ties for a host's worst rule go to the last name alphabetically.
    """
    return _apply_quality_rules(docs, rules, id_col, text_col, host_col).drop(
        "document"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass `judge_quality`, preserving all input columns."""
    rejected = (
        _apply_quality_rules(docs, rules, id_col, text_col, host_col)
        .filter("not kept")
        .select("document")
        .distinct()
    )
    return join_decisions(
        docs, document_key(id_col, text_col, host_col), rejected, "anti"
    )[0]


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, id_col: str, text_col: str, host_col: str
) -> DataFrame:
    domain = nullif(regexp_extract(lower(host_col), _DOMAIN_PATTERN, 1), lit(""))
    doc_key = document_key(id_col, text_col, host_col)
    texts = docs.select(
        doc_key.alias("document"),
        domain.alias("domain"),
        or_empty(text_col).alias("text"),
    )
    doc_stats = materialize_as_table(
        texts.select("document", "domain", text_statistics(col("text")))
    )

    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    host_lookup = Lookup(evaluate_hosts(doc_stats, rules))
    return host_lookup.onto(doc_stats, "domain", how="left").select(
        "document.doc_id",
        *doc_stats.drop("domain").columns,
        base_failed.alias("base_failed"),
        (~base_failed & coalesce("host_ok", lit(True))).alias("kept"),
        *host_lookup.rows.columns,
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, which a cheap hash check confirms. Only the rest need string comparison.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda start, i: least(get(positions, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda total, count: total + count)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
