"""Batch processing of search requests.

The most frequent entities are also the most requested, so joining requests to postings would be heavily skewed.
Instead, each request looks up its entity's daily running totals at both ends of its date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    getbit,
    greatest,
    inline,
    last,
    lead,
    least,
    left,
    length,
    lit,
    pmod,
    reverse,
    sequence,
    shiftrightunsigned,
    stack,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from presslens.functions import text
from presslens.functions.lists import collect_in_order
from presslens.functions.records import ARTICLE_KEY, format_article
from presslens.operators.archive import (
    count_copies,
    filter_valid_dates,
    count_articles_per_entity,
    distinct_entity_articles,
)
from presslens.operators.chunking import names
from presslens.operators.tagging import Tagger
from presslens.operators.tokens import SENTENCE_KEY, TOKEN_KEY, extract_sentences
from presslens.scaling import (
    TILE_ROWS,
    Lookup,
    materialize_lookup_with_count,
    materialize_lookup,
    materialize,
    estimate_partitions,
    tiled_join,
    top_k,
)

# Sentinel epoch days beyond any valid date, used for open-ended ranges.
_OPEN_START, _OPEN_END = -(2**40), 2**40

# Approximate sort memory per term pair in an article.
_TERM_PAIR_BYTES = 96

# Size, in 64-bit words, of the Bloom filter that prunes unrequested term pairs.
_BLOOM_FILTER_WORDS = 2**19


def epoch_day(day: Column | str) -> Column:
    """Convert a date to days since the Unix epoch."""
    return unix_date(day).cast("long")


def with_day_range(requests: DataFrame) -> DataFrame:
    """Add the date range in epoch days: `after` (exclusive) to `until` (inclusive). Inverted ranges are empty."""
    after = coalesce(epoch_day("from_day") - 1, lit(_OPEN_START))
    until = coalesce(epoch_day("to_day"), lit(_OPEN_END))
    return requests.withColumns({"after": after, "until": greatest(after, until)})


def entity_search(postings: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return `postings` and `articles` counts and the `k` `newest` articles for each request's term and date range."""
    hits = materialize(_filter_dated_postings(postings, requests.select("term")))
    daily_counts = hits.groupBy("term", "day").agg(
        F.sum("copies").alias("postings"), count("*").alias("articles")
    )
    daily_latest = (
        top_k(hits, ["term", "day"], [desc("published"), "title_hash"], k)
        .groupBy("term", "day")
        .agg(collect_in_order(struct("day", *ARTICLE_KEY), "rank").alias("newest"))
    )
    term_window = Window.partitionBy("term").orderBy("day")
    # The k latest articles as of any day fall within the last k days that have articles.
    recent_articles = flatten(
        reverse(collect_list("newest").over(term_window.rowsBetween(1 - k, 0)))
    )
    totals = struct(
        F.sum("postings").over(term_window).alias("postings"),
        F.sum("articles").over(term_window).alias("articles"),
        F.slice(recent_articles, 1, k).alias("newest"),
    )
    running_totals = daily_counts.join(daily_latest, ["term", "day"]).select(
        "term", "day", totals.alias("totals")
    )

    in_range = F.filter("closing.newest", lambda article: article["day"] > col("after"))
    formatted = transform(
        in_range,
        lambda article: format_article(article["published"], article["title_hash"]),
    )
    return _with_boundary_totals(requests, running_totals, ["term"]).select(
        "request_id",
        _range_delta("postings").alias("postings"),
        _range_delta("articles").alias("articles"),
        concat_ws(",", formatted).alias("newest"),
    )


def entity_pair_search(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """For each two-term request, count the first term's articles with and without the second term."""
    pair_key = ["term", "second_term"]
    requests = requests.filter("second_term is not null")
    hits = materialize(
        _filter_dated_postings(
            postings, requests.select(explode(array(*pair_key)).alias("term"))
        )
    )

    term_window = Window.partitionBy("term").orderBy("day")
    term_totals = (
        hits.groupBy("term", "day")
        .count()
        .select(
            "term",
            "day",
            struct(F.sum("count").over(term_window).alias("articles")).alias("totals"),
        )
    )
    pair_window = Window.partitionBy(*pair_key).orderBy("day")
    pair_totals = (
        _find_articles_with_both_terms(hits, requests.select(*pair_key).distinct())
        .groupBy(*pair_key, "day")
        .agg(count("*").alias("count"), F.max("published").alias("latest"))
        .select(
            *pair_key,
            "day",
            struct(F.sum("count").over(pair_window).alias("articles"), "latest").alias(
                "totals"
            ),
        )
    )

    with_term_counts = _with_boundary_totals(requests, term_totals, ["term"])
    with_term_counts = with_term_counts.select(
        *requests.columns, _range_delta("articles").alias("with_first")
    )
    shared_count = _range_delta("articles")
    return _with_boundary_totals(with_term_counts, pair_totals, pair_key).select(
        "request_id",
        shared_count.alias("with_second"),
        (col("with_first") - shared_count).alias("without_second"),
        when(shared_count > 0, col("closing.latest")).alias("last_together"),
    )


def prefix_suggestions(
    postings: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """For each distinct term, return the top `k` entities with that prefix, ranked by article count.

    Each entity is exploded into its prefixes, which turns the prefix match into an equi-join.
    """
    terms = materialize_lookup(
        requests.filter(col("term") != "").select("term").distinct()
    )
    max_term_length = terms.agg(F.max(length("term"))).first()[0] or 1
    prefix_lengths = sequence(lit(1), least(length("entity"), lit(max_term_length)))
    candidates = (
        count_articles_per_entity(distinct_entity_articles(postings))
        .withColumn("length", explode(prefix_lengths))
        .withColumn("term", left("entity", "length"))
        .join(terms, "term", "left_semi")
    )
    ranked = top_k(candidates, ["term"], [desc("articles"), "entity"], k)
    return ranked.select("term", "rank", "entity", "articles")


def entity_snippets(
    articles: DataFrame, tagger: Tagger, requests: DataFrame, width: int = 5
) -> DataFrame:
    """Return each mention of a requested entity in article bodies, with up to `width` context tokens per side."""
    sentences = extract_sentences(articles.select("article_id", "body"))
    requested_terms = materialize_lookup(
        requests.select(col("term").alias("text")).distinct()
    )
    spans = (
        names(tagger.tag_for_chunking(sentences))
        .join(requested_terms, "text", "left_semi")
        .groupBy(*SENTENCE_KEY)
        .agg(
            collect_list(
                struct("tok_idx", "last_idx", col("text").alias("entity"))
            ).alias("spans")
        )
    )
    left_width = least(col("tok_idx"), lit(width))
    return (
        spans.join(sentences.hint("merge"), list(SENTENCE_KEY))
        .withColumn("words", text.tokens(col("sentence")))
        .select(*SENTENCE_KEY, "words", inline("spans"))
        .select(
            *TOKEN_KEY,
            "entity",
            array_join(
                F.slice("words", col("tok_idx") - left_width + 1, left_width), " "
            ).alias("left_words"),
            array_join(F.slice("words", col("last_idx") + 2, width), " ").alias(
                "right_words"
            ),
        )
    )


def build_watch_periods(requests: DataFrame) -> DataFrame:
    """Build disjoint day ranges (`after`, `until`] per `term`, with the number of requests covering each.

    A posting then matches at most one row, no matter how many requests use its term.
    """
    ranges = with_day_range(requests.filter("term is not null"))
    boundaries = stack(lit(2), col("after"), lit(1), col("until"), lit(-1)).alias(
        "edge", "change"
    )
    deltas = (
        ranges.select("term", boundaries)
        .groupBy("term", "edge")
        .agg(F.sum("change").alias("change"))
    )
    boundary_window = Window.partitionBy("term").orderBy("edge")
    return deltas.select(
        "term",
        col("edge").alias("after"),
        lead("edge").over(boundary_window).alias("until"),
        F.sum("change").over(boundary_window).alias("watchers"),
    ).filter("watchers > 0")


def _filter_dated_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return distinct postings that have a valid date and whose entity is in `terms`."""
    requested_terms = materialize_lookup(terms.toDF("entity").distinct())
    hits = filter_valid_dates(
        count_copies(postings.join(requested_terms, "entity", "left_semi"))
    )
    return hits.select(
        col("entity").alias("term"),
        *ARTICLE_KEY,
        epoch_day("day").alias("day"),
        "copies",
    )


def _find_articles_with_both_terms(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per term pair and article containing both terms, with its `day` and `published`.

    Regular articles are exploded into term pairs and semi-joined to the requested pairs. This scales with
    archive size alone, whereas probing a term's articles for every pair scales with archive size times requests.
    Probing is used only for long articles, which would explode into too many pairs.
    """
    columns = [*pairs.columns, "day", "published"]
    is_long = col("size") > TILE_ROWS
    article_sizes = materialize(
        hits.groupBy(*ARTICLE_KEY).agg(count("*").alias("size"))
    )
    long_articles, num_long_articles = materialize_lookup_with_count(
        article_sizes.filter(is_long)
    )
    num_pairs = (
        article_sizes.filter(~is_long).agg(F.sum(col("size") * col("size"))).first()[0]
        or 0
    )
    regular_hits = (
        hits.join(long_articles, list(ARTICLE_KEY), "left_anti")
        if num_long_articles
        else hits
    )
    num_partitions = estimate_partitions(
        hits.sparkSession, num_pairs * _TERM_PAIR_BYTES
    )
    # Range-partition by time so each task can pre-aggregate a pair's daily article counts before the shuffle.
    candidates = (
        regular_hits.repartitionByRange(num_partitions, "published", "title_hash")
        .groupBy(*ARTICLE_KEY, "day")
        .agg(collect_list("term").alias("terms"))
        .withColumn("term", explode("terms"))
        .withColumn("second_term", explode("terms"))
        .select(*columns)
    )
    requested = Lookup(pairs)
    matches = requested.onto(
        (
            candidates
            if requested.is_small
            else _apply_bloom_filter(candidates, requested.rows)
        ),
        *pairs.columns,
        how="semi",
    )
    if not num_long_articles:
        return matches
    return matches.unionByName(
        _probe_by_rarer_term(
            hits.join(long_articles, list(ARTICLE_KEY), "left_semi"), pairs
        ).select(*columns)
    )


def _apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows not in `keys` using a broadcast Bloom filter of bounded size. Matching rows are always kept."""
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == col("word")) & (getbit("bits", bit_index) == 1),
        "left_semi",
    )


def _probe_by_rarer_term(hits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per term pair and article containing both terms, joining on the rarer term first."""
    doc_freqs = materialize_lookup(hits.groupBy("term").count())
    first_is_rarer = col("first_reach") <= col("second_reach")
    probes = (
        pairs.join(doc_freqs.toDF("term", "first_reach"), "term")
        .join(doc_freqs.toDF("second_term", "second_reach"), "second_term")
        .select(
            "term",
            "second_term",
            when(first_is_rarer, col("term"))
            .otherwise(col("second_term"))
            .alias("rarer"),
            when(first_is_rarer, col("second_term"))
            .otherwise(col("term"))
            .alias("commoner"),
        )
    )
    rare_term_hits = tiled_join(
        probes, hits.withColumnRenamed("term", "rarer"), "rarer"
    )
    common_term_hits = hits.select(col("term").alias("commoner"), *ARTICLE_KEY)
    return rare_term_hits.join(
        common_term_hits, ["commoner", *ARTICLE_KEY], "left_semi"
    )


def _with_boundary_totals(
    requests: DataFrame, running_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the key's `totals` as of the start (`opening`) and end (`closing`) of each request's range.

    The as-of join unions the requested days with the running totals, so each key has at most two rows per day.
    """
    ranges = with_day_range(requests)
    boundary_days = ranges.select(
        *keys, explode(array("after", "until")).alias("day")
    ).distinct()
    timeline = running_totals.withColumn("asked", lit(False)).unionByName(
        boundary_days.withColumn("asked", lit(True)), allowMissingColumns=True
    )
    latest_totals = last("totals", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("day", "asked")
    )
    forward_filled = timeline.withColumn("totals", latest_totals).filter(
        "asked and totals is not null"
    )
    as_of_totals = materialize_lookup(forward_filled.select(*keys, "day", "totals"))
    with_opening = ranges.join(
        as_of_totals.toDF(*keys, "after", "opening"), [*keys, "after"], "left"
    )
    return with_opening.join(
        as_of_totals.toDF(*keys, "until", "closing"), [*keys, "until"], "left"
    )


def _range_delta(metric: str) -> Column:
    return coalesce(f"closing.{metric}", lit(0)) - coalesce(f"opening.{metric}", lit(0))
