"""Build and update article postings, partitioned by month."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from presslens.analytics.lexicon import find_new_entries
from presslens.functions.times import UNKNOWN_PERIOD
from presslens.operators.archive import diff_posting_counts, with_month
from presslens.operators.postings import Indexer
from presslens.operators.tagging import LexiconTagger
from presslens.operators.tokens import explode_tokens, extract_titles_and_sentences
from presslens.scaling import materialize_lookup
from presslens.sources.snapshot_table import SnapshotTable

SCHEMA = "article_id bigint, sent_idx int, origin string, entity string, title_hash int, published string, month string"


def postings_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the postings table. Articles without a valid timestamp go in the "unknown" month partition."""
    return SnapshotTable(spark, path, SCHEMA, "month")


def backfill(
    articles: DataFrame,
    indexer: Indexer,
    path: str,
    months_per_batch: int = 6,
    max_months: int | None = None,
) -> list[str]:
    """Index up to `max_months` uncommitted months and return the months processed.

    Each batch scans the articles once and commits its months atomically, so an interruption loses at most
    one batch. Uncommitted output is never read, and its months are rewritten on the next run.
    """
    table = postings_table(articles.sparkSession, path)
    articles_with_month = with_month(articles)
    committed_months = table.snapshot().writes
    pending_months = [
        month
        for month in table.partitions_of(articles_with_month)
        if month not in committed_months
    ][:max_months]
    for months in batched(pending_months, months_per_batch):
        table.replace(
            with_month(
                indexer.postings(articles_with_month.filter(_month_filter(months)))
            ),
            months,
        )
    return pending_months


def add_lexicon_words(
    articles: DataFrame,
    lexicon: DataFrame,
    candidates: DataFrame,
    gazetteer: DataFrame,
    path: str,
) -> DataFrame:
    """Incrementally update postings built with `lexicon` to include candidate words missing from it.

    Only articles containing a new word are reindexed, and only their month partitions are rewritten.
    Months that have not been backfilled yet are skipped.
    Returns `old_postings` and `new_postings` for each article and entity whose count changed.
    """
    table = postings_table(articles.sparkSession, path)
    new_entries = materialize_lookup(find_new_entries(candidates, lexicon))
    base_snapshot = table.snapshot()
    tokens = explode_tokens(
        extract_titles_and_sentences(
            with_month(articles).filter(col("month").isin(*base_snapshot.writes))
        )
    )
    affected_articles = materialize_lookup(
        tokens.join(new_entries, "token", "left_semi")
        .select("article_id", "month")
        .distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_articles, "article_id", "left_semi")

    indexer = Indexer.of(
        LexiconTagger(lexicon.select("token", "label").union(new_entries)), gazetteer
    )
    reindexed = with_month(indexer.postings(filter_affected(articles)))
    months = table.partitions_of(affected_articles)
    existing = table.read(months, base_snapshot)
    updated = existing.join(affected_articles, "article_id", "left_anti").unionByName(
        reindexed
    )
    table.commit(table.stage(updated, base_snapshot, months))
    return diff_posting_counts(
        filter_affected(existing),
        filter_affected(table.read(months)),
        ["article_id", "entity"],
        "postings",
    )


def _month_filter(months: tuple[str, ...]) -> Column:
    """Build a predicate for the sorted `months`, with a range on `published` to enable file skipping."""
    in_months = col("month").isin(*months)
    if UNKNOWN_PERIOD in months:
        return in_months
    return in_months & col("published").between(
        f"{months[0]}000000", f"{months[-1]}999999"
    )
