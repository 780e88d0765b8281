"""Read, write and transform the index. Output is written to a unique path in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from presslens.analytics import sketches
from presslens.analytics.lexicon import lexicon_from_tags
from presslens.folders import make_unique_path
from presslens.jobs import indexing, monthly_postings, stored_articles, stored_index
from presslens.operators import archive, grouping
from presslens.plans.inputs import Collection
from presslens.sources import posting_files
from presslens.sources.tables import write_table


def postings_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the articles' postings as CSV, then read them back and count the copies of each record."""
    tables = Collection(spark, folder)
    output_path = make_unique_path(spark, "postings-csv")
    indexing.export_postings_csv(tables.news(), tables.indexer(), output_path)
    return archive.count_copies(posting_files.read_postings_csv(spark, output_path))


def record_format(spark: SparkSession, folder: str) -> DataFrame:
    """Format every archived posting as a text line."""
    return posting_files.posting_lines(Collection(spark, folder)["posting_archive"])


def postings_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the incoming posting lines into unparsed records."""
    return posting_files.flatten_records(Collection(spark, folder)["posting_lines"])


def postings_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate the records in the incoming posting lines."""
    return posting_files.parse_postings(
        Collection(spark, folder)["posting_lines"]
    ).drop("record")


def prefix_filter(spark: SparkSession, folder: str, prefix: str = "Or") -> DataFrame:
    """Return the archived postings whose entity starts with `prefix`."""
    return archive.filter_by_prefix(
        Collection(spark, folder)["posting_archive"], prefix
    )


def group_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Group archived postings into one list per entity and day."""
    return grouping.daily_title_hashes(Collection(spark, folder)["posting_archive"])


def group_posting_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `group_postings` lists in ascending segments of at most 16 MB, to support entities of any size."""
    return grouping.build_daily_hash_segments(
        Collection(spark, folder)["posting_archive"]
    )


def article_entity_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List each archived article's entities, with and without duplicates."""
    return grouping.article_entity_lists(Collection(spark, folder)["posting_archive"])


def index_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive into a table of posting counts partitioned by month, and read it back."""
    return stored_index.compact(
        Collection(spark, folder)["posting_archive"], make_unique_path(spark, "index")
    ).read()


def index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive into an index table, upsert the incoming posting lines, and read it back."""
    tables = Collection(spark, folder)
    path = make_unique_path(spark, "index")
    stored_index.compact(tables["posting_archive"], path)
    return (
        stored_index.merge_posting_lines(tables["posting_lines"], path)
        .read()
        .drop("month")
    )


def index_retention_job(
    spark: SparkSession, folder: str, cutoff: str = "201511150000"
) -> DataFrame:
    """Write and upsert the index, expire postings at `cutoff`, vacuum stale files, and count what remains on disk."""
    tables = Collection(spark, folder)
    path = make_unique_path(spark, "index")
    stored_index.compact(tables["posting_archive"], path)
    stored_index.merge_posting_lines(tables["posting_lines"], path)
    stored_index.expire(spark, path, cutoff).clean_up()
    retained = spark.read.schema(stored_index.SCHEMA).parquet(path)
    return retained.groupBy("month", "entity").agg(
        F.sum("copies").alias("postings"), count("*").alias("articles")
    )


def index_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the incoming postings against the archive, for articles that are already archived."""
    tables = Collection(spark, folder)
    incoming_postings = posting_files.select_valid_postings(
        posting_files.parse_postings(tables["posting_lines"])
    )
    return archive.diff_postings(tables["posting_archive"], incoming_postings)


def article_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the articles keyed by URL, upsert the incoming news feed, and read them back."""
    tables = Collection(spark, folder)
    path = make_unique_path(spark, "articles")
    stored_articles.store_articles(tables["articles"], path)
    return stored_articles.upsert_feed(tables["feed_lines"], path).read().drop("month")


def approx_entity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of articles per archived entity."""
    return sketches.estimate_entity_reach(Collection(spark, folder)["posting_archive"])


def approx_vocabulary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sketch per day, and estimate distinct entity counts for all periods from the sketches alone."""
    daily_sketches = sketches.build_daily_vocabulary_sketches(
        Collection(spark, folder)["posting_archive"]
    )
    return sketches.roll_up_vocabulary(
        write_table(daily_sketches, make_unique_path(spark, "daily-sketches"))
    )


def approx_heavy_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: entities that account for at least 1 in 500 archived postings."""
    return sketches.find_heavy_hitters(Collection(spark, folder)["posting_archive"])


def approx_posting_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of the number of postings per article."""
    return sketches.estimate_article_size_quantiles(
        Collection(spark, folder)["posting_archive"]
    )


def lexicon_update_reindex(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the articles' postings, add the annotated corpus's words to the lexicon, and return the changes."""
    tables = Collection(spark, folder)
    path = make_unique_path(spark, "postings")
    articles = tables.news()
    monthly_postings.backfill(articles, tables.indexer(), path)
    candidates = lexicon_from_tags(tables["tagged_tokens"])
    return monthly_postings.add_lexicon_words(
        articles, tables["entity_lexicon"], candidates, tables["gazetteer"], path
    )
