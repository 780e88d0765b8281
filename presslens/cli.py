"""The command line: one command per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from presslens.jobs import indexing, monthly_postings, stored_articles, stored_index
from presslens.models.tagger import TrainedTagger
from presslens.operators.annotation import with_mentions
from presslens.operators.grouping import build_daily_hash_segments
from presslens.operators.postings import Indexer
from presslens.operators.tagging import LexiconTagger, Tagger
from presslens.plans.catalog import get_named_queries
from presslens.session import build_session
from presslens.sources.gazetteer import read_gazetteer
from presslens.sources.lines import read_lines, stream_lines
from presslens.sources.tables import read_table_at, stream_table
from presslens.streaming import entities, news, posting_lines

Arguments = argparse.Namespace

# What each path option names.
PATHS = {
    "news": "news CSV files, as a folder or glob pattern",
    "lines": "text files of posting lines, as a folder or glob pattern",
    "gazetteer": "the tab-separated country file",
    "articles": "Parquet files of articles",
    "postings": "Parquet files of postings",
    "annotated": "Parquet files of annotated tokens",
    "rows": "Parquet files with any columns",
    "requests": "Parquet files of search requests",
    "lexicon": "Parquet files of tokens and their entity labels",
    "words": "Parquet files of further tokens and their entity labels",
    "tables": "the folder that holds the collection's tables",
    "table": "the stored table to create or update",
    "output": "a new folder for the result",
    "folder": "where the stream keeps its table and its progress",
}


def index(spark: SparkSession, args: Arguments) -> None:
    """Turn news files, with any mix of Unix and Windows line ends, into a folder of posting lines."""
    indexing.index_news_files(
        spark,
        args.news,
        args.gazetteer,
        args.output,
        _load_tagger(spark, args),
        report=args.report,
    )


def mentions(spark: SparkSession, args: Arguments) -> None:
    """Add the list of entity mentions to any table's text column."""
    rows = spark.read.parquet(args.rows)
    with_mentions(
        rows, _load_tagger(spark, args), args.id_column, args.text_column
    ).write.parquet(args.output)


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write the postings of articles as CSV files."""
    indexing.export_postings_csv(
        read_table_at(spark, args.articles, "articles"),
        _load_indexer(spark, args),
        args.output,
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Index articles month by month, resuming where an earlier run stopped."""
    monthly_postings.backfill(
        read_table_at(spark, args.articles, "articles"),
        _load_indexer(spark, args),
        args.table,
    )


def add_words(spark: SparkSession, args: Arguments) -> None:
    """Update backfilled postings for new lexicon words, and write what changed."""
    articles = read_table_at(spark, args.articles, "articles")
    lexicon, words = (
        read_table_at(spark, path, "entity_lexicon")
        for path in (args.lexicon, args.words)
    )
    gazetteer = read_gazetteer(spark, args.gazetteer)
    monthly_postings.add_lexicon_words(
        articles, lexicon, words, gazetteer, args.table
    ).write.parquet(args.output)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Store postings as a counted index."""
    stored_index.compact(
        read_table_at(spark, args.postings, "posting_archive"), args.table
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge posting lines into a stored index."""
    stored_index.merge_posting_lines(read_lines(spark, args.lines), args.table)


def expire(spark: SparkSession, args: Arguments) -> None:
    """Remove the postings before a cutoff from a stored index."""
    stored_index.expire(spark, args.table, args.before)


def dead_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the replaced, expired and half-written folders of a stored table. Without them it is plain Parquet."""
    for folder in stored_index.index_table(spark, args.table).superseded_folders():
        print(folder)


def group_by_day(spark: SparkSession, args: Arguments) -> None:
    """Write each entity's title hashes per day, in segments of bounded size."""
    build_daily_hash_segments(
        read_table_at(spark, args.postings, "posting_archive")
    ).write.parquet(args.output)


def invert(spark: SparkSession, args: Arguments) -> None:
    """Turn posting lines into each entity's list of articles."""
    stored_index.invert_posting_files(spark, args.lines, args.output)


def upsert_articles(spark: SparkSession, args: Arguments) -> None:
    """Merge news files into the table of each address's newest version."""
    stored_articles.upsert_feed(read_lines(spark, args.news), args.table)


def train_tagger(spark: SparkSession, args: Arguments) -> None:
    """Train and save a tagger for use with --model."""
    annotated = read_table_at(spark, args.annotated, "tagged_tokens").withColumnRenamed(
        "text_id", "article_id"
    )
    TrainedTagger.train(annotated).save(args.output)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write its result as Parquet."""
    get_named_queries()[args.name](spark, args.tables).write.parquet(args.output)


def stream_index(spark: SparkSession, args: Arguments) -> None:
    """Index news files as they land."""
    lines = stream_lines(spark, args.news)
    news.start_indexing(
        lines, _load_indexer(spark, args), args.folder, args.every
    ).awaitTermination()


def stream_countries(spark: SparkSession, args: Arguments) -> None:
    """Follow each country's coverage in arriving articles."""
    articles = stream_table(spark, args.articles, "articles")
    news.start_country_windows(
        articles, _load_indexer(spark, args), args.folder, args.every
    ).awaitTermination()


def stream_distinct(spark: SparkSession, args: Arguments) -> None:
    """Keep each arriving posting once."""
    posting_lines.start_distinct_postings(
        stream_lines(spark, args.lines), args.folder, args.every
    ).awaitTermination()


def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert for each arriving posting that someone watches."""
    lines = stream_lines(spark, args.lines)
    requests = read_table_at(spark, args.requests, "search_requests")
    posting_lines.start_watchlist_alerts(
        lines, requests, args.folder, args.every
    ).awaitTermination()


def stream_entities(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly counts, a register or episodes of the entities in arriving postings."""
    postings = stream_table(spark, args.postings, "posting_archive")
    ENTITY_STREAMS[args.keep](postings, args.folder, args.every).awaitTermination()


ENTITY_STREAMS = {
    "hourly": entities.start_hourly_counts,
    "register": entities.start_register,
    "episodes": entities.start_episodes,
}


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="presslens", description="Index and explore the entities in the news."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Arguments], None], *paths: str, tags: bool = False
    ):
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(f"--{path}", required=True, help=PATHS[path])
        if tags:
            tagger = command.add_mutually_exclusive_group(required=True)
            tagger.add_argument("--lexicon", help=PATHS["lexicon"])
            tagger.add_argument("--model", help="a tagger that train-tagger has saved")
        if "folder" in paths:
            command.add_argument(
                "--every",
                help='keep running, with a batch at this interval, such as "1 minute"',
            )
        return command

    indexed = add(index, "news", "gazetteer", "output", tags=True)
    indexed.add_argument(
        "--report",
        help="a new folder for the numbers of records, rejects and postings per file",
    )
    listed = add(mentions, "rows", "output", tags=True)
    listed.add_argument(
        "--id-column", required=True, help="the column that identifies a row"
    )
    listed.add_argument(
        "--text-column", required=True, help="the column to find mentions in"
    )
    add(export_csv, "articles", "gazetteer", "output", tags=True)
    add(backfill, "articles", "gazetteer", "table", tags=True)
    add(add_words, "articles", "gazetteer", "lexicon", "words", "table", "output")
    add(compact, "postings", "table")
    add(merge, "lines", "table")
    add(expire, "table").add_argument(
        "--before", required=True, help="the first minute that stays, as yyyyMMddHHmm"
    )
    add(dead_folders, "table")
    add(group_by_day, "postings", "output")
    add(invert, "lines", "output")
    add(upsert_articles, "news", "table")
    add(train_tagger, "annotated", "output")
    add(stream_index, "news", "gazetteer", "folder", tags=True)
    add(stream_countries, "articles", "gazetteer", "folder", tags=True)
    add(stream_distinct, "lines", "folder")
    add(stream_alerts, "lines", "requests", "folder")
    add(stream_entities, "postings", "folder").add_argument(
        "keep", choices=ENTITY_STREAMS
    )

    queries = get_named_queries()
    named = add(query, "tables", "output")
    named.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    named.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function)}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command that the arguments name, in the given session or a new one."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(), args)


def _load_tagger(spark: SparkSession, args: Arguments) -> Tagger:
    if args.model:
        return TrainedTagger.load(args.model)
    return LexiconTagger(read_table_at(spark, args.lexicon, "entity_lexicon"))


def _load_indexer(spark: SparkSession, args: Arguments) -> Indexer:
    return Indexer.of(_load_tagger(spark, args), read_gazetteer(spark, args.gazetteer))
