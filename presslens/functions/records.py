"""Posting key columns and text serialization of mentions and postings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_extract

ARTICLE_KEY = ("title_hash", "published")
POSTING_KEY = ("entity", *ARTICLE_KEY)

FIELD_SEPARATOR = "&&"

# The hash and timestamp are matched at the end of the record, so an entity may contain or end in ampersands.
_POSTING_SUFFIX_PATTERN = r"&&-?[0-9]++&&[0-9]{12}\z"


def format_mention(text: Column, label: Column) -> Column:
    """Format a mention as `text&&label`."""
    return concat_ws(FIELD_SEPARATOR, text, label)


def format_posting(entity: Column, title_hash: Column, published: Column) -> Column:
    """Format a posting as `entity&&title_hash&&published`, unescaped. A null timestamp is written as "null"."""
    return concat_ws(
        FIELD_SEPARATOR,
        entity,
        title_hash.cast("string"),
        coalesce(published, lit("null")),
    )


def format_article(published: Column, title_hash: Column) -> Column:
    """Format an article's posting list entry as `published:title_hash`."""
    return concat_ws(":", published, title_hash.cast("string"))


def posting_suffix(record: Column) -> Column:
    """Return the record's trailing `&&title_hash&&published`, or an empty string if it has none."""
    return regexp_extract(record, _POSTING_SUFFIX_PATTERN, 0)
