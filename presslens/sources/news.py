"""Parser for news files: headerless CSV with one article per line.

Spark's CSV reader tolerates malformed quotes, which could cause half a line to be indexed as a title.
Lines are therefore read as text and validated before being split into fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    when,
)

from presslens.scaling import with_column_no_pushdown

NEWS_FIELDS = ("title", "section", "url", "published", "body")

ACCEPTED = "ok"
BAD_QUOTES = "bad_quotes"
TOO_FEW_FIELDS = "too_few_fields"

# A field is either fully quoted, with inner quotes and backslashes escaped by a backslash, or unquoted.
_FIELD_PATTERN = r'"(?:[^"\\]++|\\["\\]?+)*+"|[^",]*+'
_WELL_FORMED_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_ARTICLE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(NEWS_FIELDS) - 1},}}+\z"
)


def parse_news(lines: DataFrame) -> DataFrame:
    """Parse each `line`, adding a `status` and the five news fields.

    Empty fields become null, extra fields are ignored, and values are not trimmed or cast. All news
    fields are null for rejected lines.
    """
    line = col("line")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    with_fields = with_column_no_pushdown(
        lines, "fields", when(line.rlike(_WELL_FORMED_PATTERN), raw_fields)
    )

    fields = col("fields")
    is_complete = size(fields) >= len(NEWS_FIELDS)
    status = (
        when(fields.isNull(), BAD_QUOTES)
        .when(is_complete, ACCEPTED)
        .otherwise(TOO_FEW_FIELDS)
    )
    values = [
        when(is_complete, _unquote(get(fields, i))).alias(name)
        for i, name in enumerate(NEWS_FIELDS)
    ]
    return with_fields.select(*lines.columns, status.alias("status"), *values)


def select_accepted_articles(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return accepted lines as articles, using `line_id` as `article_id` and keeping any `extra_cols`."""
    accepted = parsed.filter(col("status") == ACCEPTED)
    return accepted.select(
        col("line_id").alias("article_id"), *NEWS_FIELDS, *extra_cols
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return `file_name`, `line` and `reason` for lines that fail validation, without extracting fields."""
    line = col("line")
    reason = when(line.rlike(_WELL_FORMED_PATTERN), TOO_FEW_FIELDS).otherwise(
        BAD_QUOTES
    )
    return lines.filter(~line.rlike(_ARTICLE_PATTERN)).select(
        "file_name", "line", reason.alias("reason")
    )


def _unquote(field: Column) -> Column:
    unescaped = regexp_replace(
        substring(field, 2, length(field) - 2), r'\\(["\\])', "$1"
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
