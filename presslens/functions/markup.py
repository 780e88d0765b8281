"""Removal of HTML and XML markup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from presslens.functions.text import tokens

# Opening (after "<") and closing patterns for comments, scripts and styles, whose content is dropped.
_HIDDEN_ELEMENT_DELIMITERS = {
    "!--": "-->",
    r"script(?=[\s/>])": r"</script\s*+>",
    r"style(?=[\s/>])": r"</style\s*+>",
}

_COMMENT = r"<!--.*?-->"
_SCRIPT_OR_STYLE = r"<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*+>"
_TAG = r"<[a-z/!?][^>]*+>"
# If no ">" remains, the rest is text. Matching it all at once avoids rescanning to the end for every later "<".
_UNTERMINATED_TAG = r"(<[a-z/!?][^>]*+\z)"
_MARKUP = "(?is)" + "|".join([_COMMENT, _SCRIPT_OR_STYLE, _TAG, _UNTERMINATED_TAG])

# Up to this page size, even the worst-case regex cost is negligible.
_SHORT_PAGE_BYTES = 8192

# The five predefined XML entities. The ampersand comes last to prevent double decoding.
XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def visible_tokens(html: Column) -> Column:
    """Strip comments, scripts, styles and tags, decode XML entities, and tokenize the remaining text."""
    html = when(
        octet_length(html) > _SHORT_PAGE_BYTES, _rewrite_unclosed_elements(html)
    ).otherwise(html)
    text = regexp_replace(html, _MARKUP, " $2")
    for entity, character in XML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return tokens(text)


def strip_markup(html: Column) -> Column:
    """Return the visible tokens joined by single spaces."""
    return array_join(visible_tokens(html), " ")


def _rewrite_unclosed_elements(html: Column) -> Column:
    """Rewrite comments, scripts and styles that have no closing delimiter as ordinary tags.

    They would be treated as ordinary tags anyway, but only after a failed scan of the rest of the page for each.
    """
    for open_pattern, close_pattern in _HIDDEN_ELEMENT_DELIMITERS.items():
        prefix_pattern = rf"(?>(?:\A.*{close_pattern})?+.*?<(?={open_pattern}))"
        html = regexp_replace(html, rf"(?is)\G({prefix_pattern})([^>]*+>)", "$1x$2")
    return html
