"""Sentence splitting, tokenization and word shape checks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)

# The characters that end a sentence fragment.
SENTENCE_DELIMITERS = ".?!:\n"

# Matches alphanumeric runs, optionally joined by single hyphens, or any other single non-whitespace character.
# Possessive quantifiers keep matching iterative, so long words can't overflow the stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+|\S"


def clean_body(body: Column) -> Column:
    """Remove slashes from the article body."""
    return replace(body, lit("/"))


def fragments(text: Column) -> Column:
    """Split text on sentence delimiters into an array of untrimmed fragments.

    Only trailing empty fragments are dropped. An empty string yields one empty fragment, while
    null or delimiter-only text yields an empty array.
    """
    trimmed = rtrim(text, lit(SENTENCE_DELIMITERS))
    parts = split(trimmed, f"[{SENTENCE_DELIMITERS}]")
    return when((trimmed != "") | (text == ""), parts).otherwise(array())


def first_fragment(text: Column) -> Column:
    """Return the text before the first sentence delimiter, without splitting the rest."""
    return regexp_extract(text, rf"\A[^{SENTENCE_DELIMITERS}]*+", 0)


def tokens(text: Column) -> Column:
    """Split text into an ordered array of tokens, without normalization."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def padded_tokens(text: Column) -> Column:
    """Tokenize text, left-padding each token with one space per preceding whitespace character.

    The cumulative sum of the padded lengths gives each token's end offset.
    """
    normalized = regexp_replace(text, r"[\t-\r]", " ")
    return regexp_extract_all(normalized, lit(rf"\G *+(?:{TOKEN_PATTERN})"), 0)


def is_capitalised(word: Column) -> Column:
    """Return whether the word starts with an uppercase letter.

    An ASCII first character is checked by string comparison, at a tenth of the regex's cost.
    """
    return when(word < "\x80", (word >= "A") & (word < "[")).otherwise(
        word.rlike(r"\A\p{Lu}")
    )


def may_be_genitive(name: Column) -> Column:
    """Return whether the name looks like a German genitive: capitalised and ending in a lowercase s."""
    return name.endswith("s") & is_capitalised(name)


def genitive_stem(name: Column) -> Column:
    """Return the name without its last character."""
    return left(name, length(name) - 1)


def words_to_text(words: Column) -> Column:
    """Join words into a string, prefixing each with a space. An empty array yields an empty string."""
    return array_join(array_prepend(words, ""), " ")


def concat_lists(first: Column, second: Column) -> Column:
    """Concatenate two word arrays, keeping duplicates and treating null arrays as empty."""
    return concat(coalesce(first, array()), coalesce(second, array()))
