"""Example-based and property-based tests for column functions."""

from collections.abc import Callable

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from presslens.functions import text
from presslens.functions.hashing import title_hash
from presslens.functions.markup import strip_markup
from presslens.functions.times import format_published, published_time
from presslens.operators.tokens import tokenize
from tests import awkward, brute_force
from tests.examples import create_df

property_test_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
text_batch_strategy = st.lists(st.text(), min_size=30, max_size=60)


def apply(spark, column_fn: Callable, values, data_type: str = "string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn: Callable, expected: dict) -> None:
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


def test_fragments_drop_only_trailing_empty_strings(spark):
    expected = {
        None: [],
        "": [""],
        "...": [],
        "A. B.": ["A", " B"],
        "A.\nB": ["A", "", "B"],
        "A. ": ["A", " "],
        ".A": ["", "A"],
        "Am 3. Mai um 14:30": ["Am 3", " Mai um 14", "30"],
    }
    assert_maps(spark, text.fragments, expected)


def test_tokens_keep_hyphenated_words_and_split_symbols(spark):
    expected = {
        "Ost-Marien--x-": ["Ost-Marien", "-", "-", "x", "-"],
        "a\u00a0b\x0b😀": ["a", "\u00a0", "b", "😀"],
        "e\u0301t": ["e", "\u0301", "t"],
        " \t": [],
    }
    assert_maps(spark, text.tokens, expected)


def test_very_long_hyphenated_word_is_one_token(spark):
    word = "-".join(["ab"] * 50_000)
    assert apply(spark, text.tokens, [word]) == [[word]]


def test_is_capitalised_requires_leading_uppercase_letter(spark):
    expected = {
        "Z": True,
        "Über": True,
        "𝐀x": True,
        "@": False,
        "[": False,
        "über": False,
        "Ⅷ": False,
        "": False,
    }
    assert_maps(spark, text.is_capitalised, expected)


def test_title_hash_matches_known_values(spark):
    expected = {
        None: 0,
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "a😀": 1866116,
        "polygenelubricants": -(2**31),
    }
    assert_maps(spark, title_hash, expected)


@property_test_settings
@given(text_batch_strategy)
def test_title_hash_matches_polynomial_hash_of_utf16_code_units(spark, titles):
    assert apply(spark, title_hash, titles) == [
        brute_force.string_hash(title) for title in titles
    ]


@property_test_settings
@given(text_batch_strategy)
def test_token_matches_substring_at_its_offsets(spark, texts):
    texts = [*texts, " \t".join(texts * 20)]
    sentences = create_df(spark, "article_id int, sentence string", enumerate(texts))
    for token in tokenize(sentences).collect():
        assert texts[token.article_id][token.begin_pos : token.end_pos] == token.token


def test_published_time_parses_only_valid_timestamps(spark):
    assert_maps(
        spark,
        published_time,
        {
            time: brute_force.parse_published_time(time)
            for time in awkward.EDGE_CASE_TIMES
        },
    )


def test_timestamp_in_dst_gap_round_trips(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    assert apply(
        spark, lambda time: format_published(published_time(time)), ["201603270230"]
    ) == ["201603270230"]


def test_markup_is_removed_and_entities_are_decoded_once(spark):
    expected = {
        "a<!-- <b> -->b<SCRIPT>x = '</p>'</script>c": "a b c",
        "&amp;lt; &lt;b&gt; &nbsp;": "& lt ; < b > & nbsp ;",
        "3 < 4 <script>open": "3 < 4 open",
        "x<a never closed": "x < a never closed",
        "<p></p>": "",
        None: None,
    }
    assert_maps(spark, strip_markup, expected)


def test_unclosed_markup_is_processed_in_linear_time(spark):
    pages = [
        snippet * 200_000
        for snippet in ("<a", "<!--", "<!-- >x", "<script>x", "<style>x")
    ]
    lengths = apply(spark, lambda html: length(strip_markup(html)), pages)
    assert lengths == [799_999, 1_599_999, 399_999, 399_999, 399_999]


def test_token_offsets_in_very_long_sentence(spark):
    tokens = tokenize(create_df(spark, "sentence string", [("äb  " * 200_000,)]))
    assert (
        tokens.filter("begin_pos = 4 * tok_idx and end_pos = begin_pos + 2")
        .distinct()
        .count()
        == 200_000
    )


def test_word_lists_convert_to_text_and_concatenate(spark):
    assert apply(spark, text.words_to_text, [["a", "b"], []], "array<string>") == [
        " a b",
        "",
    ]
    concatenated = apply(
        spark,
        lambda words: text.concat_lists(words, words),
        [["a", "B"], None],
        "array<string>",
    )
    assert concatenated == [["a", "B", "a", "B"], []]
