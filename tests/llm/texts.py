"""Edge-case documents and plain-Python helpers. All texts, including the garbled ones, are synthetic test data."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from presslens.llm.corpus import DOCUMENTS_SCHEMA
from presslens.llm.tokenizing import get_tokenizer_path
from tests.examples import create_df

TEXT_PIECES = [
    *[
        "the",
        "The",
        "harbour",
        "HARBOUR",
        "it's",
        "we'll",
        "'S",
        "naïve",
        "é",
        "Straße",
        "İ",
        "ΟΔΟΣ",
        "語",
        "😀",
    ],
    *[
        "12",
        "3.5",
        "aaaa",
        "aaaaa",
        "#",
        "a&b",
        "<|endoftext|>",
        "<|",
        "́",
        "﻿",
        "\x00",
        "\x1c",
        "'",
        "...",
    ],
]
SEPARATORS = [" "] * 10 + [
    "",
    "",
    "  ",
    "\n",
    "\n\n",
    " \n ",
    "\t",
    "\r\n",
    "\x0b",
    " ",
    "  ",
    "\x85",
    ". ",
    ", ",
    "!",
]


def random_noisy_text(rng: random.Random, piece_limit: int) -> str:
    """Generate a random mix of words, symbols and varied whitespace."""
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(TEXT_PIECES)
        for _ in range(rng.randrange(piece_limit))
    )


def random_prose(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, repetitive, very long and garbled texts, including some duplicates."""
    rng = random.Random(5)
    short_texts = [
        None,
        "",
        " ",
        "\n\n",
        " \t\r",
        "a",
        "a b",
        "a  b",
        " a b",
        "A b c",
        "x " * 40,
        "one\none\n \n \none\r",
    ]
    long_texts = [random_prose(rng, 12_000), "ab" * 15_000, "w x y z " * 3000]
    random_texts = [random_noisy_text(rng, 60) for _ in range(150)]
    return short_texts + long_texts + random_texts + random_texts[:5]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples that may omit trailing columns."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token IDs that the `tokenizers` library produces for each whole text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
