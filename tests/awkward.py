"""Edge-case rows for every table. All of them, including the corrupted lines, are synthetic test data."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import examples

EDGE_CASE_TIMES = [
    *[
        "201512312359",
        "201601010000",
        "201602290230",
        "201603270230",
        "201510250230",
        "201510012359",
    ],
    *[
        None,
        "",
        "null",
        "201502290000",
        "201601012400",
        "201601010060",
        "201613010000",
        "201601000000",
    ],
    *[
        " 201601010000",
        "201601010000\n",
        "20160101",
        "+01601010000",
        "２０１６０１０１００００",
    ],
]

TEXT_PIECES = [
    *[
        "Jonas",
        "Mira",
        "Weiß",
        "Nordland",
        "Nordlands",
        "Nordisches",
        "Velmen",
        "tavischen",
        "Ost",
        "Hafenrat",
    ],
    *[
        "Junior",
        "Über",
        "Ⅷ",
        "Velmass",
        "Tavis",
        "Tavierinnen",
        "tavischem",
        "S",
        "s",
        "von",
        "und",
        "lobt",
        "rügt",
    ],
    *[
        "&",
        "&&",
        "/",
        "-",
        "a-b",
        ",",
        '"',
        "\\",
        "\u00a0",
        "\u0301",
        "😀",
        "𝐀x",
        "#",
        "7",
        "<b>",
        "&lt;",
        "<",
    ],
]
SEPARATORS = [" "] * 12 + [
    "",
    "",
    "  ",
    "\t",
    "\r",
    "\x0b",
    ". ",
    ".",
    "\n",
    "?!",
    ": ",
]

MARKUP_PIECES = [
    *[
        "<p>",
        "</p>",
        "<",
        ">",
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<SCRIPT a='>'>",
        "</Script >",
        "<style/>",
    ],
    *[
        "</style>",
        "<scripts>",
        "<?xml",
        "<a",
        "< b",
        "&amp;",
        "&lt;",
        "lt;",
        "&quot;",
        "&apos;",
        "&nbsp;",
    ],
    *["Wort", "a-b", " ", "\n", "$1", "\\"],
]

CSV_FIELDS = [
    *[
        "",
        '""',
        "Mira Weiß",
        '"Jonas, Mira"',
        '"a \\"Ost\\" b"',
        '"end\\\\"',
        '"a\\b"',
        "a\\",
        " Velmar ",
        "u1",
        "u2",
    ],
    *["201601010000", "201602290230", '"Nordisches Lob. Mira"', "Hafenrat\r"],
]
BROKEN_CSV_FIELDS = ['"open', 'in"side', '"a"b', '"a""b"', '"end\\"', ' "a"']

RECORDS = [
    *[
        "A &&&7&&201510011200",
        "A&&B&&-7&&201510011200",
        "&&&1&&201510011200",
        "&&1&&201510011200",
        "A&&1&&null",
    ],
    *[
        "A&&2147483648&&201510011200",
        "A&&-2147483648&&201513011200",
        "A&&007&&201510011200",
        "A&&+7&&201510011200",
    ],
    *[
        "A&&1&&2015100112000",
        "A&&1&&201510011200 ",
        " A&&1&&201510011200",
        "A&&1&&2&&201510011200",
        "A&&",
        "",
        " ",
    ],
    *[
        "Mira&&1&&201601010000",
        "Mira&&2&&201512312359",
        "Ost&&1&&201601010000",
        "Neu&&1&&201601010000",
    ],
]

ENTITIES = [
    "Mira",
    "Miras",
    "Mira Weiß",
    "Or",
    "Ort",
    "or",
    " Or",
    "O%",
    "&",
    "",
    "Äs",
    "Ä",
    "😀",
    "\uffee",
    "a\tb",
]
DAYS = [
    None,
    date(2015, 10, 1),
    date(2015, 12, 31),
    date(2016, 1, 1),
    date(2016, 2, 29),
    date(9999, 12, 31),
]


def write_collection(sample_folder: str, folder: Path) -> None:
    """Copy the sample tables to `folder`, appending edge-case rows to each."""
    for name, rows in _generate_edge_case_rows(random.Random(1)).items():
        source = pq.read_table(f"{sample_folder}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(source.column_names, row)) for row in rows], source.schema
        )
        pq.write_table(
            pa.concat_tables([source, edge_cases]), folder / f"{name}.parquet"
        )


def random_text(rng: random.Random, token_limit: int) -> str:
    """Generate text from entity names, near matches and symbols, joined by random separators."""
    return "".join(
        rng.choice(TEXT_PIECES) + rng.choice(SEPARATORS)
        for _ in range(rng.randrange(token_limit))
    )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def pick_many(values: list[str], max_count: int) -> list[str]:
        return rng.choices(values, k=rng.randint(0, max_count))

    def add_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, -3)]

    def make_article(body: str | None) -> tuple:
        title = pick(
            [
                None,
                "",
                "Aa",
                "BB",
                "Mira/Weiß",
                random_text(rng, 6),
                random_text(rng, 6),
            ]
        )
        return (
            title,
            pick([None, "", "Sport"]),
            pick([None, "", "u1", "u2", "u3"]),
            pick(EDGE_CASE_TIMES),
            body,
        )

    bodies = [
        None,
        "",
        "/",
        "...",
        "/./",
        " ",
        ".Mira",
        "Mira. ",
        "Mira Junior " * 40,
        "lobt " * 1500 + "Mira  Weiß",
    ]
    articles = [
        make_article(body)
        for body in bodies + [random_text(rng, 40) for _ in range(250)]
    ]
    feed_lines = [
        ",".join(pick_many(CSV_FIELDS * 4 + BROKEN_CSV_FIELDS, 8)) for _ in range(400)
    ]
    pages = ["".join(pick_many(MARKUP_PIECES, 12)) for _ in range(600)]
    terms = [None, "nordisch", "Nordisch", "–", "Hafenrat", "A", *ENTITIES]
    return {
        "articles": add_ids(articles + articles[:15]),
        "feed_lines": add_ids(
            [("odd.csv", line) for line in feed_lines + feed_lines[:20]]
        ),
        "pages": add_ids(
            [
                ("u", html)
                for html in [None, *pages, *[html + " " * 9000 for html in pages]]
            ]
        ),
        "posting_lines": add_ids(
            [("\t".join(pick_many(RECORDS, 3)),) for _ in range(200)]
        ),
        "posting_archive": [
            (pick(ENTITIES), pick([1, 2, -(2**31), 10, 9]), pick(EDGE_CASE_TIMES))
            for _ in range(900)
        ],
        "search_requests": add_ids(
            [(pick(terms), pick(terms), pick(DAYS), pick(DAYS)) for _ in range(400)]
        ),
        "tagged_tokens": [
            row
            for text_id in range(-2, 40)
            for row in _generate_annotated_text(rng, text_id)
        ],
        "parsed_tokens": [
            (
                text_id,
                sent_idx,
                tok_idx,
                token,
                pick([None, -1, 0, 1, 99]),
                pick([None, "root", "obj", "nsubj", ""]),
            )
            for text_id in range(-2, 12)
            for _, sent_idx, tok_idx, token, *_ in _generate_annotated_text(
                random.Random(text_id), text_id
            )
        ],
        "rated_sentences": add_ids(
            [(None, 4), ("", 0), (".lobt", 4), ("lobt", 9), ("lobt", None), ("/", -1)]
        ),
        "gazetteer": [
            *[(1000 + ordinal, *fields) for ordinal, *fields in examples.GAZETTEER],
            *[
                (-1, "(leer)", "velme", None),
                (-2, "", None, None),
                (-3, "A) (B", " ,/der", None),
                (0, "Der", "", "x"),
            ],
        ],
        "entity_lexicon": [
            *examples.LEXICON * 2,
            *[
                ("von", "PERSON"),
                ("Ost", "MISC"),
                ("Junior", "O"),
                ("Über", ""),
                (None, "MISC"),
                ("S", None),
            ],
            *[
                ("", "MISC"),
                (",", "ORGANIZATION"),
                ('"', "MISC"),
                ("#", "MISC"),
                ("\\", "MISC"),
            ],
        ],
        "marked_articles": add_ids(
            [(title, body) for title, *_, body in articles[:30]]
        ),
        "marked_mentions": [
            (
                text_id,
                0,
                tok_idx,
                pick(["Mira Weiß", "", "es"]),
                kind,
                pick([None, "PERSON"]),
                pick([None, 0, 1]),
            )
            for text_id in range(-3, 30)
            for tok_idx, kind in enumerate(["name", "name", "pronoun", "description"])
        ],
        "lemma_forms": [
            ("lobt", "loben"),
            ("lobt", "Lob"),
            ("rügt", None),
            (None, "x"),
            ("Über", "x"),
            ("ⅷ", "acht"),
        ],
        "polarity_words": [
            ("lobt", 2),
            ("lobt", 1),
            ("rügt", -3),
            ("rügt", None),
            (None, 3),
            ("und", 0),
        ],
    }


def _generate_annotated_text(rng: random.Random, text_id: int) -> list[tuple]:
    """Generate a text's tagged tokens, with gaps in indices and offsets. The title or any sentence may be missing."""
    labels = ["PERSON", "PERSON", "LOCATION", "O", "O", "O", "", None]
    rows = []
    for sent_idx in rng.sample([-1, 0, 1, 5], rng.randint(1, 3)):
        tok_idx = end = 0
        for token in rng.choices(TEXT_PIECES, k=rng.randint(1, 14)):
            begin = end + rng.choice([1, 1, 1, 1, 0, 2])
            end = begin + len(token)
            pos_tag = rng.choice(["VERB", "ADJ", "NOUN", None])
            rows.append(
                (
                    text_id,
                    sent_idx,
                    tok_idx,
                    token,
                    begin,
                    end,
                    rng.choice(labels),
                    pos_tag,
                )
            )
            tok_idx += rng.choice([1, 1, 1, 3])
    return rows
