"""Small example datasets and helpers for building test inputs. All names and countries are fictional."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens.sources.tables import SCHEMAS

GAZETTEER = [
    (1, "Nordland", "der Nordische, die Nordische, nordisch", None),
    (2, "Ost-Marien (pl)", "der Ost-Marier, die Ost-Marierin, ost-marisch", None),
    (3, "Obere Tavia (f)(auch: Hochtavia)", "der Tavier, die Tavierin, tavisch", None),
    (4, "Untere Tavia", "der/die Tavi, tavisch", None),
    (5, "Velmar ", "der Velme, die Velmin ", "velmisch"),
    (6, "Kap Lun", "–", None),
]

LEXICON = [
    *[(token, "PERSON") for token in ("Jonas", "Mira", "Weiß")],
    *[(token, "LOCATION") for token in ("Nordland", "Nordlands", "Velmar", "Ost")],
    *[(token, "MISC") for token in ("tavischen", "Nordisches", "Velmen")],
    ("Hafenrat", "ORGANIZATION"),
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. Using Arrow avoids needing a Python worker each time it is evaluated."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return create_df(spark, SCHEMAS[name], rows)


def articles(
    spark: SparkSession, *rows: tuple[str | None, str | None, str | None]
) -> DataFrame:
    """Create an articles DataFrame from (title, time, body) tuples, with IDs starting at 1."""
    article_rows = [
        (row_id, title, None, None, time, body)
        for row_id, (title, time, body) in enumerate(rows, 1)
    ]
    return table(spark, "articles", article_rows)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_gazetteer(folder: Path) -> str:
    """Write the example gazetteer as a TSV file, and return its path."""
    lines = ["\t".join(filter(None, fields)) for _, *fields in GAZETTEER]
    return write_lines(folder / "countries.tsv", "Country\tPeopleOrAdjective", *lines)


def write_collection(folder: Path, **tables: Iterable[tuple]) -> None:
    """Write the example lexicon and gazetteer and the given tables as Parquet. Omitted trailing columns are null."""
    for name, rows in (
        {"entity_lexicon": LEXICON, "gazetteer": GAZETTEER} | tables
    ).items():
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
