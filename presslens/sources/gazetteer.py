"""Reader for the country gazetteer, a TSV file with the header `Country`, `PeopleOrAdjective`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

GAZETTEER_FILE_SCHEMA = "Country string, PeopleOrAdjective string"


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the gazetteer as `ordinal`, `country` and `forms`, dropping any extra third field.

    `ordinal` preserves line order across file splits. This is needed because the last line to
    define an alias takes precedence.
    """
    lines = spark.read.csv(
        path, schema=GAZETTEER_FILE_SCHEMA, sep="\t", header=True, mode="PERMISSIVE"
    )
    ordinal = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return lines.select(
        ordinal.alias("ordinal"),
        col("Country").alias("country"),
        col("PeopleOrAdjective").alias("forms"),
    )
