"""Entity labels."""

from pyspark.sql import Column

OUTSIDE = "O"
PERSON = "PERSON"
LOCATION = "LOCATION"
ORGANIZATION = "ORGANIZATION"


def is_recognized(label: Column) -> Column:
    """Return whether the label is an entity type rather than null, empty or "O"."""
    return label.isNotNull() & ~label.isin(OUTSIDE, "")
