"""Helpers for extracting shuffle statistics from a query's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_shuffle_partition_counts(df: DataFrame, key: str) -> list[int]:
    """Return the partition count of each shuffle whose first partitioning column is `key`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", plan.getvalue()
        )
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written. `df` must already have been collected with adaptive execution disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
