"""Helpers for aggregating rows into arrays and transforming array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    collect_list,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Collect a group's non-null values into an array, sorted ascending by `order_by`.

    Intended for groups of bounded size, such as a sentence. See `operators.grouping` for unbounded groups.
    """
    entry = when(value.isNotNull(), struct(*order_by, value.alias("listed")))
    return sort_array(collect_list(entry))["listed"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def invert_adjacency_lists(adjacency_lists: Column) -> Column:
    """Reverse an array of adjacency lists, returning the sorted source indices for each target index.

    Only one sort is needed: each edge is packed into a long, with the target in the high 32 bits and the
    source plus one in the low 32 bits. A sentinel with zero low bits marks the start of each target's run.
    """
    base = 2**32

    def encode_edges(targets: Column, source: Column) -> Column:
        return array_append(
            transform(targets, lambda target: target * base + source + 1), source * base
        )

    def split_by_target(sorted_edges: Column) -> Column:
        def decode_sources(start: Column, stop: Column) -> Column:
            edges = F.slice(
                sorted_edges, start + 2, coalesce(stop, size(sorted_edges)) - start - 1
            )
            return transform(edges, lambda edge: (edge % base - 1).cast("int"))

        sentinel_indices = array_compact(
            transform(sorted_edges, lambda edge, i: when(edge % base == 0, i))
        )
        return let(
            sentinel_indices,
            lambda starts: transform(
                starts, lambda start, i: decode_sources(start, get(starts, i + 1))
            ),
        )

    return let(
        sort_array(flatten(transform(adjacency_lists, encode_edges))), split_by_target
    )
