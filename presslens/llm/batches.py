"""Flat arrays for the work inside tasks, which never loops over single characters or tokens."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from presslens.workers import map_batches

# About how much text a task works on at once. Its arrays take a few dozen times as much.
SLICE_BYTES = 2**20

SPACE = ord(" ")


class RaggedArray(NamedTuple):
    """Rows of different lengths in one array. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: str = "u1") -> Self:
        """The bytes of strings or binary values, read as numbers of a type. A null is an empty row."""
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: pa.Array) -> Self:
        """The numbers of an array of lists. A null is an empty row."""
        lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
        return cls(
            rows.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def merged(self, first_rows: np.ndarray) -> Self:
        """Join consecutive rows. `first_rows` are the bounds of the new rows, counted in old ones."""
        return type(self)(self.values, self.bounds[first_rows])

    def sums(self) -> np.ndarray:
        """The sum of each row."""
        sums = np.zeros(len(self.bounds) - 1, self.values.dtype)
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(self.values, self.bounds[:-1][filled])
        return sums

    def to_binary(self) -> pa.Array:
        """Each row's bytes, without copying them."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Each row as a list of 32-bit integers."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values.astype(np.int32)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all numbers of the given ranges: the range that each is in, and the number itself."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive runs that exceed `limit` in size by less than their last row."""
    block = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(sizes)])


def iter_text_chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about `SLICE_BYTES`."""
    return iter_chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    )


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `SLICE_BYTES` in their column `text`. None is empty."""
    for batch in batches:
        for start, stop in iter_text_chunk_ranges(batch["text"]):
            yield batch.slice(start, stop - start)
            # Arrow's allocator would otherwise hold on to several times the memory that is in use.
            pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]], columns: str
) -> DataFrame:
    """Replace the column `text` by the `columns` that `compute` derives from it, one value per text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            others = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(others | compute(batch["text"]))

    return map_batches(rows, task, f"{rows.drop('text').schema.toDDL()}, {columns}")


def split_words(texts: pa.Array, translation: bytes) -> tuple[RaggedArray, np.ndarray]:
    """The words of all texts, each followed by one space, and the bounds of the texts, counted in words.

    Bytes are first replaced by their entries in `translation`; those that become spaces separate words.
    """
    raw = RaggedArray.from_binary(texts)
    data = np.insert(
        np.frombuffer(raw.values.tobytes().translate(translation), np.uint8),
        raw.bounds[1:],
        SPACE,
    )
    in_word = data != SPACE
    ends_word = ~in_word & np.roll(in_word, 1)
    words = data[in_word | ends_word]
    word_bounds = np.concatenate([[0], np.flatnonzero(words == SPACE) + 1])
    first_words = np.searchsorted(
        np.flatnonzero(ends_word), raw.bounds + np.arange(len(raw.bounds))
    )
    return RaggedArray(words, word_bounds), first_words


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose element `i` is the little-endian number in the eight bytes from `i`, padded with zeros."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
