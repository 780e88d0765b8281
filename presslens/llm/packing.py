"""Pack documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The packing plan is computed from the length histogram alone. Each piece is then assigned a position from its
rank among pieces of the same length, so even very common lengths are never collected into one partition.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
)

from presslens.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    expand_ranges,
    slice_text_batches,
)
from presslens.llm.configuration_lp import Configuration, pack_histogram
from presslens.llm.corpus import select_texts
from presslens.llm.tokenizing import Encoder
from presslens.scaling import materialize_lookup, materialize, materialize_as_table
from presslens.workers import map_batches, broadcast_object

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task bigint, rank_in_task bigint"


class Slots(NamedTuple):
    """The slots of a packing plan, sorted by length. A slot is a run of equal-length pieces in one configuration.

    The solver produces at most one configuration per length and step, so the slot count is bounded by the
    capacity alone.
    """

    length: np.ndarray
    first_rank: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[Configuration, int]]) -> Self:
        """Build the slots for a packing plan, numbering its sequences from 0."""
        slots, sequence_id = [], 0
        for configuration, count in plan:
            offset = 0
            for length, copies in configuration:
                slots.append((length, count * copies, copies, sequence_id, offset))
                offset += length * copies
            sequence_id += count
        length, piece_counts, *other_fields = (
            np.array(sorted(slots), np.int64).reshape(-1, 5).T.copy()
        )
        return cls(length, lengths_to_offsets(piece_counts)[:-1], *other_fields)

    def place(
        self, length: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence ID and offset, given its rank among pieces of the same length."""
        rank = rank + self.first_rank[np.searchsorted(self.length, length)]
        slot = np.searchsorted(self.first_rank, rank, side="right") - 1
        sequence_idx, copy_idx = np.divmod(
            rank - self.first_rank[slot], self.copies[slot]
        )
        return (
            self.first_sequence[slot] + sequence_idx,
            self.offset[slot] + copy_idx * length,
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and assign their pieces to sequences of at most `capacity` tokens.

    Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` within
    the sequence, and `ids`.

    `end_id` is appended to every document, so a null or empty text yields one token. Documents longer than
    `capacity` are split into full pieces and a remainder. Duplicate rows are all packed, and pieces of equal
    length are assigned in read order. Sequences have no gaps and are numbered from 0. Planning time is
    quadratic in `capacity` and takes seconds at 2048.

    `ids` holds little-endian 32-bit integers. The checksum is computed when documents are split, so callers
    that drop `ids` get the layout without reading or shuffling any tokens.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_df = _split_into_pieces(
        select_texts(docs, id_col, text_col), encoder, capacity, end_id
    )
    pieces = materialize_as_table(split_df.withColumn("ids_crc32", crc32("ids")))
    counts = materialize(pieces.groupBy("length", "task").count())

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    broadcast_slots = broadcast_object(
        docs.sparkSession, Slots.of(pack_histogram(histogram))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        positions = broadcast_slots.value.place(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    first_ranks = materialize_lookup(
        counts.select("length", "task", rank_offset.alias("first_rank"))
    )
    ranked_df = pieces.join(first_ranks, ["length", "task"])
    assigned_df = ranked_df.withColumn(
        "place", assign_position("length", col("first_rank") + col("rank_in_task"))
    )
    return assigned_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*", "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `ids`, `doc_ids` and `offsets` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    texts: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize texts and split them into pieces of at most `capacity` tokens.

    Each piece records its partition ID (`task`) and its rank among that partition's pieces of the same length.
    """
    broadcast_encoder = broadcast_object(texts.sparkSession, encoder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in slice_text_batches(batches):
            ids = broadcast_encoder.value.encode(batch["text"], end_id)
            row_idx, piece_idx = expand_ranges(
                np.zeros_like(ids.lengths), -(-ids.lengths // capacity)
            )
            pieces = RaggedArray(
                ids.values,
                np.append(ids.bounds[row_idx] + piece_idx * capacity, len(ids.values)),
            )

            batch_counts = np.bincount(pieces.lengths, minlength=capacity + 1)
            rank = np.empty_like(piece_idx)
            rank[np.argsort(pieces.lengths, kind="stable")] = expand_ranges(
                running_counts, batch_counts
            )[1]
            running_counts += batch_counts
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": pieces.lengths,
                "ids": pieces.to_binary().cast(pa.binary()),
                "task": np.full(
                    len(row_idx), TaskContext.get().partitionId(), np.int64
                ),
                "rank_in_task": rank,
            }
            yield pa.record_batch(columns)

    return map_batches(texts, process_partition, _PIECES_SCHEMA)
