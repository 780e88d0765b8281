"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A directory holds the token files and a Parquet `manifest` table that lists them in order. The file layout is:

    8-byte magic "PLTOKEN1", u64 document count
    i64 document IDs, then u64 end offsets, then u8 null-ID flags (one of each per document)
    token IDs of all documents, stored as directly addressable codes

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt.
Orphaned files from a lost executor therefore never appear in a manifest. A directory with no manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from presslens.folders import resolve_hadoop_path, require_absent
from presslens.llm import direct_codes
from presslens.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    iter_chunk_ranges,
    slice_text_batches,
)
from presslens.llm.corpus import select_texts, with_running_totals
from presslens.llm.tokenizing import Encoder
from presslens.scaling import (
    materialize_lookup,
    materialize_as_table,
    get_shuffle_partitions,
    repartition_for_expansion,
)
from presslens.workers import map_batches, broadcast_object

TOKENS_PER_FILE = 2**23

_MAGIC = b"PLTOKEN1"
_FILES_SCHEMA = "file_no bigint, file_name string, n_docs bigint, n_tokens bigint"

# A file number holds the partition ID in its high bits and a per-partition file counter in this many low bits.
_FILE_BITS = 24

_TOKENS_PER_READ = 2**19

# The range join from positions to files uses buckets of 2 ** 22 tokens.
_POSITION_BUCKET_BITS = 22


class TokenFile:
    """Reader for a token file, exposing `doc_ids`, document offsets (`bounds`) and random access to `tokens`."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(16, 0)
        if header[:8] != _MAGIC:
            raise ValueError("not a token file")
        self._source = source
        self._docs = int.from_bytes(header[8:], "little")
        self.tokens = direct_codes.DirectCodes(source.read_at, 16 + 17 * self._docs)

    @property
    def doc_ids(self) -> pa.Array:
        """The document IDs, in file order."""
        is_null = np.frombuffer(
            self._source.read_at(self._docs, 16 + 16 * self._docs), bool
        )
        return pa.array(
            np.frombuffer(self._source.read_at(8 * self._docs, 16), "<i8"), mask=is_null
        )

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each document in `tokens`, followed by the end offset of the last document."""
        return np.concatenate(
            [
                [0],
                np.frombuffer(
                    self._source.read_at(8 * self._docs, 16 + 8 * self._docs), "<i8"
                ),
            ]
        )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file. Does not require Spark, so it can be used from a training loop."""
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as source:
        yield TokenFile(source)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each row, append `end_id`, and write the token IDs to a new directory in document ID order.

    Null or empty text produces only `end_id`, and duplicate rows are all written. Files roll over after the
    document that reaches `tokens_per_file`, so documents never span files. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    require_absent(spark, folder)
    encoder_bc = broadcast_object(spark, encoder)
    uri = _resolve_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": encoder_bc.value.encode(batch["text"], end_id).to_binary(),
                }
            )
            for batch in slice_text_batches(batches)
        )
        first_file_no = TaskContext.get().partitionId() << _FILE_BITS
        for file_no, rows in enumerate(
            _batch_by_file(encoded, tokens_per_file), first_file_no
        ):
            file_name = f"{file_no:012x}-{uuid.uuid4().hex}.tokens"
            ids = RaggedArray.from_binary(rows["ids"], "<u4")
            _write_file(uri, file_name, rows["doc_id"], ids)
            entry = {
                "file_no": file_no,
                "file_name": file_name,
                "n_docs": len(rows),
                "n_tokens": len(ids.values),
            }
            yield pa.RecordBatch.from_pylist([entry])

    # Identical rows can be written in any order, so salt them with the source partition ID to reduce skew.
    tie_breakers = {"version": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = asc_nulls_last("doc_id"), *tie_breakers
    texts = select_texts(docs, id_col, text_col).withColumns(tie_breakers)
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = materialize_as_table(
        map_batches(sorted_texts, write_partition, _FILES_SCHEMA)
    )
    manifest = with_running_totals(
        files, col("file_no"), _FILE_BITS, stop=col("n_tokens")
    )
    manifest.withColumn("start", col("stop") - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's manifest. Each file covers the corpus token range [`start`, `stop`)."""
    return spark.read.schema(f"{_FILES_SCHEMA}, start bigint, stop bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    uri = _resolve_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_token_file(f"{uri}/{entry['file_name']}") as file:
                doc_ids, doc_offsets = file.doc_ids, file.bounds
                for start, stop in iter_chunk_ranges(
                    np.diff(doc_offsets), _TOKENS_PER_READ
                ):
                    offsets = doc_offsets[start : stop + 1]
                    ids = RaggedArray(
                        file.tokens.slice(int(offsets[0]), int(offsets[-1])),
                        offsets - offsets[0],
                    )
                    columns = {
                        "doc_id": doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": ids.lengths,
                    }
                    yield pa.record_batch(
                        columns | {"ids": ids.to_binary().cast(pa.binary())}
                    )

    files = repartition_for_expansion(read_manifest(spark, folder))
    return map_batches(
        files,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token` at each distinct corpus `position`. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    uri = _resolve_arrow_uri(spark, folder)

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file_name"].unique():
                file_rows = batch.filter(pc.equal(batch["file_name"], file_name))
                with open_token_file(f"{uri}/{file_name.as_py()}") as file:
                    tokens = [
                        file.tokens[offset] for offset in file_rows["place"].to_pylist()
                    ]
                yield pa.record_batch(
                    {
                        "position": file_rows["position"],
                        "token": pa.array(tokens, pa.int64()),
                    }
                )

    buckets = sequence(
        shiftright("start", _POSITION_BUCKET_BITS),
        shiftright("stop", _POSITION_BUCKET_BITS),
    )
    files = materialize_lookup(
        read_manifest(spark, folder).withColumn("stretch", explode(buckets))
    )
    requested = positions.select(col("position").cast("bigint")).distinct()
    candidates = requested.withColumn(
        "stretch", shiftright("position", _POSITION_BUCKET_BITS)
    ).join(files, "stretch")
    file_offsets = candidates.filter(
        "position >= start and position < stop"
    ).selectExpr("position", "file_name", "position - start as place")
    return map_batches(
        file_offsets.orderBy("position"), read_tokens, "position bigint, token bigint"
    )


def _batch_by_file(
    batches: Iterator[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents with binary `ids` into one batch per output file."""
    buffer, remaining_tokens = [], tokens_per_file
    for batch in batches:
        while len(batch):
            offsets = lengths_to_offsets(pc.binary_length(batch["ids"]).to_numpy() // 4)
            num_rows = min(int(np.searchsorted(offsets, remaining_tokens)), len(batch))
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_tokens = remaining_tokens - offsets[num_rows]
            if remaining_tokens <= 0:
                file_batch = pa.concat_batches(buffer)
                buffer = []
                remaining_tokens = tokens_per_file
                yield file_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _write_file(
    uri: str, file_name: str, doc_ids: pa.Array, token_ids: RaggedArray
) -> None:
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None
    ) as sink:
        sink.write(_MAGIC + len(doc_ids).to_bytes(8, "little"))
        sink.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        sink.write(token_ids.bounds[1:].astype("<u8").tobytes())
        sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        sink.write(direct_codes.encode(token_ids.values))


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` as Spark does and return a fully qualified URI that Arrow file systems accept."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
