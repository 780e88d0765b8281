"""Exact deduplication using content-defined chunking.

Each text is represented by a recipe, the ordered list of its chunk IDs. Only built-in Spark functions are
used, and whole documents are never shuffled. Each task shuffles its distinct chunks once to check for hash
collisions, and later stages shuffle only IDs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from presslens.functions.lists import let
from presslens.llm.corpus import WHITESPACE_CHARS, select_texts
from presslens.scaling import (
    Lookup,
    materialize_as_table,
    replicate_rows,
    with_column_no_pushdown,
)

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and hashing settings. They do not affect which duplicate groups are found.

    A chunk ends where the hash of its last two words is divisible by `mean_words`, so an edit changes only
    nearby chunks. Chunks longer than `max_chars` are split by length.
    """

    mean_words: int = 256
    max_chars: int = 16384
    hash_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split a text into one or more chunks that concatenate back to the original."""

        def chunk_words(words: Column) -> Column:
            def is_boundary(pos: Column) -> Column:
                is_anchor = (
                    xxhash64(get(words, pos - 2), get(words, pos - 1)) % self.mean_words
                    == 0
                )
                return is_anchor | (pos == 0) | (pos == size(words))

            def build_chunk(start: Column, stop: Column) -> Column:
                suffix = when(stop < size(words), "")
                return let(
                    concat_ws(" ", F.slice(words, start + 1, stop - start), suffix),
                    self._within_size,
                )

            def split_at_boundaries(bounds: Column) -> Column:
                return zip_with(
                    F.slice(bounds, 1, size(bounds) - 1),
                    F.slice(bounds, 2, size(bounds)),
                    build_chunk,
                )

            return flatten(
                let(
                    F.filter(sequence(lit(0), size(words)), is_boundary),
                    split_at_boundaries,
                )
            )

        return let(split(text, " "), chunk_words)

    def digest(self, chunk: Column | str) -> Column:
        """Hash a chunk to `hash_bits` bits. Collisions are possible."""
        return shiftright(xxhash64(chunk), 64 - self.hash_bits)

    def _within_size(self, chunk: Column) -> Column:
        parts = regexp_extract_all(chunk, lit(f"(?s).{{1,{self.max_chars}}}"), 0)
        return when(octet_length(chunk) <= self.max_chars, array(chunk)).otherwise(
            parts
        )


def build_chunk_recipes(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Normalize whitespace and return each document's `doc_id`, `text_sha256`, `recipe` and row count (`rows`).

    A chunk ID consists of a `digest` and a `variant`, which distinguishes chunks with colliding digests.
    Collisions are detected by comparing chunk contents, so equal recipes guarantee equal texts.
    """
    texts = with_column_no_pushdown(
        select_texts(docs, id_col, text_col),
        "text",
        regexp_replace("text", _IRREGULAR_WHITESPACE, " "),
    )
    hashed_texts = texts.withColumn("text_sha256", sha2("text", 256))
    chunk_cols = posexplode(chunking.chunks(col("text"))).alias("place", "chunk")
    chunks = hashed_texts.select("doc_id", "text_sha256", chunk_cols).withColumn(
        "digest", chunking.digest("chunk")
    )

    colliding = (
        chunks.groupBy("digest")
        .agg(collect_set("chunk").alias("chunks"))
        .filter(size("chunks") > 1)
    )
    variant_lookup = Lookup(
        colliding.select(
            "digest", posexplode(sort_array("chunks")).alias("variant", "chunk")
        )
    )
    chunks_with_ids = variant_lookup.onto(chunks, "digest", "chunk", how="left").fillna(
        {"variant": 0}
    )

    ordered_chunks = sort_array(
        collect_set(struct("place", struct("digest", "variant").alias("identifier")))
    )
    return chunks_with_ids.groupBy("doc_id", "text_sha256").agg(
        ordered_chunks["identifier"].alias("recipe"),
        count_if(col("place") == 0).alias("rows"),
    )


def exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Return one row per input row, with `doc_id`, its group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Texts are compared after collapsing each run of ASCII whitespace to one space, without trimming. Null and
    empty texts are equal. Exactly one row per group is kept: the row with the smallest ID, or one copy of it
    if that row is duplicated. A row with a null ID is kept only if every ID in its group is null.
    """
    recipes = materialize_as_table(
        build_chunk_recipes(docs, chunking, id_col, text_col)
    )
    group_stats = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("first_id"), F.sum("rows").alias("size")
    )
    joined_df = Lookup(group_stats.filter("size > 1")).onto(
        recipes, "recipe", how="left"
    )

    keep_id = coalesce("first_id", "doc_id")
    return replicate_rows(joined_df, col("rows"), "copy").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(col("doc_id")) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )
