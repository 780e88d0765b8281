"""Title hashes and set fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    coalesce,
    count,
    lit,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_LOW_32_BITS = 2**32 - 1


def title_hash(title: Column) -> Column:
    """Compute the title's Java `String.hashCode`, which identifies an article in postings. Null is treated as empty."""

    def update_hash(acc: Column, code_point: Column) -> Column:
        # Java hashes UTF-16 code units, so code points above U+FFFF are split into a surrogate pair.
        high = 0xD800 + shiftright(code_point - 0x10000, 10)
        low = 0xDC00 + code_point.bitwiseAND(0x3FF)
        updated = when(code_point < 0x10000, 31 * acc + code_point).otherwise(
            31 * (31 * acc + high) + low
        )
        return updated.bitwiseAND(_LOW_32_BITS)

    unsigned = aggregate(
        transform(split(title, ""), F.ascii), lit(0).cast("long"), update_hash
    )
    signed = shiftright(shiftleft(unsigned, 32), 32).cast("int")
    return coalesce(signed, lit(0))


def set_fingerprint(member: Column) -> Column:
    """Aggregate a group's members, which must be distinct, into a count and a 128-bit digest.

    Equal sets have equal fingerprints regardless of row order, and the set is never collected.
    """
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), member)).alias("high"),
        bit_xor(xxhash64(lit(2), member)).alias("low"),
    )
