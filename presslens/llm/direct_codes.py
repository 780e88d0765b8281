"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value,
level 1 the second chunk of the values that need one, and so on. The binary layout is little-endian:

    u64 number of levels, then for each level its u64 chunk width and u64 number of chunks
    for each level:
        the chunks, bit-packed and padded to a multiple of eight chunks
        except on the last level: a continuation bitmap, in blocks of 512 bits,
        and a rank directory with the u64 count of set bits before each block

The rank of a value's continuation bit is the index of its next chunk, so random access takes only a few
small reads per level.
"""

from collections.abc import Callable
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from presslens.llm.batches import lengths_to_offsets, sliding_uint64_view

MAX_LEVELS = 3

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8

# Storage cost of a continuation bit, including amortized rank directory overhead.
_FLAG_BITS = 1 + 64 / _BLOCK_BITS


def choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using at most `MAX_LEVELS` levels."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    def estimate_size(levels: list[tuple[int, int]]) -> float:
        return sum(
            counts_by_bit[low] * (high - low + _FLAG_BITS * (high < max_bits))
            for low, high in levels
        )

    splits = (
        cuts
        for count in range(MAX_LEVELS)
        for cuts in combinations(range(1, max_bits), count)
    )
    return [
        high - low
        for low, high in min(
            (list(pairwise([0, *cuts, max_bits])) for cuts in splits), key=estimate_size
        )
    ]


def encode(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers as directly addressable codes."""
    widths = choose_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(values) % _BLOCK_BITS)),
                bitorder="little",
            )
            ranks = lengths_to_offsets(
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            )[:-1]
            sections += [bitmap.tobytes(), ranks.astype("<u8").tobytes()]
            values = np.compress(has_next_chunk, values) >> width
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DirectCodes:
    """Random-access reader for encoded values, backed by a `read(size, offset)` function that returns bytes."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0):
        self._read, self._levels = read, []
        num_levels = int.from_bytes(read(8, offset), "little")
        level_headers = (
            np.frombuffer(read(16 * num_levels, offset + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        offset += 8 + 16 * num_levels
        for width, count in level_headers:
            num_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = offset + -(-count // 8) * width
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _BLOCK_BYTES,
                )
            )
            offset = self._levels[-1].ranks_at + 8 * num_blocks

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.slice(position, position + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the range [`start`, `stop`)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"positions {start} to {stop} lie outside {len(self)} numbers"
            )
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, "<u4")
        level = self._levels[depth]
        start_bit = start * level.width
        stop_bit = stop * level.width
        words = sliding_uint64_view(
            self._read(
                -(-stop_bit // 8) - start_bit // 8, level.chunks_at + start_bit // 8
            )
        )
        bit_offsets = (
            np.arange(stop - start, dtype=np.uint64) * level.width + start_bit % 8
        )
        values = (
            words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << level.width) - 1
        ).astype("<u4")
        if depth + 1 == len(self._levels):
            return values

        block, skip_bits = divmod(start, _BLOCK_BITS)
        bitmap = self._read(
            -(-stop // 8) - block * _BLOCK_BYTES, level.bitmap_at + block * _BLOCK_BYTES
        )
        flags = np.unpackbits(
            np.frombuffer(bitmap, np.uint8),
            count=skip_bits + stop - start,
            bitorder="little",
        )
        rank = int.from_bytes(
            self._read(8, level.ranks_at + 8 * block), "little"
        ) + int(flags[:skip_bits].sum())
        continued_indices = np.flatnonzero(flags[skip_bits:].view(bool))
        values[continued_indices] |= (
            self._from_level(depth + 1, rank, rank + len(continued_indices))
            << level.width
        )
        return values


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest `width` bits of each value.

    Eight values fill exactly `width` bytes, so packing takes one vectorized pass for each of the eight lanes.
    """
    packed = np.zeros((width, -(-len(values) // 8)), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        chunks = (values[lane::8].astype(np.uint64) & (1 << width) - 1) << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[first_byte + byte, : len(chunks)] |= (chunks >> 8 * byte).astype(
                np.uint8
            )
    return packed.T.tobytes()
