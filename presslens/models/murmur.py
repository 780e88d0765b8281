"""MurmurHash3 for feature hashing in batches. It gives the numbers that the SQL function `hash` gives, unsigned."""

import numpy as np
import pyarrow as pa

SEED = np.uint32(42)

# For so few texts a step of NumPy costs more than plain Python does.
_SCALAR_HASH_THRESHOLD = 16


def hash_numbers(*columns: np.ndarray, seeds: np.ndarray = SEED) -> np.ndarray:
    """One hash per row of unsigned 32-bit columns. Each column's hash is the seed of the next."""
    for numbers in columns:
        seeds = _fmix(_mix_h1(seeds, _mix_k1(numbers)), 4)
    return seeds


def hash_texts(texts: pa.Array, seeds: np.ndarray = SEED) -> np.ndarray:
    """The hash of each text's UTF-8 bytes. A null keeps its seed."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    lengths = np.diff(offsets)

    # A text is read in blocks of four bytes, and each byte left over is a signed block of its own.
    counts = lengths // 4 + lengths % 4
    firsts = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - firsts.repeat(counts)
    whole = (lengths // 4).repeat(counts)
    from_each_byte = np.ndarray(
        content.size, "<u4", content.to_pybytes() + bytes(3), strides=1
    )
    blocks = from_each_byte[
        offsets[:-1].repeat(counts) + place + 3 * np.minimum(place, whole)
    ]
    blocks = _mix_k1(
        np.where(place < whole, blocks, blocks.astype(np.int8).astype(np.uint32))
    )

    states = np.full(len(texts), seeds, np.uint32)
    unread = np.flatnonzero(counts)
    step = 0
    while len(unread) > _SCALAR_HASH_THRESHOLD:
        states[unread] = _mix_h1(states[unread], blocks[firsts[unread] + step])
        step += 1
        unread = unread[counts[unread] > step]
    for row in unread:
        state = int(states[row])
        for block in blocks[firsts[row] + step : firsts[row] + counts[row]].tolist():
            state = _mix_h1(state, block) % 2**32
        states[row] = state
    return np.where(texts.is_null(), seeds, _fmix(states, lengths.astype(np.uint32)))


def _mix_k1(blocks: np.ndarray) -> np.ndarray:
    blocks = blocks * 0xCC9E2D51
    return (blocks << 15 | blocks >> 17) * 0x1B873593


def _mix_h1(states: np.ndarray | int, blocks: np.ndarray | int) -> np.ndarray | int:
    states = states ^ blocks
    return (states << 13 | states >> 19) * 5 + 0xE6546B64


def _fmix(states: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    states = states ^ lengths
    states = (states ^ states >> 16) * 0x85EBCA6B
    states = (states ^ states >> 13) * 0xC2B2AE35
    return states ^ states >> 16
