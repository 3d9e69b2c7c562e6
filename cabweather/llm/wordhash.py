"""Hashes of words and of word runs, for whole batches of texts at once.

A word is a run of bytes other than ASCII white space, compared without regard
to the case of A-Z.  Its hash comes from prefix sums over the batch's bytes, so
the cost is a few array passes however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15     # odd, so its powers have inverses modulo 2**64
CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**64 - 1, 256, np.uint64, endpoint=True)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... 2**bits - 1, modulo 2**64."""
    found = np.ones(1, np.uint64)
    step = base
    for _ in range(bits):
        found = np.concatenate([found, found * np.uint64(step)])
        step = step * step % 2**64
    return found


def text_chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, offsets)`` of consecutive rows.

    A chunk has about ``limit`` bytes; a longer text has a chunk to itself.
    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of every text's first word (and the end)."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]])[:len(data)]
    after = np.concatenate([solid[1:], [False]])[:len(data)]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    bits = max(CHUNK_BYTES.bit_length(), len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(BASE, bits)[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), bits)[starts])
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each position, a hash of the words at ``position + place``.

    Positions end where the last place would pass the end of ``words``.
    """
    n = max(0, len(words) - places[-1])
    factors = powers(0xD6E8FEB86659FD93, 7)
    total = np.zeros(n, np.uint64)
    for place in places:
        total += words[place:place + n] * factors[place + 1]
    return mixed(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of ``n_words`` words of each text, as hashes.

    A text with fewer words has one shingle of all its words; without words it
    has none.
    """
    words, firsts = word_hashes(data, offsets)
    runs = run_hashes(words, tuple(range(n_words)))
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= n_words:
            sets.append(np.unique(runs[a:b - n_words + 1]))
        elif b > a:
            sets.append(run_hashes(words[a:b], tuple(range(b - a))) + np.uint64(b - a))
        else:
            sets.append(words[:0])
    return sets
