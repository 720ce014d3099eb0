"""Hashed words and character n-grams of whole Arrow columns, in numpy.

A column of texts is read as one run of bytes with the offsets of its texts,
so the work per text is a few vector operations shared by the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: One random odd multiplier for each of the first places in a word or n-gram.
_PLACES = np.random.default_rng(20).integers(1, 1 << 63, 1 << 10, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that letters and digits are made of; bytes of other scripts count as letters.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
VISIBLE_BYTES = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])

_LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_LOWER_POINTS = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(1 << 11))], dtype=np.uint32)


def text_slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets (one more than texts) of consecutive texts, about ``limit`` bytes at a time.

    Nulls are empty texts.  A text is never cut: one that is longer than the
    limit comes alone.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_sums(values: np.ndarray, places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the ``values`` that stand at the sorted ``places`` over each text."""
    edges = np.searchsorted(places, offsets)
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def _multipliers(place: np.ndarray) -> np.ndarray:
    """A number for each place in a word; those of later places are products that do not repeat."""
    first = _PLACES[place & (len(_PLACES) - 1)]
    turn = (place // len(_PLACES)).astype(np.uint64)
    if not turn.any():
        return first
    turn = (turn * _MIX ^ turn * _MIX >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return first * (turn ^ turn >> np.uint64(29) | np.uint64(1))


def hashed_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = WORD_BYTES, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word; words never reach over the end of a text.

    A word is a longest run of bytes that ``kind`` allows.
    """
    inside = kind[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    fresh[begins] = inside[begins]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    letters = (_LOWER_BYTES[data] if lower else data)[inside]
    firsts = np.flatnonzero(fresh[inside])
    place = np.arange(len(letters)) - np.repeat(firsts, np.diff(np.append(firsts, len(letters))))
    terms = (letters.astype(np.uint64) + np.uint64(1)) * _multipliers(place)
    hashes = np.add.reduceat(terms, firsts)
    return starts, (hashes ^ hashes >> np.uint64(29)) * _MIX


def code_points(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, lower-cased if asked for, and the offsets of the texts among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    leads = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    if not lower:
        return points, leads[offsets]
    small = points < len(_LOWER_POINTS)
    return np.where(small, _LOWER_POINTS[np.where(small, points, 0)], points), leads[offsets]


def hashed_grams(points: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` characters that lies within one text."""
    count = len(points) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    hashes = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        hashes += (points[place : place + count] + np.uint64(1)) * _PLACES[place]
    whole = np.ones(count + size, dtype=bool)
    for back in range(1, size):
        over = offsets[1:] - back
        whole[over[(over >= 0) & (over < count)]] = False
    starts = np.flatnonzero(whole[:count])
    hashes = hashes[starts]
    return starts, (hashes ^ hashes >> np.uint64(29)) * _MIX


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` bits of each hash."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
