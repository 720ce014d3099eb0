"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Fingerprints within ``radius`` bits of each other are linked, and documents
are grouped by following links.  Candidates come from blocks: the 64 bits are
cut into eight blocks, and two fingerprints that differ in at most two bits
agree in at least six of them.  So every fingerprint is dealt once for each
choice of six blocks, and only those with equal values there are compared.
The two free blocks hold 16 bits, so a group has at most 65,536 different
fingerprints however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchyard.llm.components import connected_components
from pitchyard.llm.tables import read_table, written

BLOCK_BITS = 8
BLOCKS = 64 // BLOCK_BITS

#: Spreads the eight bits of a byte over the eight bytes of a 64-bit word.
_SPREAD = np.array([sum((value >> bit & 1) << 8 * bit for bit in range(8)) for value in range(256)], dtype=np.uint64)


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``shingle_words`` words, repeats included.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words is one shingle, a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return []
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    return [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]


def majority_bits(hashes: list[int]) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    if not hashes:
        return 0
    octets = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(octets), 255 * 256):
        lanes = _SPREAD[octets[start : start + 255 * 256]]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Return ``id_col`` and ``fingerprint`` (64 bits as a long) for every row of ``docs``."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = (majority_bits(shingle_hashes(text.as_py() or b"", shingle_words)) for text in texts)
            marks = np.fromiter(found, dtype=np.uint64, count=len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=[id_col, "fingerprint"])

    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])
    return docs.select(id_col, text_col).mapInArrow(fingerprint_batches, schema)


def _packed(bits: np.ndarray) -> int:
    """A row of bits as one integer, first bit lowest."""
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _positions(bits: int) -> np.ndarray:
    octets = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(octets, bitorder="little"))


def close_pairs(values: np.ndarray, groups: np.ndarray, width: int, radius: int) -> Iterator[tuple[int, int]]:
    """Positions of the pairs of one group whose ``width``-bit values differ in at most ``radius`` bits.

    ``groups`` is sorted.  Bit planes are stored vertically, one integer per
    bit position with a bit for each value.  Shifting the planes by k lines up
    all pairs that stand k apart, so one bitwise operation updates all their
    distances, which are kept as bit-sliced counters.  A shift is abandoned
    once every pair exceeds the radius.
    """
    planes = [_packed(values >> bit & 1) for bit in range(width)]
    for apart in range(1, len(values)):
        alive = _packed(groups[apart:] == groups[:-apart])
        if not alive:
            return
        digits = [0] * radius.bit_length()
        for plane in planes:
            carry = plane ^ plane >> apart
            for place, digit in enumerate(digits):
                digits[place], carry = digit ^ carry, digit & carry
            alive &= ~carry
            above, equal = 0, alive
            for place in reversed(range(len(digits))):
                if radius >> place & 1:
                    equal &= digits[place]
                else:
                    above |= equal & digits[place]
                    equal &= ~digits[place]
            alive &= ~above
            if not alive:
                break
        for first in _positions(alive).tolist():
            yield first, first + apart


def spanning_links(values: np.ndarray, groups: np.ndarray, width: int, radius: int) -> list[tuple[int, int]]:
    """Close pairs that connect what all close pairs connect, without the redundant ones."""
    parent = list(range(len(values)))

    def top(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    links = []
    sizes = np.bincount(groups)[groups]
    for bits in range(1, int(sizes.max(initial=1)).bit_length() + 1):  # groups of like size share their shifts
        rows = np.flatnonzero((sizes > 1) & (sizes >> (bits - 1) == 1))
        for first, second in close_pairs(values[rows], groups[rows], width, radius) if len(rows) else ():
            a, b = int(rows[first]), int(rows[second])
            if (x := top(a)) != (y := top(b)):
                parent[x] = y
                links.append((a, b))
    return links


def fingerprint_links(marks: DataFrame, radius: int = 2) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    if not 0 <= radius <= 2:
        raise ValueError("candidates are complete for a radius of at most 2 bits")
    free = list(combinations(range(BLOCKS), 2))
    block = (1 << BLOCK_BITS) - 1
    masks = [~(block << BLOCK_BITS * a | block << BLOCK_BITS * b) for a, b in free]
    masks = [mask + (1 << 64) if mask < -(1 << 63) else mask for mask in masks]
    low = np.array([BLOCK_BITS * a for a, _ in free], dtype=np.uint64)
    high = np.array([BLOCK_BITS * b for _, b in free], dtype=np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

        def links_of(choice: np.ndarray, agreed: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
            new = np.ones(len(mark), dtype=bool)
            new[1:] = (choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1])
            bits, mask = mark.view(np.uint64), np.uint64(block)
            values = (bits >> low[choice] & mask | (bits >> high[choice] & mask) << np.uint64(BLOCK_BITS)).astype(np.int64)
            links = np.array(spanning_links(values, np.cumsum(new) - 1, 2 * BLOCK_BITS, radius), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(mark[links[:, 0]]), pa.array(mark[links[:, 1]])], names=["src", "dst"])

        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns]
            choice, agreed, mark = (np.concatenate(pair) for pair in zip(kept, rows, strict=True))
            last = np.flatnonzero((choice == choice[-1]) & (agreed == agreed[-1]))[0] if len(mark) else 0
            kept = (choice[last:], agreed[last:], mark[last:])  # the last group may go on in the next batch
            if last:
                yield links_of(choice[:last], agreed[:last], mark[:last])
        if len(kept[2]):
            yield links_of(*kept)

    dealt = (
        marks.select("fingerprint")
        .distinct()
        .select(
            F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("choice", "agreed"),
            "fingerprint",
        )
    )
    return (
        dealt.repartition("choice", "agreed")
        .sortWithinPartitions("choice", "agreed")
        .mapInArrow(compare, "src long, dst long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits, the row's own included.  Copies share a
    fingerprint and are compared once.  Null and empty texts have fingerprint
    zero and are linked like any other; repeated rows give repeated rows; rows
    without an id take part and get the smallest id of their group; an empty
    table gives no rows.
    """
    marks = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(marks, radius))
    classes = marks.groupBy("fingerprint").agg(F.min(id_col).alias("smallest"))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = written(rooted, "classes")
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return marks.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Rows that share an id are one document; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti").select(
        docs.columns
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by near-equal text: 3-word shingles, 2 bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
