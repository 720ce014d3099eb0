"""Cut out passages that occur more than once in a corpus, to the byte.

A passage counts if ``SPAN`` bytes in a row occur in two places.  Every such
window is assigned to its anchor, the ``GRAM``-byte string in it with the
lowest hash, so equal windows always share an anchor and their distance to it.
Neighbouring windows with one anchor form a run, and runs are the unit of all
shuffles:

1. Anchors that occur once are out.  Where all runs of an anchor are equal,
   the whole runs are repeated.
2. Where they differ, one copy of each different run is cut into pieces of
   windows at similar distances to the anchor.  All windows of a piece hold the
   same core around the anchor, only a few bytes shorter than a window, so runs
   that merely share a common phrase part here: cores that occur once are out,
   and pieces that are equal throughout are repeated.
3. The few pieces that share a core and still differ, where a shared passage
   begins or ends, go to their core's task.  It sorts the suffixes that begin
   their windows: by multikey quicksort to a shallow depth, then by blind tries
   where long prefixes are shared.
4. Documents get back the ranges found in their runs, and are cut.

Readers are told by bitmaps which anchors and cores matter.  Strangers that
share a bit cost some transport, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchyard.llm.tables import read_table, written
from pitchyard.llm.text_features import text_slices

SPAN, GRAM = 200, 32
#: Distances to the anchor in one piece: first all runs are cut by the larger number.
#: Pieces of two distances differ in two bytes at most, so there are 65,536 for one core.
PIECES = (14, 2)
#: Pieces of one core that a task may sort; if any core has more, the pieces are cut again.
SORTED_PIECES = 1 << 16
#: Bytes that are compared as numbers before tries take over.
SHALLOW = 24
#: Bytes of text that are read at once.
SEGMENT = 1 << 20
#: Bits of a bitmap for each hash in it, and bits at most.
BITS_EACH, MOST_BITS = 16, 1 << 29

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, distance to the anchor and anchor hash of every run; windows never cross texts."""
    windows = len(data) - SPAN + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 4
    hashes, size = _BYTE[data], 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(_BASE)
    lowest, width = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    choices = SPAN - GRAM + 1
    while 2 * width <= choices:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    anchor = (np.minimum(lowest[:windows], lowest[choices - width :][:windows]) & _PLACE).astype(np.int64)
    change = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - SPAN + 1), 1)
    np.add.at(change, offsets[1:], -1)
    whole = np.cumsum(change)[:windows] == 0
    fresh = whole.copy()
    fresh[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    stops = whole.copy()
    stops[:-1] &= ~whole[1:] | (anchor[1:] != anchor[:-1])
    starts = np.flatnonzero(fresh)
    return starts, np.flatnonzero(stops) + 1 - starts, anchor[starts] - starts, hashes[anchor[starts]].view(np.int64)


def _segments(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts as bytes and offsets, with the row of the first text and how much of it came before.

    Long texts come in segments that overlap by less than a window, so each
    window is in one of them.
    """
    row = 0
    for data, offsets in text_slices(column, SEGMENT):
        if len(offsets) > 2:
            yield row, 0, data, offsets
        else:
            for begin in range(0, max(1, len(data) - SPAN + 1), SEGMENT):
                part = data[begin : begin + SEGMENT + SPAN - 1]
                yield row, begin, part, np.array([0, len(part)])
        row += len(offsets) - 1


def _digests(text: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(text[start:end]) for start, end in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, len(starts)).view(np.int64)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes & len(bitmap) * 8 - 1
    return bitmap[bits >> 3] >> (bits & 7) & 1 == 1


def _runs(docs: DataFrame, id_col: str, text_col: str, bitmap: np.ndarray | None) -> DataFrame:
    """The runs of all texts whose anchors are in ``bitmap``: id, start, windows, times, anchor and content.

    Equal runs in a row, as in a long stretch of spaces, are one row with their
    number in ``times``.
    """
    shared = None if bitmap is None else docs.sparkSession.sparkContext.broadcast(bitmap)
    schema = StructType([docs.schema[id_col], *(StructField(name, LongType()) for name in ("start", "windows", "times", "anchor", "content"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, before, data, offsets in _segments(batch.column(1)):
                starts, windows, _, anchors = window_runs(data, offsets)
                if shared is not None:
                    wanted = _marked(shared.value, anchors)
                    starts, windows, anchors = starts[wanted], windows[wanted], anchors[wanted]
                content = _digests(memoryview(data.tobytes()), starts, starts + windows + SPAN - 1)
                owner = np.searchsorted(offsets, starts, "right") - 1
                fresh = np.ones(len(starts), dtype=bool)
                fresh[1:] = (content[1:] != content[:-1]) | (starts[1:] != starts[:-1] + windows[:-1]) | (owner[1:] != owner[:-1])
                kept = np.flatnonzero(fresh)
                numbers = (before + starts[kept] - offsets[owner[kept]], windows[kept], np.diff(np.append(kept, len(starts))), anchors[kept], content[kept])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + owner[kept])), *map(pa.array, numbers)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(read, schema)


_VARIANTS = "anchor long, content long, copies long, place long, windows long, text binary"


def _variants(docs: DataFrame, text_col: str, bitmap: np.ndarray) -> DataFrame:
    """One copy of each different run whose anchor is in ``bitmap``, with its number of copies and the anchor's place in it."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in _segments(batch.column(0)):
                starts, windows, places, anchors = window_runs(data, offsets)
                wanted = _marked(shared.value, anchors)
                starts, windows, places, anchors = starts[wanted], windows[wanted], places[wanted], anchors[wanted]
                text, ends = memoryview(data.tobytes()), starts + windows + SPAN - 1
                content, first, copies = np.unique(_digests(text, starts, ends), return_index=True, return_counts=True)
                texts = [bytes(text[start:end]) for start, end in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                numbers = (anchors[first], content, copies, places[first], windows[first])
                yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.array(texts, pa.binary())], names=["anchor", "content", "copies", "place", "windows", "text"])

    return _distinct(docs.select(text_col).mapInArrow(read, _VARIANTS))


def _distinct(variants: DataFrame) -> DataFrame:
    firsts = [F.first(name).alias(name) for name in ("place", "windows", "text")]
    return variants.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), *firsts)


def _bitmap(hashes: DataFrame, name: str) -> np.ndarray:
    """A bit for each hash in the column ``name``; the more there are, the larger the bitmap, up to ``MOST_BITS`` bits."""
    size = min(MOST_BITS, max(1 << 18, 1 << (BITS_EACH * hashes.count()).bit_length()))
    place = F.col(name).bitwiseAND(F.lit(size - 1)) + 1
    found = np.zeros(size // 8, dtype=np.uint8)
    parts = hashes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"))
    for bucket, bits in parts.groupBy("bucket").agg(F.bitmap_construct_agg("position")).toLocalIterator():
        found[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


class BlindTrie:
    """Classes of equal strings.  Inner nodes know only where strings part, so finding a place needs one full comparison."""

    def __init__(self) -> None:
        self._root: list | None = None
        self.leaves: list[tuple[bytes, list[int]]] = []

    def _leaf(self, text: bytes, name: int) -> int:
        self.leaves.append((text, [name]))
        return len(self.leaves) - 1

    def add(self, text: bytes, name: int) -> None:
        """Put ``name`` to the strings equal to ``text``; all strings are of one length."""
        if self._root is None:
            self._root = [len(text), {b"": self._leaf(text, name)}]
            return
        node, path = self._root, []
        while isinstance(node, list):
            path.append(node)
            depth, children = node
            node = children.get(text[depth : depth + 1])
            if node is None:
                node = next(iter(children.values()))
        other = self.leaves[node]
        if other[0] == text:
            other[1].append(name)
            return
        apart = next(at for at in range(len(text)) if text[at] != other[0][at])
        above = None
        for inner in path:
            if inner[0] >= apart:
                break
            above = inner
        below = self._root if above is None else above[1].get(text[above[0] : above[0] + 1])
        if isinstance(below, list) and below[0] == apart:
            below[1][text[apart : apart + 1]] = self._leaf(text, name)
            return
        parted = [apart, {other[0][apart : apart + 1]: below, text[apart : apart + 1]: self._leaf(text, name)}]
        if above is None:
            self._root = parted
        else:
            above[1][text[above[0] : above[0] + 1]] = parted

    def classes(self) -> Iterator[list[int]]:
        """The names of equal strings, in the order of the strings."""
        waiting = [] if self._root is None else [self._root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, list):
                waiting += [node[1][letter] for letter in sorted(node[1], reverse=True)]
            else:
                yield self.leaves[node][1]


def _shallow_sorted(words: np.ndarray, begins: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of each group whose suffixes, from ``begins`` on, share their first ``SHALLOW`` bytes.

    Multikey quicksort, for all groups at once: each part is split in three by
    the next eight bytes of its middle row, and the rows equal to it go on to
    the bytes behind.  ``words`` holds the eight bytes from each place on.
    """
    rows, part, depth = np.arange(len(begins)), groups, np.zeros(len(begins), dtype=np.int64)
    while len(rows):
        firsts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        sizes = np.diff(np.append(firsts, len(rows)))
        keys = words[begins[rows] + depth]
        pivots = np.repeat(keys[firsts + sizes // 2], sizes)
        side = 3 * np.repeat(np.arange(len(firsts)), sizes) + (keys >= pivots) + (keys > pivots)
        order = np.argsort(side, kind="stable")
        rows, part, depth = rows[order], side[order], (depth + 8 * (keys == pivots))[order]
        company = np.bincount(part)[part] > 1  # what stands alone is done
        deep = company & (depth >= SHALLOW)
        if deep.any():
            yield from np.split(rows[deep], np.flatnonzero(np.diff(part[deep])) + 1)
        left = company & ~deep
        rows, part, depth = rows[left], part[left], depth[left]


def repeated_starts(texts: list[bytes], windows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which windows of ``SPAN`` bytes occur more than once among the texts of their group.

    Window k of text i begins at byte k and stands at ``sum(windows[:i]) + k``
    of the result.  Texts of one group are neighbours.
    """
    data = np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8)
    lengths = windows + SPAN - 1
    begins = np.repeat(np.cumsum(lengths) - lengths, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    words = data[:-7].astype(np.uint64)
    for place in range(1, 8):
        words = words << np.uint64(8) | data[place : len(data) - 7 + place]
    found = np.zeros(len(begins), dtype=bool)
    text = data.tobytes()
    for rows in _shallow_sorted(words, begins, np.repeat(groups, windows)):
        trie = BlindTrie()
        for row, begin in zip(rows.tolist(), begins[rows].tolist(), strict=True):
            trie.add(text[begin + SHALLOW : begin + SPAN], row)
        for same in trie.classes():
            if len(same) > 1:
                found[same] = True
    return found


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges (first, last) of repeated windows in each different run, from runs sorted by anchor."""
    waiting: pa.Table | None = None

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        anchors, windows, copies = (rows.column(name).to_numpy() for name in ("anchor", "windows", "copies"))
        found = repeated_starts(rows.column("text").to_pylist(), windows, np.cumsum(np.diff(anchors, prepend=anchors[:1]) != 0))
        found |= np.repeat(copies > 1, windows)
        owner = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(found)) - np.repeat(np.cumsum(windows) - windows, windows)
        before, after = np.append(False, found[:-1]) & (place > 0), np.append(found[1:], False) & (place < windows[owner] - 1)
        first, last = np.flatnonzero(found & ~before), np.flatnonzero(found & ~after)
        kept = rows.select(["anchor", "content"]).take(pa.array(owner[first])).combine_chunks()
        columns = [kept.column(0).combine_chunks(), kept.column(1).combine_chunks(), pa.array(place[first]), pa.array(place[last])]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "first", "last"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        anchors = waiting.column("anchor").to_numpy()
        complete = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if complete:
            yield ranges(waiting.slice(0, complete))
            waiting = waiting.slice(complete)
    if waiting is not None and len(waiting):
        yield ranges(waiting)


def _pieces(variants: DataFrame, width: int, by: str = "core", bitmap: np.ndarray | None = None, with_text: bool = False) -> DataFrame:
    """``variants`` cut where the distance to the anchor is a multiple of ``width``, if ``core`` or ``piece`` is in ``bitmap``.

    Each piece has the run's anchor, content and copies, its first window ``at``
    in the run, its windows, the hash of its core and its own, and perhaps the
    anchor's ``place`` in it and its text.
    """
    shared = None if bitmap is None else variants.sparkSession.sparkContext.broadcast(bitmap)
    names = ["anchor", "content", "copies", "at", "windows", "core", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1 << 12):
                batch = whole.slice(first, 1 << 12)
                places, windows = batch.column(3).to_numpy(), batch.column(4).to_numpy()
                lowest = places - windows + 1  # distances fall from window to window
                steps = places // width - lowest // width + 1
                owner = np.repeat(np.arange(len(batch)), steps)
                step = lowest[owner] // width + np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
                near, far = np.maximum(step * width, lowest[owner]), np.minimum(step * width + width - 1, places[owner])
                at, size = places[owner] - far, far - near + 1
                core_begin = places[owner] - step * width
                core_end = places[owner] - np.minimum(step * width + width - 1, SPAN - GRAM) + SPAN
                texts = [memoryview(text) for text in batch.column(5).to_pylist()]
                spots = zip(owner.tolist(), step.tolist(), core_begin.tolist(), core_end.tolist(), strict=True)
                core = np.fromiter((xxhash.xxh3_64_intdigest(texts[i][begin:end], seed) for i, seed, begin, end in spots), np.uint64, len(owner)).view(np.int64)
                spots = zip(owner.tolist(), at.tolist(), (at + size + SPAN - 1).tolist(), strict=True)
                piece = np.fromiter((xxhash.xxh3_64_intdigest(texts[i][begin:end]) for i, begin, end in spots), np.uint64, len(owner)).view(np.int64)
                kept = np.arange(len(owner)) if shared is None else np.flatnonzero(_marked(shared.value, core if by == "core" else piece))
                columns = [*(batch.column(i).take(pa.array(owner[kept])) for i in range(3)), *(pa.array(numbers[kept]) for numbers in (at, size, core, piece))]
                if with_text:
                    spots = zip(owner[kept].tolist(), at[kept].tolist(), (at + size + SPAN - 1)[kept].tolist(), strict=True)
                    columns += [pa.array((places[owner] - at)[kept]), pa.array([bytes(texts[i][begin:end]) for i, begin, end in spots], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "place", "text"][: len(columns)])

    schema = ", ".join(f"{name} long" for name in names) + (", place long, text binary" if with_text else "")
    return variants.select("anchor", "content", "copies", "place", "windows", "text").mapInArrow(cut, schema)


def _repeated_windows(variants: DataFrame, widths: tuple[int, ...] = PIECES) -> DataFrame:
    """Ranges (``first``, ``last``) of repeated windows for the ``anchor`` and ``content`` of different runs."""
    width, *finer = widths
    pieces = _pieces(variants, width).groupBy("core", "piece").agg(F.sum("copies").alias("copies"), F.first("windows").alias("windows"))
    pieces = written(pieces, "pieces")
    cores = pieces.groupBy("core").agg(F.count("*").alias("different"))
    mixed = written(cores.where("different > 1"), "mixed-cores")
    unclear = _pieces(variants, width, "core", _bitmap(mixed, "core"), with_text=True)
    unclear = written(_distinct(unclear.select(F.col("core").alias("anchor"), F.col("piece").alias("content"), "copies", "place", "windows", "text")), "unclear")
    most = mixed.agg(F.max("different")).first()[0] or 0
    if finer and most > SORTED_PIECES:
        found = _repeated_windows(unclear, tuple(finer))
    else:
        found = unclear.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_runs, "anchor long, content long, first long, last long")
    partly = found.select(F.col("anchor").alias("core"), F.col("content").alias("piece"), F.col("first").alias("begin"), F.col("last").alias("end"))
    wholly = pieces.where("copies > 1").select("core", "piece", F.lit(0).cast("long").alias("begin"), (F.col("windows") - 1).alias("end"))
    ranges = written(wholly.unionAll(partly).distinct(), "piece-ranges")
    places = _pieces(variants, width, "piece", _bitmap(ranges, "piece")).join(ranges, ["core", "piece"])
    # a run has a piece for every few windows at most, so its ranges are a short list
    by_run = places.groupBy("anchor", "content").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") + F.col("begin")).alias("first"), (F.col("at") + F.col("end")).alias("last")))).alias("ranges")
    )
    begins = F.filter("ranges", lambda own, i: F.coalesce(F.get("ranges", i - 1)["last"] + 1 < own["first"], F.lit(True)))
    ends = F.filter("ranges", lambda own, i: F.coalesce(own["last"] + 1 < F.get("ranges", i + 1)["first"], F.lit(True)))
    joined = by_run.select("anchor", "content", F.explode(F.arrays_zip(begins.alias("begin"), ends.alias("end"))).alias("range"))
    return joined.select("anchor", "content", F.col("range.begin.first").alias("first"), F.col("range.end.last").alias("last"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``spans``, an array of (begin, end) in bytes, for texts with repeated passages.

    Spans may touch or overlap.  Repeated rows repeat each other's text.  Rows
    without an id are compared but get no result; null and short texts repeat
    nothing.
    """
    counted = _runs(docs, id_col, text_col, None).groupBy("anchor")
    counted = counted.agg(F.sum("times").alias("runs"), F.min("content").alias("content"), F.max("content").alias("other"))
    repeated = written(counted.where("runs > 1").select("anchor", "content", (F.col("content") != F.col("other")).alias("mixed")), "anchors")
    variants = written(_variants(docs, text_col, _bitmap(repeated.where("mixed"), "anchor")), "variants")
    same = repeated.where("not mixed").select("anchor", "content", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    ranges = written(_repeated_windows(variants).unionAll(same), "ranges")
    places = _runs(docs, id_col, text_col, _bitmap(repeated, "anchor")).where(F.col(id_col).isNotNull()).join(ranges, ["anchor", "content"])
    # runs that follow each other are equal and so repeated as a whole
    last = (F.col("times") - 1) * F.col("windows") + F.coalesce("last", F.col("windows") - 1)
    span = F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + last + SPAN).alias("end"))
    return places.groupBy(id_col).agg(F.collect_set(span).alias("spans"))


def cut_text(text: Column, spans: Column) -> Column:
    """A struct of ``kept`` (the bytes of ``text`` outside all ``spans``), ``n_removed`` and ``n_spans`` (removed stretches)."""

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, stretches = [], [], []
        for text, own in zip(texts.cast(pa.binary()), spans, strict=True):
            data, parts, done, count = text.as_py() or b"", [], 0, 0
            for begin, end in sorted((span["begin"], span["end"]) for span in own.as_py() or ()):
                if begin > done or not count:
                    parts.append(data[done:begin])
                    count += 1
                done = max(done, end)
            parts.append(data[done:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            stretches.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())], names=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere from every document of ``folder``; digests of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = docs.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", cut_text(F.col("text"), F.col("spans")).alias("cut"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
