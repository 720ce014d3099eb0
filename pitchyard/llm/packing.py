"""Pack tokenised documents into as few training sequences as possible.

Bin completion: a sequence is begun with the largest piece left, and a branch
and bound search over the lengths that are left looks for the filling with the
least waste.  Going through lengths from large to small makes the first filling
found the best-fit one, which then prunes the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pitchyard.llm.tables import read_table, written

SEQUENCE_TOKENS = 4096
#: Ends every document.
END_ID = 1
#: Pieces packed together, on average.  Each group wastes less than one sequence.
GROUP_PIECES = 50_000
#: Tried lengths per sequence before the best filling so far is taken.
SEARCH_NODES = 400
#: Words whose ids a process remembers.
KNOWN_WORDS = 1_000_000


#: Latin letters, then ASCII punctuation but for apostrophes, which join word parts.
_PLAIN_WORD = re.compile(r"([A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]*)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Ids of whole texts from a lower-casing byte-level tokenizer that splits words from punctuation.

    Such a tokenizer never joins tokens over white space, so each different
    word is encoded once and remembered.  Plain words skip the tokenizer's
    normalisation and go straight to its vocabulary; all others take the whole
    way.  Ids come as packed 32-bit little-endian numbers.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallelism
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._letters = {ord(char): as_bytes(char.lower())[0][0] for char in map(chr, range(33, 256)) if _PLAIN_WORD.fullmatch(char)}

    def _part(self, part: str) -> bytes:
        if part not in self._parts:
            tokens = self._tokenizer.model.tokenize(part.translate(self._letters))
            self._parts[part] = array("I", [token.id for token in tokens]).tobytes()
        return self._parts[part]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, without special tokens around them."""
        if len(self._known) + len(self._parts) > KNOWN_WORDS:
            self._known.clear()
            self._parts = {"": b""}
        lists = [text.replace("\n", " ").split(" ") for text in texts]
        known, others = self._known, set()
        for words in lists:
            for word in words:
                if word not in known:
                    if plain := _PLAIN_WORD.fullmatch(word):
                        known[word] = self._part(plain[1]) + self._part(plain[2])
                    else:
                        others.add(word)
        others_found = self._tokenizer.encode_batch_fast(list(others), add_special_tokens=False)
        known.update(zip(others, (array("I", found.ids).tobytes() for found in others_found), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in lists]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise every row of ``docs`` and cut only what is longer than a sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` and, if asked for, the ``ids``.  A
    null text is empty and still has its end token.
    """
    width = 4 * SEQUENCE_TOKENS
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                texts = _tokenizers[tokenizer_path].encode([text or "" for text in batch.column(1).to_pylist()])
                rows = [(row, at, ids[at : at + width]) for row, text in enumerate(texts) for ids in [text + end] for at in range(0, len(ids), width)]
                columns = [
                    batch.column(0).take(pa.array([row for row, _, _ in rows], pa.int64())),
                    pa.array([at // width for _, at, _ in rows], pa.int32()),
                    pa.array([at // 4 for _, at, _ in rows], pa.int64()),
                    pa.array([len(ids) // 4 for _, _, ids in rows], pa.int64()),
                    pa.array([zlib.crc32(ids) for _, _, ids in rows], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(ids, dtype="<i4") for _, _, ids in rows], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType([docs.schema[id_col], StructField("piece", IntegerType()), *(StructField(name, LongType()) for name in ("start", "length", "ids_crc32"))])
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_filling(room: int, lengths: int, left: dict[int, int]) -> list[int]:
    """Lengths whose sum comes closest to ``room`` from below.

    ``lengths`` has a bit for every length that is left, ``left`` says how
    many of each.  Only fillings that nothing more fits into are compared, and
    a single larger piece is tried before smaller ones that it could replace.
    The search ends when nothing is wasted or ``SEARCH_NODES`` are used up.
    """
    best: list[int] = []
    waste, nodes = room, 0
    chosen: list[int] = []

    def can_fill(options: int, room: int, least: int) -> bool:
        """Whether the lengths in ``options`` may fill more than ``least`` of ``room``."""
        while options and least >= 0:
            length = options.bit_length() - 1
            options ^= 1 << length
            least -= length * min(left[length], room // length)
        return least < 0

    def search(room: int, most: int) -> None:
        nonlocal best, waste, nodes
        options = lengths & (2 << min(room, most)) - 1
        fits = False
        while options and waste and nodes < SEARCH_NODES:
            if not can_fill(options, room, room - waste):
                break  # what is left cannot fill more than the best so far
            length = options.bit_length() - 1
            options ^= 1 << length
            if chosen.count(length) == left[length]:
                continue
            fits = True
            nodes += 1
            chosen.append(length)
            search(room - length, length)
            chosen.pop()
        if not fits and room < waste:
            best, waste = chosen.copy(), room

    search(room, room)
    return best


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence and place in it for every piece, each at most ``capacity`` long."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    for piece, length in enumerate(lengths.tolist()):
        waiting[length].append(piece)
    left = {length: len(pieces) for length, pieces in waiting.items()}
    available = sum(1 << length for length in waiting)
    number = 0
    while available:
        largest, place = available.bit_length() - 1, 0
        left[largest] -= 1
        if not left[largest]:
            available ^= 1 << largest
        filling = best_filling(capacity - largest, available, left) if capacity > largest else []
        for length in filling:
            left[length] -= 1
            if not left[length]:
                available ^= 1 << length
        for length in (largest, *filling):
            piece = waiting[length].pop()
            sequence[piece], offset[piece] = number, place
            place += length
        number += 1
    return sequence, offset


def packed_pieces(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    Pieces are dealt at random to groups that are packed side by side.  Their
    number grows with the table, so no task gets more than a fixed amount.
    The place of a written row is part of the draw, since ids may be missing or
    repeated.
    """
    pieces = written(pieces, "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy())
        group = rows.pop("packing_group").iloc[0]
        return rows.assign(sequence_id=sequence * groups + group, offset=offset)

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(id_col, "piece", "_metadata.file_name", "_metadata.row_index"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(pack_group, schema)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text); the tokenizer is by default that of ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(token_pieces(docs, path))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents of ``folder`` goes in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
