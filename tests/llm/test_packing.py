"""Token ids, cuts and sequences."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchyard.llm import packing
from pitchyard.llm.packing import SEQUENCE_TOKENS, WordTokenizer, pack, packed_pieces, packed_sequences, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["It's a TEST, isn't it?", "áb  <|endoftext|> x\x1cy 'S 12%% q|r", "Ça\tÜber\r\nstraße...", "İI ΣΑΣ 你好", "", "a<|startoftext|>b don't", "x" * 3000]


def test_ids_equal_the_tokenizer():
    whole = Tokenizer.from_file(PATH)
    found = WordTokenizer(PATH).encode(ODD + ODD)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(text, add_special_tokens=False).ids for text in ODD + ODD]


def test_sequences_are_full_and_whole():
    numbers = random.Random(12)
    for capacity, lengths in [(10, [6, 5, 5, 4]), (10, [7, 4, 3, 3, 3]), (SEQUENCE_TOKENS, [numbers.randint(1, 3000) for _ in range(3000)]), (5, []), (5, [5, 5, 5])]:
        sequence, offset = pack(np.array(lengths, dtype=np.int64), capacity)
        places = sorted(zip(sequence.tolist(), offset.tolist(), lengths, strict=True))
        end = {}
        for number, place, length in places:
            assert place == end.get(number, 0)
            end[number] = place + length
        assert all(total <= capacity for total in end.values())
        least = -(-sum(lengths) // capacity)
        assert len(end) <= (least if len(lengths) < 10 else 1.01 * least)


def test_the_smallest_length_is_tried_too():
    sequence, _ = pack(np.array([1600, 1300, 1300, 1300, 1248, 1248]))
    assert len(set(sequence.tolist())) == 2


def test_documents_come_back_from_their_sequences(spark):
    rows = [(1, "word " * 9000), (2, None), (3, ""), (4, ODD[0]), (4, ODD[0]), (None, "no id"), (5, "a " * (SEQUENCE_TOKENS - 1))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, piece int")
    placed = packed_pieces(token_pieces(docs, PATH, with_ids=True)).persist()
    sequences = {row["sequence_id"]: row["ids"] for row in packed_sequences(placed).collect()}
    whole = Tokenizer.from_file(PATH)
    expected = []
    for i, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(str(i), n, n * SEQUENCE_TOKENS, ids[at : at + SEQUENCE_TOKENS]) for n, at in enumerate(range(0, len(ids), SEQUENCE_TOKENS))]
    found = []
    for row in placed.collect():
        ids = sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        found.append((str(row["doc_id"]), row["piece"], row["start"], ids))
    assert sorted(found) == sorted(expected)
    assert len(sequences) == -(-sum(len(ids) for *_, ids in expected) // SEQUENCE_TOKENS)
    assert packed_pieces(token_pieces(docs.where(F.lit(False)), PATH)).count() == 0


def test_rows_without_an_id_are_dealt_to_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.createDataFrame([(None, "short")] * 450, "doc_id long, text string")
    placed = packed_pieces(token_pieces(docs, PATH)).collect()
    assert len(placed) == 450
    assert {row["sequence_id"] % 5 for row in placed} == set(range(5))
