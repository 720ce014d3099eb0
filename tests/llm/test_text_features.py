"""Vectorised words, lines and n-grams against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from pitchyard.llm.quality import text_counts
from pitchyard.llm.text_features import code_points, hashed_grams, hashed_words, text_slices

TEXTS = ["One two,  two", None, "", "x", "Été à\nÉté à", "tail", "😀 ok", " \n\t ", "a b c d e f a b c d e", "l\nl\n\n l\nl", "#x | y & z"]


def test_words_stay_within_texts():
    words = []
    for data, offsets in text_slices(pa.array(TEXTS), limit=10):
        starts, hashes = hashed_words(data, offsets)
        for start, mark in zip(starts, hashes, strict=True):
            end = offsets[np.searchsorted(offsets, start, "right")]
            word = re.match(rb"[0-9A-Za-z\x80-\xff]+", data[start:end].tobytes())[0]
            words.append((word.lower(), int(mark)))
    expected = [w.lower() for t in TEXTS for w in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (t or "").encode())]
    assert [word for word, _ in words] == expected
    assert len(set(words)) == len(set(expected)) == len({mark for _, mark in words})


def test_grams_stay_within_texts():
    (data, offsets), = text_slices(pa.array(TEXTS))
    points, ends = code_points(data, offsets)
    assert np.diff(ends).tolist() == [len(t or "") for t in TEXTS]
    for size in (1, 2, 3):
        _, hashes = hashed_grams(points, ends, size)
        expected = [t.lower()[i : i + size] for t in TEXTS if t for i in range(len(t) - size + 1)]
        assert len(hashes) == len(expected)
        assert len(set(hashes.tolist())) == len(set(expected))


def test_counts_equal_plain_counts():
    texts = [*TEXTS, "again and again and again and again " * 3, "w " * 50_000, "one two three four five\none two three four five\nsix"]
    blocks = ["a " * 512, "b " * 512, "c " * 512]  # lines of equal blocks in another order are not equal
    texts.append("\n".join("".join(blocks[i] for i in order) for order in ((0, 1), (1, 0), (0, 1, 2, 1), (1, 0, 1, 2), (0, 1), (1, 1, 1), (0, 2, 0))))
    found = text_counts(pa.array(texts))
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[name][row]) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
