"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

Different words with a common beginning share the work for it: words are put
into a trie whose nodes hold the score and length of the best segmentation of
the text up to there, computed once when a node is made.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitchyard.llm.tables import read_table

SPACE = "▁"
#: Nodes and words that a process holds before it starts over.
KNOWN_NODES = 1_000_000


def unigram_scores(model_path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, by Zipf's law over their ranks.

    The vocabulary lists merged pieces from common to rare and single
    characters behind them.  Control, unknown and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(plain, 1)}


@dataclass(slots=True)
class _Node:
    score: float
    tokens: int
    next: dict[str, _Node] = field(default_factory=dict)


class UnigramCounter:
    """Numbers of tokens in the likeliest segmentation of words.

    A character that no piece covers costs one token for each of its UTF-8
    bytes.  Among equally likely segmentations the one with the longest last
    token counts.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        # every ending of a piece, so that a search backwards stops where no longer piece can end; those that are no pieces never win
        self._endings = {piece[start:]: -math.inf for piece in scores for start in range(len(piece))} | scores
        self._byte = min(scores.values(), default=0.0) - 10
        self._start_over()

    def _start_over(self) -> None:
        self._root = _Node(0.0, 0)
        self._nodes = 0
        self._words: dict[str, int] = {}

    def _grown(self, path: list[_Node], word: str, end: int) -> _Node:
        """The node for ``word[:end]``, from the nodes of all shorter beginnings."""
        char = word[end - 1]
        size = 1 if char.isascii() else len(char.encode("utf-8", "replace"))
        score, tokens = path[end - 1].score + size * self._byte, path[end - 1].tokens + size
        endings = self._endings
        for start in range(end - 1, -1, -1):
            piece = endings.get(word[start:end])
            if piece is None:
                break
            if path[start].score + piece >= score:
                score, tokens = path[start].score + piece, path[start].tokens + 1
        return _Node(score, tokens)

    def _tokens(self, word: str) -> int:
        """Number of tokens of ``word``, whose nodes are made where no earlier word has made them."""
        node, path = self._root, [self._root]
        for end, char in enumerate(word, 1):
            child = node.next.get(char)
            if child is None:
                child = node.next[char] = self._grown(path, word, end)
                self._nodes += 1
            node = child
            path.append(node)
        return node.tokens

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``, each word counting the space before it."""
        if self._nodes + len(self._words) > KNOWN_NODES:
            self._start_over()
        known, words = self._words, (text or "").split()
        for word in set(words).difference(known):
            known[word] = self._tokens(SPACE + word)
        return sum(map(known.__getitem__, words))


_counters: dict[str, UnigramCounter] = {}


def token_count(text: Column, model_path: str) -> Column:
    """Number of unigram tokens of ``text``; null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if model_path not in _counters:
            _counters[model_path] = UnigramCounter(unigram_scores(model_path))
        counter = _counters[model_path]
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document of ``folder`` with the 32k vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return read_table(spark, folder, "documents").select("doc_id", token_count(F.col("text"), path).alias("n_tokens"))
