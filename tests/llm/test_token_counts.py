"""Token counts against a plain search over all segmentations."""

import os
import random

from pitchyard.llm import token_counts
from pitchyard.llm.token_counts import UnigramCounter, token_count, unigram_scores


def plain_count(word, scores):
    low, best = min(scores.values()) - 10, [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        choices = [(best[end - 1][0] + size * low, -1, best[end - 1][1] + size)]
        choices += [(best[s][0] + scores[word[s:end]], end - s, best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        score, _, count = max(choices)
        best.append((score, count))
    return best[-1][1]


def test_counts_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_NODES", 300)  # starts over now and then
    numbers = random.Random(13)
    scores = {"".join(numbers.choices("abc", k=numbers.randint(1, 4))): -numbers.random() * 9 for _ in range(40)}
    counter = UnigramCounter(scores)
    for _ in range(1500):
        word = "".join(numbers.choices("abcdé", k=numbers.randrange(12)))
        assert counter.count(word) == (plain_count(token_counts.SPACE + word, scores) if word else 0)


def test_search_stops_where_no_longer_piece_ends():
    class Asked(dict):
        times = 0

        def get(self, key):
            self.times += 1
            return super().get(key)

    counter = UnigramCounter({"a": -1.0, "b": -1.0, "c" * 50: -1.0})
    counter._endings = Asked(counter._endings)
    assert counter.count("ab" * 40) == 83  # the space before the word costs its three bytes
    assert counter._endings.times <= 2 * 81


def test_counts_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = unigram_scores(path)
    texts = ["the theory of the thing", None, "", " \n", "日本 naïve", "long " * 70_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = [sum(plain_count(token_counts.SPACE + w, scores) for w in (t or "").split()) if len(t or "") < 99 else 70_000 for t in texts]
    assert [row[0] for row in rows.select(token_count(rows["text"], path)).collect()] == expected
