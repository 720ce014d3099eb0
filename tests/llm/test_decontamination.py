"""Benchmark passages in small documents."""

import random

from pitchyard.llm.decontamination import drop_contaminated, leaked_items, simhash_of, weighted_similarity


def test_passages_are_found_and_others_stay(spark):
    numbers = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(numbers.choices(words, k=size)) for size in (8, 20, 60, 60, 3, 1)] + [None, "", "Same same same same same same same"]

    def around(text):
        return " ".join([*numbers.choices(words, k=40), text, *numbers.choices(words, k=40)])

    edited = items[2].split()
    edited[25] = "other"
    half = " ".join(items[3].split()[:30])
    rows = [
        (0, around(items[0].upper())), (1, items[1].replace(" ", " \n")), (2, around(" ".join(edited))), (3, around(half)), (4, around(items[4])),
        (5, around("plain")), (6, None), (7, ""), (8, around(items[8])), (9, around("same same same")), (1, items[1]), (10, "long " * 60_000 + items[1]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(0, items[0])], "item_id int, text string")
    single = {i for i, t in rows if t and items[5] in t.lower().split()}
    found = {(row["doc_id"], row["item_id"]) for row in leaked_items(docs, table).collect()}
    assert {pair for pair in found if pair[1] != 5} == {(0, 0), (1, 1), (2, 2), (4, 4), (8, 8), (10, 1)}
    assert {doc for doc, item in found if item == 5} == single
    kept = drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {3, 5, 6, 7, 9} - single
    assert leaked_items(docs, table.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), table).count() == 0


def test_items_may_share_an_id_or_have_none(spark):
    numbers = random.Random(12)
    texts = [" ".join(f"w{numbers.randrange(3000)}" for _ in range(46)) for _ in range(40)]
    items = spark.createDataFrame([(0 if i < 20 else None, text) for i, text in enumerate(texts)], "item_id int, text string")
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in enumerate([*texts, "clean"])], "doc_id long, text string")
    assert [row["doc_id"] for row in drop_contaminated(docs, items).collect()] == [40]


def test_similarity_weighs_repeats(spark):
    rows = spark.createDataFrame([([1, 1, 2], [1, 2, 2, 3])], "a array<long>, b array<long>")
    assert rows.select(weighted_similarity(rows["a"], rows["b"])).first()[0] == 2 / 5


def test_simhash_is_the_majority_of_bits(spark):
    rows = spark.createDataFrame([(["a", "b", "c"],)], "words array<string>")
    marks = [row[0] for row in rows.selectExpr("explode(transform(words, w -> xxhash64(w)))").collect()]
    expected = sum(1 << bit for bit in range(64) if sum(m >> bit & 1 for m in marks) > 1)
    assert rows.select(simhash_of(rows["words"])).first()[0] % (1 << 64) == expected
