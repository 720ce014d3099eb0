"""Toxicity, quality and language models on small corpora made up for the tests."""

import random

from pitchyard.llm.language import predicted_language, train_language_model
from pitchyard.llm.quality import document_quality, quality_of, train_quality
from pitchyard.llm.toxicity import expected_severity, model_for, reject_toxic

SOME = [f"{a}{b}" for a in ("ran", "tol", "mis", "ver", "sal", "den") for b in ("o", "el", "ing", "ast", "er", "um")]


def sentence(numbers, words, length=30):
    return " ".join(numbers.choices(words, k=length)) + "."


def test_severity_rises_with_insults_and_clean_texts_stay(spark):
    # The insults are invented words.
    numbers, insults = random.Random(2), ["grolk", "snivvel", "yobbat", "dreg"]
    rows = []
    for i in range(600):
        count = numbers.choice([2, 3, 6]) if i % 4 == 0 else 0
        rows.append((i, " ".join([sentence(numbers, SOME), *numbers.sample(insults * 2, count), sentence(numbers, SOME)]), int(count > 0)))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(900, None, None), (901, "", 0.0), (None, "so grolk and snivvel", 0.0), (902, sentence(numbers, SOME, 50_000), 0.0)], "doc_id long, text string, severity double")
    labels = spark.createDataFrame([(i, bad) for i, _, bad in rows if i < 400] + [(900, 1), (950, None), (None, 1)], "doc_id long, toxic int")
    kept = reject_toxic(docs, labels)
    assert kept.columns == docs.columns
    found = {row["doc_id"] for row in kept.collect()}
    clean = {i for i, _, bad in rows if not bad} | {900, 901, 902}
    assert found == clean
    model = model_for(docs, labels)
    texts = spark.createDataFrame([("ran tolel",), ("grolk",), ("grolk snivvel yobbat dreg",)], "text string")
    mild = [row[0] for row in texts.select(expected_severity(model, texts["text"])).collect()]
    assert mild[0] < mild[1] < mild[2] <= 3
    assert reject_toxic(docs, labels.limit(0)).count() == docs.count()
    assert reject_toxic(docs.limit(0), labels).count() == 0


def test_quality_model_tells_junk_from_text(spark, tmp_path):
    numbers = random.Random(4)
    rows = [(i, sentence(numbers, [f"{w}%%%" for w in SOME] if i % 3 == 0 else SOME), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(700, None), (701, ""), (702, sentence(numbers, SOME, 40_000))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i < 400] + [(700, 1), (701, None)], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    judged = {row["doc_id"]: row for row in document_quality(spark, str(tmp_path)).collect()}
    assert all(judged[i]["kept"] == bool(good) for i, _, good in rows)
    assert judged[700]["base_failed"] and judged[701]["base_failed"] and not judged[700]["kept"]
    untaught = train_quality(docs, labels.limit(0))
    assert docs.select(quality_of(untaught, docs["text"])["probability"].alias("p")).where("p < 0.99").count() == 0


def test_languages_of_held_out_texts(spark):
    numbers = random.Random(6)
    kinds = {"aa": SOME, "bb": [w[::-1] for w in SOME], "cc": [w.replace("e", "é").replace("o", "ß") + "ç" for w in SOME]}
    rows = [(i, sentence(numbers, kinds[kind], 12), kind) for i in range(300) for kind in [numbers.choice(list(kinds))]]
    model = train_language_model(spark.createDataFrame([*rows[:150], (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(None, "und"), ("", "und"), ("12 % 3", "und"), (sentence(numbers, kinds["bb"], 30_000), "bb")]
    texts = spark.createDataFrame([(t, kind) for _, t, kind in rows[150:]] + odd, "text string, lang string")
    found = texts.select("lang", predicted_language(model, texts["text"]).alias("found")).collect()
    assert all(row["lang"] == row["found"]["language"] and 0 <= row["found"]["score"] <= 1 for row in found)
    nothing = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {row[0] for row in texts.select(predicted_language(nothing, texts["text"])["language"]).collect()} == {"und"}
