"""Toxicity, quality and language on made-up texts, scored where the models did not learn."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orderpulse.llm import language, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " 123 !!"), (None, "a row without an id"), (9004, "long " * 50_000)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words stand in for insults; poor texts are full of symbols."""
    draw, rows, labels = random.Random(8), [], []
    for i in range(600):
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        text = [f"{draw.choice(['ba', 'ko', 'li'])}{draw.choice(['ma', 'ne', 'ru'])}{draw.choice(['s', 'n', ''])}" for _ in range(40)]
        if toxic:
            text[10:10] = ["grobzak", "vilgrob"]
        if not good:
            text[::3] = ["###|"] * len(text[::3])
        rows.append((i, " ".join(text)))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows + ODD], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([*labels, (None, 1, 1), (1, None, None), (0, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("train, score, label", [
    (toxicity.train_toxicity, toxicity.score_toxicity, "toxic"), (quality.train_quality, quality.score_quality, "quality"),
])
def test_held_out_texts_are_told_apart(labelled, train, score, label):
    docs, labels = labelled
    scored = score(docs, train(docs, labels.where("doc_id % 5 > 0")))
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = scored.join(labels.where(f"doc_id % 5 = 0 and {label} is not null").dropDuplicates(["doc_id"]), "doc_id").collect()
    assert sum((r.score >= 0.5) == r[label] for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("train, score", [(toxicity.train_toxicity, toxicity.score_toxicity), (quality.train_quality, quality.score_quality)])
def test_without_labels_all_score_one_half(labelled, train, score):
    docs, labels = labelled
    model = train(docs, labels.limit(0))
    assert {round(r.score, 6) for r in score(docs.limit(5), model).collect()} == {0.5}
    assert score(docs.limit(0), model).count() == 0


def test_languages_and_their_spans(spark):
    draw = random.Random(6)
    letters = {"aa": "aeklmn", "bb": "ouprst", "ru": "абвгдежз"}
    text = {k: lambda n, v=v: " ".join("".join(draw.choices(v, k=draw.randrange(2, 8))) for _ in range(n)) for k, v in letters.items()}
    rows = [(i, text[k](40), k) for i in range(300) for k in [list(letters)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id % 5 > 0"))
    mixed = (1000, text["aa"](30) + " " + text["bb"](60), None)
    more = spark.createDataFrame([*rows, mixed, *((i, t, None) for i, t in ODD)], docs.schema)
    found = {r.doc_id: r for r in language.identify_languages(more, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0)
    assert [found[i].lang_pred for i in (9001, 9002, 9003)] == [language.UNDETERMINED] * 3
    first, second = found[1000].spans
    assert (first.lang, second.lang, found[1000].lang_pred) == ("aa", "bb", "bb") and abs(second.first_word - 30) <= 2
    nothing = language.train_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs.limit(3), nothing).collect()} == {language.UNDETERMINED}


def test_punctuation_does_not_decide_the_language(spark):
    """Made-up words: one language is printed with curly quotes and dashes, the other is typed."""
    draw = random.Random(7)
    word = {k: lambda v=v: "".join(draw.choices(v, k=draw.randrange(3, 8))) for k, v in {"typed": "aeklmn", "printed": "aeouprst"}.items()}
    plain = [" ".join(f"{word['typed']()}'{word['typed']()}" for _ in range(30)) for _ in range(200)]
    curly = [" ".join(f"“{word['printed']()}’{word['printed']()}” –" for _ in range(30)) for _ in range(200)]
    rows = [(i, t, "typed") for i, t in enumerate(plain)] + [(i, t, "printed") for i, t in enumerate(curly)]
    schema = "doc_id long, text string, lang string"
    model = language.train_languages(spark.createDataFrame(rows, schema))
    swapped = [(0, "“" + plain[0].replace("'", "’").replace(" ", "” – “") + "”", None), (1, curly[0].translate({0x201C: None, 0x201D: None, 0x2013: "-", 0x2019: "'"}), None)]
    found = language.identify_languages(spark.createDataFrame(swapped, schema), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["typed", "printed"] and all(r.score > 0.9 for r in found)


def test_spelling_keeps_letters_only():
    words = language.spelling(pa.array(["“l’eau”,", "don't", "12:30", "", "a–b", "дом."]))
    assert words.to_pylist() == ["l'eau", "don't", "", "", "a'b", "дом"]
    assert [language.SCRIPTS[k] for k in language.word_scripts(words)] == ["latin"] * 5 + ["cyrillic"]
