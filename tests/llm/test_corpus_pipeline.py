"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orderpulse.llm import language


def test_documents_in_several_known_languages_stay_and_unknown_ones_go(spark):
    """Each made-up language spells its words with letters of its own."""
    draw = random.Random(5)

    def text(letters: str, words: int) -> str:
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))

    spelled = {"aa": "abcd", "bb": "efgh", "cc": "ijkl"}
    rows = [(i, text(spelled[lang], 200), lang) for i, lang in enumerate([*spelled] * 10)]
    mixed = " ".join([text("abcd", 40), text("efgh", 30), text("ijkl", 30)])
    rows += [(100, mixed, None), (101, text("uvwx", 100), None), (102, "12 34", None), (103, None, None), (104, text("abcd", 30) + " " + text("жзик", 70), None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(30), 100]


def test_the_language_of_a_text_is_the_identified_one(spark):
    """Made-up words of two languages; the stage and the table of languages agree on every text."""
    rows = [(i, " ".join([word] * (20 + i)), lang) for i, (word, lang) in enumerate([("abcab", "aa"), ("efghe", "bb")] * 5)]
    rows += [(20, "abcab " * 30 + "efghe " * 60, None), (21, "12 34", None), (22, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    found = docs.select("doc_id", language.language_of(spark, model, F.col("text")).alias("f")).select("doc_id", "f.lang_pred", "f.score", "f.known")
    table = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert {r.doc_id: (r.lang_pred, r.score) for r in found.collect()} == table
    assert table[20][0] == "bb" and {r.doc_id for r in found.where("known = 1").collect()} == {*range(10), 20}


def test_stages_drop_the_right_documents_when_scans_are_split_differently(spark, tmp_path):
    """The given documents are dealt to tasks in another way each time they are read."""
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1000 + i, text) for i, text in enumerate(texts[:100])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(16).write.parquet(str(tmp_path / "docs"))
    spark.createDataFrame([(1, texts[299])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "docs"))

    def read_with(partitions: int, stage):
        spark.conf.set("spark.sql.files.minPartitionNum", partitions)
        kept = stage(spark, docs, str(tmp_path))
        spark.conf.set("spark.sql.files.minPartitionNum", 17 - partitions)
        return kept.select("doc_id", F.md5("text")).collect()

    try:
        for partitions in (1, 16):
            one_each = read_with(partitions, corpus_pipeline.keep_one_of_each_group)
            assert len(one_each) == len({r[1] for r in one_each}) == 300
            clean = read_with(partitions, corpus_pipeline.remove_benchmark_leaks)
            assert {r[0] for r in rows} - {r[0] for r in clean} == {299}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
