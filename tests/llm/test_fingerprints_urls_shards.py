"""Fingerprints, URL verdicts and shards on small made-up rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from orderpulse.llm import fingerprints, sharding, url_filter


def test_anchors_depend_on_their_own_words_only(spark):
    text = " ".join(f"w{i}" for i in range(300))
    edited = text.replace("w150 ", "other ")
    rows = [(0, text), (1, edited), (2, text + " more"), (3, None), (4, ""), (5, "two words"), (6, " ".join(f"v{i}" for i in range(300))), (7, text)]
    sketched = spark.createDataFrame(rows, "doc_id long, text string").withColumn("sketch", fingerprints.sketch(F.col("text")))
    first = sketched.where("doc_id = 0").select(F.col("sketch").alias("first"))
    near = {r.doc_id: r for r in sketched.join(first).select("doc_id", fingerprints.likeness(F.col("sketch"), F.col("first")).alias("near"), fingerprints.fingerprint(F.col("sketch")).alias("print")).collect()}
    assert near[0].near == near[7].near == 1 and near[0].print == near[7].print
    assert near[1].near > 0.9 and near[2].near > 0.9 and near[6].near < 0.1 and near[3].print == near[4].print != near[5].print


def test_long_texts_show_single_edits_and_changed_order(spark):
    words = [f"w{i}" for i in range(20_000)]
    third = len(words) // 3
    edited = [[*words[:k], "other", *words[k + 1 :]] for k in range(1000, 20_000, 4000)]
    swapped = words[third : 2 * third] + words[:third] + words[2 * third :]
    rows = [(i, " ".join(w)) for i, w in enumerate([words, swapped, *edited])]
    sketched = spark.createDataFrame(rows, "doc_id int, text string").select("doc_id", fingerprints.sketch(F.col("text")).alias("sketch")).cache()
    first = sketched.where("doc_id = 0").select(F.col("sketch").alias("first"))
    found = sketched.join(first).select("doc_id", fingerprints.likeness(F.col("sketch"), F.col("first")).alias("near"), fingerprints.fingerprint(F.col("sketch")).alias("print")).orderBy("doc_id").collect()
    assert len({r.print for r in found}) == len(rows)
    assert found[0].near == 1 and 0.6 < found[1].near < 0.7 and all(0.99 < r.near < 1 for r in found[2:])


def test_syncmers_equal_a_search_of_every_run(spark):
    hashes = [(i * 7919) % 1009 for i in range(60)]
    frame = spark.createDataFrame([(hashes,)], "h array<int>")
    chosen = frame.select(fingerprints.anchors(F.col("h")).alias("a")).first().a
    inner = [r.x for r in spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(hashes, hashes[1:]))], "i int, a int, b int").orderBy("i").select(F.hash("a", "b").alias("x")).collect()]
    assert [a is not None for a in chosen] == [min(run) in (run[0], run[-1]) for run in (inner[i : i + 4] for i in range(len(hashes) - 4))]


def test_rules_and_templates_decide_urls(spark):
    rules = [("bad.example/", "block"), ("bad.example/ok/", "allow"), ("mix.example/ads/", "block")]
    urls = ["http://BAD.example/x", "https://sub.bad.example/ok/1?q", "http://notbad.example/x", "no scheme", None, "", "http://bad.example", "http://bad.example/ok/2", "http://bad.example/ok/2"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert found[0] == ("bad.example", "/x", "bad.example/", "block")
    assert found[1] == ("sub.bad.example", "/ok/1", "bad.example/ok/", "allow")
    assert found[2] == ("notbad.example", "/x", None, "allow")
    assert found[3] == found[4] == found[5] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_templates_with_blocked_pages_are_rejected(spark):
    rows = [("h", ["ads", "*"], 30, 30), ("h", ["news", "*"], 30, 0), ("h", ["new", "*"], 0, 0)]
    found = url_filter.rejected_templates(spark.createDataFrame(rows, "host string, template array<string>, labelled long, blocked long"))
    assert [r.template for r in found.collect()] == [["ads", "*"]]


def test_unlabelled_branches_join_siblings_of_the_same_shape(spark):
    """Made-up sites: ``/de`` and ``/fr`` have rules, on one site only ``/de``; ``/about`` is built differently."""
    paths = [f"/{lang}/{k}" for lang in ("de", "fr", "en") for k in range(30)] + [f"/about/team/{k}/photo" for k in range(30)]
    urls = [f"http://{host}.example{path}" for host in ("bad", "good", "single") for path in paths]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("bad.example/de/", "block"), ("bad.example/fr/", "block"), ("good.example/de/", "allow"), ("single.example/de/", "block")]
    found = url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert {(r.host, r.path.split("/")[1], r.rule) for r in found} == {
        ("bad.example", "de", "bad.example/de/"), ("bad.example", "fr", "bad.example/fr/"), ("bad.example", "en", None), ("single.example", "de", "single.example/de/")
    }
    assert len(found) == 120


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_GROUPS", 50)
    monkeypatch.setattr(sharding, "SLOT_ROWS", 7)
    rows = [(i, "x" * (i * 37 % 211) + str(i // 2)) for i in range(400)] + [(None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, shard int")
    found = sharding.shard_by_bytes(docs, 6).collect()
    assert len(found) == len(rows)
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert set(size) == set(range(6)) and max(size.values()) - min(size.values()) <= 0.01 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert sharding.shard_by_bytes(docs.limit(0), 6).count() == 0


def test_templates_follow_paths_to_their_end(spark):
    rows = [("h", "/a/b/c/d/e/f/g/h/x", 1), ("h", "/a/b/c/d/e/f/g/i/12/z/7.html", 1), ("h", "/" + "/".join("k" * 400), 1), ("h", "", 1)]
    found = {r.path: r.template for r in url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, urls long")).collect()}
    assert found == {rows[0][1]: [*"abcdefghx"], rows[1][1]: [*"abcdefgi", "*", "z", "*"], rows[2][1]: ["k"] * 400, "": []}
