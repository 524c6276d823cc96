"""Search, filter, scoring, mixing and sharding jobs on small tables. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from daypulse.llm import decontamination, licenses, mixing, qualityclassifier, qualityrules, sharding, urlfilter

DOCS = "doc_id long, text string, source string, lang string, shard string"


def test_benchmark_text_in_one_or_many_passes(spark):
    item = "what is the capital city of the small island state in the south"
    docs = spark.createDataFrame([(1, f"So: {item.upper()}!", "a", "en", ""), (2, "clean text", None, None, None), (3, None, None, None, None), (4, "x tiny-item x", "", "", "")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, "Tiny item"), (8, "tiny ITEM"), (9, None), (None, "clean")], "item_id int, text string")
    for size in (1 << 20, 20):
        got = {r.doc_id: (r.n_words, r.hits, r.items) for r in decontamination.find_benchmark_text(docs, benchmark, pass_bytes=size).collect()}
        assert got == {1: (14, list(range(1, 14)), ["7"]), 2: (2, [0], []), 3: (0, [], []), 4: (4, [1, 2], ["8"])}


def test_url_rules(spark):
    urls = ["https://A.Example.org/en/1?x", "http://example.org/en/2", "x://org/", "http://notorg/", "http://a.com/b.org/", "http://a.com/de/é", None, "no url", "http://org"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert got[0] == ("a.example.org", "/en/1", "example.org/en/1", "block")
    assert [got[n][2:] for n in range(1, 9)] == [
        ("org/", "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_wildcards_stay_within_a_label_path():
    automaton = urlfilter.GlobAutomaton(["*.a/*x", "b" * 70])
    assert automaton.matches([b".q.a/yyx", b".a/y/x", b"b" * 70, b"b" * 69, b""]).tolist() == [[True, False], [False, False], [False, True], [False, False], [False, False]]


def documents(spark, n=400):
    rng = random.Random(3)
    words = [f"word{k}" for k in range(300)]
    rows = []
    for d in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 200)))
        if d % 4 == 0:
            text = " ".join(w + "$$%" for w in text.split())
        rows.append((d, text, f"s{0 if d % 3 else d % 7}", "en", "x"))
    return spark.createDataFrame([*rows, (n, None, None, None, None), (n + 1, "", None, None, None)], DOCS)


def test_quality_classifier_on_held_out_labels(spark):
    docs = documents(spark)
    labels = docs.where("doc_id % 2 = 0 or doc_id % 3 = 0").where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    got = {r.doc_id: r.kept for r in qualityclassifier.score_quality(docs, labels).collect()}
    assert len(got) == 402 and sum(got[d] == (d % 4 != 0) for d in range(300, 400)) >= 95
    assert qualityclassifier.score_quality(docs, labels.limit(0)).where("kept and score is null").count() == 402


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark)
    rows = sharding.placed(sharding.shard_keys(docs), shards=8).collect()
    assert len(rows) == 402
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 8) <= 2 * max(r["size"] for r in rows)
    assert sharding.placed(sharding.shard_keys(docs.limit(0))).count() == 0
    assert sharding.shard_documents(docs, F.struct(F.col("doc_id").alias("a")), 8).select("shard").distinct().count() == 8


def test_mix_keeps_to_the_weights(spark):
    pace = mixing.Pace([5_000, 3_000, 2_000], [50, 30, 20])
    lanes = np.array([r.number for r in mixing.placed(spark, pace).orderBy("slot").collect()])
    for lane, share in enumerate((0.5, 0.3, 0.2)):
        assert np.abs(np.cumsum(lanes == lane) - share * np.arange(1, 10_001)).max() < 1
    rows = mixing.mix_sources(documents(spark), block_bytes=2_000).collect()
    assert len(rows) == 402
    assert len({(r.lane, r.block) for r in rows}) == len({r.slot for r in rows})
    assert mixing.mix_sources(documents(spark).limit(0)).count() == 0


def test_mix_does_not_drift_over_many_periods(spark):
    for blocks, weights in (([30_000] + [150] * 200, [0.5] + [0.0025] * 200), ([20_000] + [2_000] * 20, [1 / 3] + [1 / 30] * 20), ([9_000, 500, 7_001], [0.61, 0.2, 0.19])):
        pace = mixing.Pace(blocks, weights)
        rows = mixing.placed(spark, pace).orderBy("slot").collect()
        assert [r.slot for r in rows] == list(range(pace.total))
        lanes, places = np.array([r.number for r in rows]), np.array([r.place for r in rows])
        for lane, n in enumerate(blocks):
            assert places[lanes == lane].tolist() == list(range(n))
        done = np.zeros(len(blocks) + 1)
        for slot, lane in enumerate(lanes.tolist()):
            done[lane] += 1
            if slot % 7 == 0:
                assert np.abs(done - pace.targets(slot + 1)).max() < 2


def test_small_sources_keep_their_own_weights(spark):
    # One source has half of all weight; of 3,000 small ones, every third has twice the weight and blocks of the others.
    rows = [("large", 4_000, 4_000.0)] + [(f"s{n}", 2, 2.0) if n % 3 == 0 else (f"s{n}", 1, 1.0) for n in range(3_000)]
    slots = mixing.block_slots(spark.createDataFrame(rows, "lane string, blocks long, weight double")).collect()
    assert sorted(r.slot for r in slots) == list(range(8_000))
    half = [r for r in slots if r.slot < 4_000]
    assert abs(sum(r.lane == "large" for r in half) - 2_000) < 2
    double = {r.lane for r in half if r.lane != "large" and int(r.lane[1:]) % 3 == 0}
    assert len(double) > 950
    weights = {r[0]: r[2] / 8_000 for r in rows}
    assert all(r.weight == weights[r.lane] for r in slots)


def test_quality_rules(spark):
    rng = random.Random(1)
    good = " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(300))
    rows = [(1, good), (2, "same line again\n" * 400), (3, None), (4, "a|b\na|b")]
    got = {r.doc_id: r for r in qualityrules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[d].kept for d in (1, 2, 3, 4)] == [True, False, False, False]
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_dup_lines) == (2, 6, 2, 1)


def test_license_notices(spark):
    rows = [(1, "Plain words here.\nReleased under the MIT License."), (2, "Some other text about rivers and hills"), (3, None), (4, ""), (5, "Licensed under the Nobody Knows License")]
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1, "mit"), (5, 0, "unknown")}
