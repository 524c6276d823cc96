"""Deduplication jobs against plain loops over the same rows. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from daypulse.llm import nearduplicates, repeatedbytes, repeatedpassages, textblocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts():
    rng = random.Random(5)
    vocabulary = [f"w{n}é" if n % 7 == 0 else f"W{n}" for n in range(400)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    base, passage = prose(90), prose(20)
    out = [None, "", " \n", "one two", "One  two", "short text of four words"[:15], "a" * 300, "a" * 200]
    out += [" ".join(base), " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 4, 9, 30):
        near = list(base)
        for _ in range(edits):
            near[rng.randrange(len(near))] = "changed"
        out.append("\n".join(near))
    out += [" ".join(prose(40) + passage + prose(n)) for n in (0, 5, 40)] + [" ".join(prose(60)) for _ in range(10)]
    rows = [(n * 3, t) for n, t in enumerate(out)]
    rng.shuffle(rows)
    return rows + [rows[0]]  # one row twice


@pytest.fixture(params=[400, 1 << 20])
def docs(request, spark, monkeypatch):
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", request.param)
    rows = [(d, t, "x", 1) for d, t in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, key int")


def removed(rows, units, n):
    """For each row: which units lie in an n-unit window that a smaller id has too."""
    first = {}
    for d, t in rows:
        u = units(t)
        for i in range(len(u) - n + 1):
            first[tuple(u[i : i + n])] = min(d, first.get(tuple(u[i : i + n]), d))
    for d, t in rows:
        u, gone = units(t), set()
        for i in range(len(u) - n + 1):
            if first[tuple(u[i : i + n])] < d:
                gone.update(range(i, i + n))
        yield d, u, gone


def test_repeated_passages(docs):
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeatedpassages.remove_repeated_passages(docs).collect())
    want = removed(texts(), lambda t: WORD.findall(t or ""), 13)
    assert got == sorted((d, len(u), len(gone), " ".join(w for i, w in enumerate(u) if i not in gone)) for d, u, gone in want)


def test_repeated_bytes(docs):
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, hashlib.md5(r.kept).digest()) for r in repeatedbytes.remove_repeated_bytes(docs).collect())
    want = removed(texts(), lambda t: (t or "").encode(), 50)
    assert got == sorted((d, len(u), len(gone), hashlib.md5(bytes(b for i, b in enumerate(u) if i not in gone)).digest()) for d, u, gone in want)


@pytest.mark.parametrize("size", [4000, 1 << 20])
def test_a_passage_in_a_third_of_all_documents(spark, monkeypatch, size):
    """Dividing the shards that it makes leaves the result as it is."""
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", size)
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage = noise(130)
    rows = [(d, noise(60) + (passage + noise(rng.randrange(40)) if d % 3 == 0 else noise(90))) for d in range(120)]
    rows += [(d, passage[:70] + passage) for d in (500, 501)] + [(600, "a" * 120), (601, "b" + "a" * 70)]
    want = {d: bytes(b for i, b in enumerate(u) if i not in gone) for d, u, gone in removed(rows, str.encode, 50)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for large_shard in (0, 3000, 1 << 30):
        assert {r.doc_id: bytes(r.kept) for r in repeatedbytes.remove_repeated_bytes(docs, large_shard=large_shard).collect()} == want


def test_large_shards_are_told_apart():
    unit = repeatedbytes.SIZE_UNIT
    rows = pa.table({"block": pa.array([1, 2, 1, 3, 1], pa.int32()), "key": [1 << 20, 1 << 20, 2 << 20, 3 << 20, 3 << 20], "value": [6, 2, 9 << 1, 0, 0]})
    told = repeatedbytes.join_shards(5 * unit, rows)
    assert {(r["block"], r["key"] >> 20, r["value"]) for r in told.to_pylist()} == {(1, 1, 1), (2, 1, 1), (3, 3, 0), (1, 3, 0)}


def test_near_duplicates(docs):
    sets = {}
    for d, t in texts():
        w = WORD.findall((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in nearduplicates.near_duplicates(docs).collect())
    assert got == sorted((d, len(sets[d]), group[d]) for d, _ in texts())


def test_near_duplicates_in_divided_families(docs, monkeypatch):
    monkeypatch.setattr(nearduplicates, "FAMILY_DOCS", 1)
    monkeypatch.setattr(nearduplicates, "BLOCK_DOCS", 2)
    test_near_duplicates(docs)


def test_a_common_passage_does_not_hold_a_family_together(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "FAMILY_DOCS", 5)
    common = list(range(100, 110))
    sets = [(doc, 20, [*common, *range(1000 * (doc // 2), 1000 * (doc // 2) + 9), 50_000 + doc]) for doc in range(2, 10)]
    families = spark.createDataFrame([(doc, 2) for doc in range(2, 10)] + [(20, 20), (21, 20)], "id long, component long")
    got = nearduplicates.divided(families, spark.createDataFrame(sets, "row long, n_shingles long, shingles array<long>"))
    assert sorted(map(tuple, got.collect())) == [(doc, doc // 2 * 2) for doc in [*range(2, 10), 20, 21]]


def test_shingles_travel_in_few_bytes():
    rng = random.Random(4)
    rows = [(0, n, n, " ".join(f"n{rng.randrange(10**6)}" for _ in range(3000))) for n in range(4)]
    block, row, doc, text = zip(*rows, strict=True)
    texts = pa.table({"block": pa.array(block, pa.int32()), "row": row, "doc": doc, "text": text})
    nothing = np.zeros(0, np.int64)
    none = textblocks.messages(nothing, textblocks.COPY, nothing)
    sent = nearduplicates.send_prefixes(texts, none, 3)
    shingles = sum(map(len, sent.column("counts").to_pylist()))
    assert sent.num_rows == 3 and shingles > 4000 and sent.nbytes < 5.1 * shingles


def unnumbered(spark):
    """Rows without an id and with equal ids, each with a text of its own; two of them repeat the first text."""
    rng = random.Random(8)
    copied, *others = (" ".join(f"n{rng.randrange(10_000)}" for _ in range(n)) for n in (60, 90, 14, 40, 70, 30))
    rows = [(1, copied), (None, copied), (7, copied), *zip((None, None, 7, 7, None), others), (None, others[0] + " " + copied), (7, copied + " " + others[3])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("size", [400, 1 << 20])
def test_rows_without_an_id_of_their_own_keep_their_texts(spark, monkeypatch, size):
    monkeypatch.setattr(textblocks, "BLOCK_BYTES", size)
    rows, docs = unnumbered(spark)
    ranked = [(1 << 60 if d is None else d, t) for d, t in rows]
    want = sorted(" ".join(w for i, w in enumerate(u) if i not in gone) for _, u, gone in removed(ranked, str.split, 13))
    assert sorted(r.kept_text for r in repeatedpassages.remove_repeated_passages(docs).collect()) == want
    want = sorted(bytes(b for i, b in enumerate(u) if i not in gone) for _, u, gone in removed(ranked, str.encode, 50))
    assert sorted(bytes(r.kept) for r in repeatedbytes.remove_repeated_bytes(docs).collect()) == want
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in nearduplicates.near_duplicates(docs).collect())
    assert got == sorted((d or 0, len(t.split()) - 4, 1 if t == rows[0][1] else d) for d, t in rows)


def test_empty_table(docs):
    none = docs.limit(0)
    assert repeatedpassages.remove_repeated_passages(none).count() == 0
    assert repeatedbytes.remove_repeated_bytes(none).count() == 0
    assert nearduplicates.near_duplicates(none).count() == 0
