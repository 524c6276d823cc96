"""What the jobs on whole tables return, against plain loops over small tables. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from daypulse.llm import decontamination, qualityrules, repeatedbytes, repeatedlines, repeatedpassages, sharding, urlfilter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    words = [f"Wort{n}ä" if n % 5 == 0 else f"w{n}" for n in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(25))
    out = [None, "", " \n ", "yes", "a | b # c\na | b # c", passage, passage.upper(), "rep eat " * 40]
    out += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) + ("\n" + passage if n % 4 == 0 else "") for n in range(40)]
    return [(n * 2, text) for n, text in enumerate(out)], passage


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    rows, passage = documents
    items = [("b1", " ".join(passage.split()[3:16])), ("b2", "Yes!"), ("b10", "nothing of this occurs anywhere at all in here, not once"), ("b3", None), ("b4", "--"), ("b5", " ".join(passage.split()[12:24]))]
    urls = [
        "https://www.Example.org/en/12?x=/es/", "http://example.org/es/1", "http://notexample.org/es/1", "http://a.org/", "http://shop.com/fr/a", "http://shop.com/de/a#b", "http://com/de/",
        "http://shop.com/de", "ftp://x.net?u=http://a.org/", "no scheme", "", None, "http://example.org/en/2",
    ]
    tables = {
        "documents": spark.createDataFrame([(d, t, "en", f"s{d % 3}", len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame(items, "item_id string, text string"),
        "pages": spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, html string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(base, name + ".parquet"))
    return base, items, urls


def test_contamination(spark, documents, folder):
    windows = []
    for item, text in folder[1]:
        words = BENCHMARK_WORD.findall((text or "").translate(LOWER))
        windows += [(item, words[i : i + 10]) for i in range(max(1, len(words) - 9))] if words else []
    want = set()
    for doc, text in documents[0]:
        words, hit, items = BENCHMARK_WORD.findall((text or "").translate(LOWER)), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(item)
        want.add((doc, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    got = decontamination.document_contamination(spark, folder[0]).select(columns).collect()
    assert {tuple(r) for r in got} == want and any(r.n_items == 2 for r in got)


def test_url_verdicts(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    got = {r.page_id: r for r in urlfilter.page_url_verdicts(spark, folder[0]).collect()}
    assert len(got) == len(folder[2])
    for page, url in enumerate(folder[2]):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.translate(LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, rule), url
        assert got[page].verdict == rules[rule] if rule else got[page].verdict in ("allow", "block")


def test_shards(spark, documents, folder):
    texts = dict(documents[0])
    rows = sharding.document_shards(spark, folder[0]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id]
        data = (text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, None if text is None else zlib.crc32(data))
        assert r.law in ("bytes", "rows", "key") and 0 <= r.shard < 40
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_quality_counts(spark, documents, folder):
    got = {r.doc_id: r for r in qualityrules.document_quality_rules(spark, folder[0]).collect()}
    for doc, text in documents[0]:
        text = text or ""
        words, lines, repeated = SPACED.findall(text), Counter(), set()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if windows[tuple(words[i : i + 5])] > 1:
                repeated.update(range(i, i + 5))
        lines.update(line for line in text.split("\n") if SPACED.search(line))
        r = got[doc]
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(repeated)), text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_digests_of_kept_text(spark, documents, folder):
    """The digest columns are those of the texts that the jobs' operators return, which have tests of their own."""
    docs = spark.read.parquet(folder[0] + "/documents.parquet")
    kept = {r.doc_id: r.kept_text for r in repeatedpassages.remove_repeated_passages(docs).collect()}
    assert {r.doc_id: r.kept_sha256 for r in repeatedpassages.document_passages(spark, folder[0]).collect()} == {d: sha(t) for d, t in kept.items()}
    kept = {r.doc_id: r.kept_text for r in repeatedlines.remove_repeated_lines(docs).collect()}
    assert {r.doc_id: r.kept_sha256 for r in repeatedlines.document_lines(spark, folder[0]).collect()} == {d: sha(t) for d, t in kept.items()}
    texts = {d: (t or "").encode() for d, t in documents[0]}
    first = {}
    for d, data in sorted(texts.items()):
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], d)
    for r in repeatedbytes.document_bytes(spark, folder[0]).collect():
        data = texts[r.doc_id]
        gone = {j for i in range(len(data) - 49) if first[data[i : i + 50]] < r.doc_id for j in range(i, i + 50)}
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), len(gone), spans, hashlib.sha256(left).hexdigest())


def test_pipeline_leaves_out_what_its_stages_find(spark, documents, folder):
    """Without labels the classifier keeps everything; copies and benchmark passages go, a lone common word stays."""
    rows = corpus_pipeline.run(spark, folder[0]).collect()
    ids = {r.doc_id for r in rows}
    texts = dict(documents[0])
    assert len(ids) == len(rows) and all(r.text == texts[r.doc_id] for r in rows)
    passage = documents[1].translate(LOWER)
    given_away = {d for d, t in texts.items() if passage in (t or "").translate(LOWER)}
    assert len(given_away) > 5 and not given_away & ids
    assert set(texts) - given_away - ids == {6}  # "yes" is all of its text
