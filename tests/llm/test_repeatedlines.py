"""Removal of shared lines against a plain loop. All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from daypulse.llm import repeatedlines
from daypulse.llm.repeatedlines import remove_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts():
    rng = random.Random(11)
    shared = [f"É Shared line number {n} with enough letters to count as long" for n in range(6)]
    exact = "x" * 40
    out = [None, "", "\n", shared[0][:30]]
    for n in range(60):
        lines = [f"line {n} {i} that no other document has, long enough to matter" for i in range(rng.randrange(6))]
        lines += rng.choices(shared, k=rng.randrange(4)) + ["short", ""]
        lines += [f" \t{shared[1].upper().replace('É', 'É')}\r"] if n % 4 == 0 else []
        lines += [exact if n % 5 else exact[:-1]] if n < 30 else []
        rng.shuffle(lines)
        out.append("\n".join(lines))
    rows = [(3 * i, t) for i, t in enumerate(out)]
    rows += [(None, "\n".join(shared)), (None, shared[2] + "\nkept"), (9, shared[3] + "\nsame id"), rows[20]]
    rng.shuffle(rows)
    return rows


def expected(rows):
    """Rows that occur twice count once; a null id is the smallest."""
    keys = lambda t: [line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")]
    held = defaultdict(list)
    for doc, text in set(rows):
        for key in set(keys(text)):
            held[key].append(-1 if doc is None else doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text)) if len(key) < 40 or len(held[key]) < 5 or max(held[key]) == (-1 if doc is None else doc)]
        yield -1 if doc is None else doc, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("bits", [1 << 16, 64])
def test_shared_lines(spark, monkeypatch, bits):
    """With filters that are far too small, more lines are suspected, but the result is the same."""
    monkeypatch.setattr(repeatedlines, "LEAST_BITS", bits)
    monkeypatch.setattr(repeatedlines, "MOST_BITS", bits)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in texts()], "doc_id long, text string, places string, row int")
    got = remove_repeated_lines(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got) == sorted(expected(texts()))
    assert sum(r.n_dropped for r in got) > 50


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_has_all_that_was_seen_again_and_little_else(spark):
    rng = np.random.default_rng(1)
    once, again = (rng.integers(-(1 << 63), 1 << 63, n) for n in (4000, 500))
    hashes = spark.createDataFrame([(int(h),) for h in np.concatenate([once, again, again])], "hash long").repartition(7)
    found = repeatedlines.seen_again(hashes, 1 << 16)
    assert repeatedlines.holds(found, again.view(np.uint64)).all()
    assert repeatedlines.holds(found, once.view(np.uint64)).mean() < 0.05
