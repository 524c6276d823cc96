"""Document quality by co-training two classifiers.

One classifier sees the words of a text, the other only what describes the
page: source, language, length, line layout and kinds of characters. Both
start from labelled documents; in each round, each labels the unlabelled
documents it is surest of for the other. Held-out labels calibrate the two, and their
log-odds together score every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.wordarrays import BYTE_CODES, LOWER, U64, RunHasher, Words, found_in, mix, per_text, repeated, small_batches

WORD_BUCKETS = 48
NAME_BUCKETS = 12
# Rows that fit the two classifiers, at most; every document is scored.
LABELLED_ROWS = 20_000
POOL_ROWS = 20_000
ROUNDS = 5
PER_ROUND = 0.1  # share of the pool that one classifier may label in a round
SURE = 0.9

BYTE_KINDS = [
    np.isin(np.arange(256), list(chars))
    for chars in (b"#*$%&|<>{}[]\\^~=_@", b"0123456789", bytes(range(0x41, 0x5B)), b".,;:!?", b"!", b" ", range(0x80, 0x100))
]
FEATURES = "doc_id long, words array<float>, page array<float>"
SCORES = "doc_id long, words_score double, page_score double, score double, kept boolean"


def word_features(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Repetition figures and hashed word shares of each text."""
    words = Words(texts, fold=LOWER)
    n = np.maximum(words.counts, 1)
    keys = mix(words.hash + words.text.astype(U64) * U64(0x9E3779B97F4A7C15))
    again = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.zeros(0, bool)
    at, runs = words.windows(3)
    runs = mix(runs + words.text[at].astype(U64) * U64(0x9E3779B97F4A7C15))
    in_runs = np.zeros(len(words), dtype=bool)
    in_runs[at[found_in(runs, repeated(runs))]] = True
    figures = [per_text(found_in(keys, repeated(keys)), words.first) / n, per_text(again, words.first) / n, per_text(in_runs, words.first) / n, np.log1p(words.counts)]
    bucket = words.text * WORD_BUCKETS + (words.hash % U64(WORD_BUCKETS)).astype(np.int64)
    shares = np.bincount(bucket, minlength=len(texts) * WORD_BUCKETS).reshape(len(texts), WORD_BUCKETS) / n[:, None]
    return np.column_stack([*figures, np.sqrt(shares)]), words


def page_features(words: Words, names: list[pa.Array]) -> np.ndarray:
    """Length, layout and kinds of characters, with hashed names (source, language)."""
    size = np.diff(words.offsets)
    lines = per_text(words.data == 0x0A, words.offsets) + 1
    kinds = [per_text(kind[words.data], words.offsets) / size for kind in BYTE_KINDS]
    word_bytes = per_text(words.end - words.start, words.first) / np.maximum(words.counts, 1)
    out = [np.log(size), np.log(lines), np.log(size / lines), word_bytes / 10, *(np.sqrt(k) for k in kinds)]
    for name in names:
        codes = np.array([hash_name(x) for x in name.to_pylist()])
        out.extend((codes[:, None] == np.arange(NAME_BUCKETS)).T)
    return np.column_stack(out)


def hash_name(name: str | None) -> int:
    codes = BYTE_CODES[np.frombuffer((name or "").encode(), dtype=np.uint8)]
    return int(RunHasher(codes)(np.array([0]), np.array([len(codes)]))[0] % U64(NAME_BUCKETS))


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        from_words, words = word_features(batch.column("text"))
        from_page = page_features(words, [batch.column("source"), batch.column("lang")])
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.astype(np.float32).ravel()), x.shape[1]).cast(pa.list_(pa.float32())) for x in (from_words, from_page)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "words", "page"])


class Logistic(NamedTuple):
    """Logistic regression over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
        w, ridge = np.zeros(z.shape[1]), np.full(z.shape[1], penalty)
        ridge[0] = 1e-6
        for _ in range(steps):
            p = chance(z @ w)
            curve = (z * np.maximum(p * (1 - p), 1e-5)[:, None]).T @ z + np.diag(ridge)
            step = np.linalg.solve(curve, z.T @ (y - p) - ridge * w)
            w = w + step
            if np.abs(step).max() < 1e-5:
                break
        return cls(mean, scale, w)

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + np.clip((x - self.mean) / self.scale, -20, 20) @ self.weights[1:]


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class Quality(NamedTuple):
    """The two classifiers, the calibration of each, and the log-odds of a good document."""

    models: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]
    prior: float

    def views(self, features: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Calibrated log-odds by words and by page."""
        return [c.odds(m.odds(x)[:, None]) for m, c, x in zip(self.models, self.calibrations, features)]

    def odds(self, views: list[np.ndarray]) -> np.ndarray:
        return views[0] + views[1] - self.prior


def co_train(labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS) -> Quality:
    """Fit both classifiers; every fifth labelled row is held out to calibrate them."""
    held = np.arange(len(good)) % 5 == 4
    share = good.mean()
    # For each classifier: features and labels it has so far, and the pool rows it has not been given.
    known = [[(x[~held], good[~held])] for x in labelled]
    open_rows = [np.ones(len(pool[0]), dtype=bool) for _ in labelled]
    models = [Logistic.fit(*k[0]) for k in known]
    for _ in range(rounds):
        scores = [chance(m.odds(x)) for m, x in zip(models, pool)]
        for teacher, learner in ((0, 1), (1, 0)):
            score, most = scores[teacher], PER_ROUND * len(pool[0])
            for label, sure, part in ((1.0, score, share), (0.0, 1 - score, 1 - share)):
                rows = np.flatnonzero(open_rows[learner] & (sure >= SURE))
                rows = rows[np.argsort(-sure[rows], kind="stable")[: int(most * part)]]
                open_rows[learner][rows] = False
                known[learner].append((pool[learner][rows], np.full(len(rows), label)))
        models = [Logistic.fit(np.concatenate([x for x, _ in k]), np.concatenate([y for _, y in k])) for k in known]
    calibrations = [Logistic.fit(m.odds(x[held])[:, None], good[held]) for m, x in zip(models, labelled)]
    return Quality(tuple(models), tuple(calibrations), float(np.log(share / (1 - share))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length lists as rows."""
    flat = pc.list_flatten(column)
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def score(batches: Iterable[pa.RecordBatch], quality: Quality | None, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if quality and batch.num_rows:
            views = quality.views((matrix(batch.column("words")), matrix(batch.column("page"))))
            total = chance(quality.odds(views))
            columns = [*(pa.array(chance(v)) for v in views), pa.array(total), pa.array(total >= threshold)]
        else:
            columns = [*(pa.nulls(batch.num_rows, pa.float64()) for _ in range(3)), pa.array([True] * batch.num_rows, pa.bool_())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=[c.split()[0] for c in SCORES.split(", ")])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Score every document with classifiers co-trained on ``labels`` (doc_id and 0 or 1).

    ``docs`` has doc_id, text, source and lang; other columns are not read.
    A row per input row: both calibrated views, the combined chance that the
    document is good, and ``kept`` (chance of at least ``threshold``). Null
    texts, sources and languages count as empty ones. At most 20,000 labelled
    and 20,000 other documents, picked by a hash of their ids, fit the
    classifiers. Unless both kinds of label occur ten times, there is nothing
    to learn: scores are null and everything is kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"))
    features = tables.stable(rows.mapInArrow(describe, FEATURES))
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("of")).agg(F.min(F.col(label).cast("int")).alias("good"))
    both = features.join(known, features.doc_id == known.of, "left").drop("of")

    def some(which: str, n: int) -> pa.Table:
        rows = both.where(which)
        # A hash thins the rows out first, so that few more than n are sorted.
        share = min(1.0, 1.2 * n / max(1, rows.count()))
        thinned = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= F.lit(int(share * (1 << 20))))
        return thinned.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(n).toArrow()

    labelled = some("good is not null", LABELLED_ROWS)
    good = labelled.column("good").to_numpy().astype(float)
    quality = None
    if min((good == 1).sum(), (good == 0).sum()) >= 10:
        pool = some("good is null", POOL_ROWS)
        x, others = ((matrix(t.column("words")), matrix(t.column("page"))) for t in (labelled, pool if pool.num_rows else labelled))
        quality = co_train(x, good, others)
    return features.mapInArrow(lambda batches: score(batches, quality, threshold), SCORES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document, learned from the ``labels`` table."""
    return score_quality(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
