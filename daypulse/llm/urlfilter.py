"""URL allow and block rules as a bit-parallel wildcard automaton.

Each URL is brought into one canonical form, ``.host/path``: every host label
has a dot before it, and the first slash ends the host. Each rule becomes a
glob over that form. All globs are packed into one row of 64-bit words, a bit
for each glob character; a Shift-And step per URL byte moves all globs of all
URLs of a batch forward at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables

RESULT = "rule string, verdict string"


class Rule(NamedTuple):
    """``host/path`` with its verdict; ``*`` stands for any characters but a slash."""

    verdict: str
    pattern: str


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


class GlobAutomaton:
    """Finds, for each text, which globs match a beginning of it.

    ``step[c]`` has the bits whose glob character accepts byte ``c``;
    ``stay[c]`` those of wildcards that may take one more ``c``.
    """

    def __init__(self, globs: list[str]):
        codes = [g.encode() for g in globs]
        bits = sum(map(len, codes))
        self.words = max(1, -(-bits // 64))
        step, stay = np.zeros((256, bits), bool), np.zeros((256, bits), bool)
        first, skip = np.zeros(bits, bool), np.zeros(bits, bool)
        last, at = [], 0
        for glob in codes:
            first[at] = True
            for k, c in enumerate(glob):
                if c == ord("*"):
                    stay[:, at + k] = True
                    stay[ord("/"), at + k] = False
                    step[:, at + k] = stay[:, at + k]
                    skip[at + k] = True  # a wildcard may also take nothing
                else:
                    step[c, at + k] = True
            at += len(glob)
            last.append(at - 1)
        self.step, self.stay = self._pack(step), self._pack(stay)
        self.first, self.skip = self._pack(first[None])[0], self._pack(skip[None])[0]
        self.last = np.array(last, dtype=np.int64)

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        out = np.zeros((len(bits), self.words * 64), dtype=bool)
        out[:, : bits.shape[1]] = bits
        return np.packbits(out, axis=1, bitorder="little").view(np.uint64)

    @staticmethod
    def _shift(state: np.ndarray) -> np.ndarray:
        out = state << np.uint64(1)
        out[:, 1:] |= state[:, :-1] >> np.uint64(63)
        return out

    def _open(self, reached: np.ndarray) -> np.ndarray:
        """Bits that may take the next byte; those after an empty wildcard too."""
        while True:
            more = reached | self._shift(reached & self.skip)
            if (more == reached).all():
                return reached
            reached = more

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each glob: whether it matches a beginning."""
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        longest = int(size.max(initial=0))
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begin = (np.cumsum(size) - size)[order]
        state = np.zeros((len(texts), self.words), np.uint64)
        seen = np.zeros_like(state)
        for k in range(longest):
            live = int(np.searchsorted(-size[order], -k, side="left"))  # texts longer than k
            c = data[begin[:live] + k]
            reached = self._shift(state[:live])
            if k == 0:
                reached |= self.first
            now = (self._open(reached) & self.step[c]) | (state[:live] & self.stay[c])
            state[:live] = now
            seen[:live] |= now
        out = np.zeros((len(texts), len(self.last)), dtype=bool)
        out[order] = (seen[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return out


def glob_of(pattern: str) -> str:
    """The glob of a rule over ``.host/path``: the host and its subdomains, paths that start alike."""
    host, slash, path = pattern.partition("/")
    return f"*.{host}/{slash}{path}"


def judge(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...], otherwise: str) -> Iterator[pa.RecordBatch]:
    # The longest rule comes first, so the first that fits decides; of equal length, the earlier one.
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    automaton = GlobAutomaton([glob_of(r.pattern) for r in ranked])
    patterns = np.array([*(r.pattern for r in ranked), None], dtype=object)
    verdicts = np.array([*(r.verdict for r in ranked), otherwise], dtype=object)
    for batch in batches:
        urls = [f".{host}/{path}".encode() for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
        fits = automaton.matches(urls)
        best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(patterns[best].tolist(), pa.string()), pa.array(verdicts[best].tolist(), pa.string())],
            names=[*batch.schema.names, "rule", "verdict"],
        )


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, page_id: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every URL by host and path rules.

    Returns ``page_id, host, path, rule, verdict`` for each row. The host has
    ASCII letters lower-cased; the path is kept as it is, without query and
    fragment. A rule fits its host and all subdomains when the path starts
    with the rule's path; the longest one that fits decides. A URL that no
    rule fits gets ``otherwise``, as does a null URL or one without ``://``
    (empty host and path).
    """
    ascii_upper, ascii_lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda k: F.coalesce(F.regexp_extract(F.col("url"), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", F.translate(part(1), ascii_upper, ascii_lower).alias("host"), part(2).alias("path")
    )
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, host string, path string, {RESULT}"
    return rows.mapInArrow(lambda batches: judge(batches, rules, otherwise), schema)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every URL of the ``pages`` table."""
    return filter_urls(tables.read(spark, tables_dir, "pages"))
