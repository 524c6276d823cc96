"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

A document's set holds its five-word shingles. Documents link when their sets
have a Jaccard similarity of at least 0.75. Prefix filtering finds all
candidates: of two linked documents, the shingles with the smallest hashes must overlap. Each
document looks at somewhat more of them than needed (an extended prefix), so
that the rare ones among them decide: a rare shingle is an index entry of its own.
Where only frequent shingles remain, entries are pairs of shingles that are
neighbours in hash order, which linked documents share too. Large families of
candidates are divided by their rarest shingles. Candidates are
then verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import tables
from daypulse.llm.keyfilter import may_be_among
from daypulse.llm.textblocks import TextBlocks, column, is_copy, messages, of_kind
from daypulse.llm.wordarrays import LOWER, NO_ID, RunHasher, Words, group_starts, mix
from daypulse.operators.components import connected_components

SHINGLE = 5
PERCENT = 75
EXTENSION = 0.1  # of a set: what the prefix has beyond the part that may differ
FREQUENT = 16  # documents that have a shingle in their prefix; from here on, pairs are indexed

SHARED = 1
PROFILE = "row long, doc long, n_shingles long, entries array<long>, shingles array<long>"
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 8 << 20
FAMILY_DOCS = 16 * BLOCK_DOCS  # larger families of candidates are divided

PRINTS = "key int, block int, prints binary, counts binary"  # shingles of a block that are counted in one place
OWNED_PRINTS = "key int, base long, prints binary, owners binary"  # the same with the document of each, counted from ``base``
LONELY = "key long, owners binary, counts binary"
MOST_PLACES = 512  # from here on, places grow before their number does, so that a block has many shingles for each
PRINT = np.uint64((1 << 32) - 1)


def ceil_percent(n: np.ndarray) -> np.ndarray:
    """The least whole number that is at least 75 % of ``n``."""
    return -(-n * PERCENT // 100)


class ShingleSets:
    """Distinct shingle hashes of each text, in order: ``hashes[first[i]:first[i + 1]]``."""

    def __init__(self, texts: pa.ChunkedArray):
        words = Words(texts, fold=LOWER)
        at, hashes = words.windows(SHINGLE)
        short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
        whole = RunHasher(words.hash)(words.first[short], words.first[short + 1])
        text, hashes = np.concatenate([words.text[at], short]), np.concatenate([hashes, whole])
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[: len(text)]
        self.text, self.hashes = text[new], hashes[new]
        self.first = np.searchsorted(self.text, np.arange(len(words.counts) + 1))
        self.size = np.diff(self.first)
        self.rank = np.arange(len(self.text)) - self.first[self.text]
        self.extra = np.ceil(EXTENSION * self.size).astype(np.int64)
        self.prefix = np.minimum(self.size, self.size - ceil_percent(self.size) + self.extra)
        self.in_prefix = self.rank < self.prefix[self.text]


def codes(hashes: np.ndarray, places: int) -> np.ndarray:
    """Where shingles are counted, in the upper half, and 32 bits of each. Two that agree are counted as one, which is harmless."""
    return ((hashes >> np.uint64(32)) % np.uint64(places)) << np.uint64(32) | hashes & PRINT


def pieces(values: np.ndarray, start: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values``."""
    return pa.array([values[low:high].tobytes() for low, high in zip(start, [*start[1:], len(values)])], pa.binary())


def numbers(pieces: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in pieces.to_pylist()]


def by_key(rows: pa.Table) -> Iterator[pa.Table]:
    rows = rows.sort_by("key")
    start = group_starts(column(rows, "key"))
    return (rows.slice(low, high - low) for low, high in zip(start, [*start[1:], rows.num_rows]))


def send_prefixes(texts: pa.Table, sent: pa.Table, places: int) -> pa.Table:
    """Shingles in extended prefixes, each with the number of the block's documents that have it there (255: or more).

    They travel as one row for each place, which takes less than half of what a row for each shingle would.
    """
    sets = ShingleSets(texts.filter(pa.array(~is_copy(texts, sent))).column("text"))
    keys, counts = np.unique(codes(sets.hashes[sets.in_prefix], places), return_counts=True)
    place = keys >> np.uint64(32)
    start = group_starts(place)
    block = texts.column("block")[0].as_py() if texts.num_rows else 0
    return pa.table({
        "key": place[start].astype(np.int32), "block": np.full(len(start), block, np.int32),
        "prints": pieces(keys.astype(np.uint32), start), "counts": pieces(np.minimum(counts, 255).astype(np.uint8), start),
    })


def count_shingles(rows: pa.Table) -> pa.Table:
    """Tell each block how many documents have its shingles, where more than one has."""
    return pa.concat_tables([count_place(place) for place in by_key(rows)])


def count_place(rows: pa.Table) -> pa.Table:
    prints = numbers(rows.column("prints"), np.uint32)
    block = np.repeat(column(rows, "block"), [len(x) for x in prints])
    prints = np.concatenate(prints)
    counts = np.concatenate(numbers(rows.column("counts"), np.uint8))
    order = np.argsort(prints, kind="stable")
    start = group_starts(prints[order])
    totals = np.empty(len(prints), dtype=np.int64)
    totals[order] = np.repeat(np.add.reduceat(counts[order], start, dtype=np.int64), np.diff(np.concatenate([start, [len(prints)]])))
    several = totals > 1
    place = column(rows, "key")[0].astype(np.int64) << 32
    return messages(block[several], SHARED, place | prints[several].astype(np.int64), totals[several])


def index_entries(sets: ShingleSets, keys: np.ndarray, counts: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and entry of everything under which a text is found.

    Two linked sets have at least ``least`` shingles in both extended
    prefixes. Ordered by frequency, the first of them is within the first
    ``prefix - least + 1`` of either.
    """
    at = np.flatnonzero(sets.in_prefix)
    text, hashes = sets.text[at], sets.hashes[at]
    count = np.ones(len(at), dtype=np.int64)
    if len(keys):
        code = codes(hashes, places)
        at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
        count = np.where(keys[at] == code, counts[at], 1)
    order = np.lexsort((hashes, count, text))
    text, hashes, count = text[order], hashes[order], count[order]
    least = np.ceil(EXTENSION * ceil_percent(sets.size)).astype(np.int64)
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    used = rank < (sets.prefix - least + 1)[text]
    single = used & (count > 1) & (count <= FREQUENT)

    # Linked sets of n shingles share at least n / 2 - 1 of their neighbour pairs, and at least one.
    frequent = np.zeros(len(sets.size), dtype=bool)
    frequent[text[used & (count > FREQUENT)]] = True
    left = np.flatnonzero(frequent[sets.text] & ((sets.rank + 1 < sets.size[sets.text]) | (sets.size[sets.text] == 1)))
    right = np.minimum(left + (sets.size[sets.text[left]] > 1), len(sets.text) - 1)
    pair_text, pairs = sets.text[left], mix(sets.hashes[left] * np.uint64(3) + sets.hashes[right])
    order = np.lexsort((pairs, pair_text))
    pair_text, pairs = pair_text[order], pairs[order]
    rank = np.arange(len(pairs)) - np.searchsorted(pair_text, pair_text)
    shared = np.maximum(1, -(-sets.size // 2) - 1)
    some = rank < np.maximum(1, sets.size - shared)[pair_text]
    return np.concatenate([text[single], pair_text[some]]), np.concatenate([hashes[single], pairs[some]])


def profile(texts: pa.Table, sent: pa.Table, places: int) -> pa.Table:
    """Size of each set; for texts with index entries, also those and the set.

    Copies have neither, and of equal rows, which share a block, only one has them.
    """
    sets, copy = ShingleSets(texts.column("text")), is_copy(texts, sent)
    shared = of_kind(sent, SHARED)
    keys = column(shared, "key").view(np.uint64)
    order = np.argsort(keys)
    text, entries = index_entries(sets, keys[order], column(shared, "value")[order], places)
    with_entries = np.unique(text)
    with_entries = with_entries[~copy[with_entries]]
    _, one = np.unique(column(texts, "row")[with_entries], return_index=True)
    indexed = np.zeros(len(copy), dtype=bool)
    indexed[with_entries[one]] = True
    text, entries = text[indexed[text]], entries[indexed[text]]
    order = np.argsort(text, kind="stable")
    text, entries = text[order], entries[order]
    kept = indexed[sets.text]

    def lists(owner: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(copy) + 1)).astype(np.int32), values.view(np.int64))

    return pa.table({
        "row": texts.column("row"), "doc": texts.column("doc"), "n_shingles": sets.size,
        "entries": lists(text, entries), "shingles": lists(sets.text[kept], sets.hashes[kept]),
    })


def linked(docs: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verify all pairs of a few documents; each with links gets one to the smallest row key it reaches."""
    n = len(docs)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    keys = shingles[order]
    start = group_starts(keys)
    counts = np.diff(np.concatenate([start, [len(keys)]]))
    several = np.repeat(counts > 1, counts)
    column_of = np.cumsum(np.concatenate([[0], keys[several][1:] != keys[several][:-1]])) if several.any() else np.zeros(0, np.int64)
    row_of = owner[order][several]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for low in range(0, int(column_of[-1]) + 1 if len(column_of) else 0, width):
        begin, end = np.searchsorted(column_of, [low, low + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[row_of[begin:end], column_of[begin:end] - low] = 1
        common += has @ has.T
    link = 100 * common.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes - common.astype(np.int64))
    rank = np.argsort(np.argsort(docs, kind="stable"))
    best = rank.copy()
    while True:
        lower = np.where(link, best, n).min(axis=1, initial=n)
        lower = np.minimum(best, lower)
        if (lower == best).all():
            break
        best = lower
    joined = best < rank
    return docs[joined], np.sort(docs)[best[joined]]


def verify(rows: pa.Table) -> pa.Table:
    """Links among documents of the same group (``key``)."""
    rows = rows.sort_by("key")
    keys, docs, sizes = column(rows, "key"), column(rows, "row"), column(rows, "n_shingles")
    shingles = rows.column("shingles").combine_chunks().flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    start = group_starts(keys)
    a, b = [docs[:0]], [docs[:0]]
    for begin, end in zip(start, [*start[1:], len(keys)]):
        if end - begin > 1:
            x, y = linked(docs[begin:end], sizes[begin:end], shingles[ends[begin] : ends[end]])
            a.append(x)
            b.append(y)
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def send_shingles(batches: Iterable[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """All shingles of numbered documents, a row for each place."""
    for batch in batches:
        if batch.num_rows:
            number, lists = batch.column("number").to_numpy(), batch.column("shingles")
            owner = np.repeat((number - number[0]).astype(np.uint32), lists.value_lengths().to_numpy())
            keys = codes(lists.flatten().to_numpy().view(np.uint64), places)
            order = np.argsort(keys >> np.uint64(32), kind="stable")
            place = keys[order] >> np.uint64(32)
            start = group_starts(place)
            columns = [pa.array(place[start].astype(np.int32)), pa.array(np.full(len(start), number[0])), pieces(keys[order].astype(np.uint32), start), pieces(owner[order], start)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "base", "prints", "owners"])


def find_lonely(rows: pa.Table) -> pa.Table:
    """How many shingles each document has to itself in a place."""
    found = []
    for place in by_key(rows):
        prints = numbers(place.column("prints"), np.uint32)
        ends = np.cumsum([len(x) for x in prints])
        prints = np.concatenate(prints)
        order = np.argsort(prints, kind="stable")
        start = group_starts(prints[order])
        alone = np.zeros(len(prints), dtype=bool)
        alone[order[start[np.diff(np.concatenate([start, [len(prints)]])) == 1]]] = True
        for base, owners, flags in zip(column(place, "base"), numbers(place.column("owners"), np.uint32), np.split(alone, ends[:-1])):
            owner, count = np.unique(owners[flags], return_counts=True)
            found.append((base, owner.tobytes(), count.astype(np.uint32).tobytes()))
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))], names=["key", "owners", "counts"])


def add_lonely(rows: pa.Table) -> pa.Table:
    number, alone = [], []
    for same in by_key(rows):
        owners, counts = (np.concatenate(numbers(same.column(name), np.uint32)) for name in ("owners", "counts"))
        total = np.bincount(owners, counts).astype(np.int64)
        number.append(column(same, "key")[0] + np.flatnonzero(total))
        alone.append(total[total > 0])
    return pa.table({"number": np.concatenate(number), "alone": np.concatenate(alone)})


def with_enough_in_common(sets: DataFrame, blocks: TextBlocks, places: int) -> DataFrame:
    """Index entries of all documents but those that have too many shingles to themselves to link with any other.

    Where two shingles are taken for one, a candidate stays that could go. What a document has to itself comes back
    for many documents at once: a row for each, from every place, would soon outweigh the texts.
    """
    numbered = sets.withColumn("number", F.monotonically_increasing_id())
    shingles = numbered.select("number", "shingles").mapInArrow(partial(send_shingles, places=places), OWNED_PRINTS)
    alone = blocks.meet(blocks.meet(shingles, find_lonely, LONELY), add_lonely, "number long, alone long")
    too_many = F.expr(f"100 * (n_shingles - coalesce(alone, 0)) < {PERCENT} * n_shingles")
    return numbered.select("number", "row", "n_shingles", "entries").join(alone, "number", "left").where(~too_many).select("row", "entries")


def candidate_families(indexed: DataFrame) -> DataFrame:
    """Documents that share index entries, directly or over others: row key and component."""
    entries = indexed.select("row", F.explode("entries").alias("entry"))
    first = entries.groupBy("entry").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    return connected_components(entries.join(first, "entry").where("row > first").select(F.col("row").alias("a"), F.col("first").alias("b")))


def divided(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Families with the large ones divided: a passage that many documents have no longer holds them together.

    Of two linked documents, the rarest quarter of either's shingles has one of the other's, when all are ordered by frequency.
    """
    large = families.groupBy("component").count().where(F.col("count") > FAMILY_DOCS).select("component")
    if large.isEmpty():
        return families
    members = tables.stable(families.join(large, "component", "left_semi").select("id"))
    shingles = sets.join(members, sets.row == members.id, "left_semi").select("row", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = shingles.join(shared, "shingle").groupBy("row", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    # Shingles that no other document has come first; they use up part of the quarter.
    least = F.ceil(F.col("n_shingles") * PERCENT / 100)
    some = F.greatest(F.lit(0), F.size("ranked") - least + 1).cast("int")
    rarest = ranked.select("row", F.slice("ranked.shingle", F.lit(1), some).alias("entries"))
    return families.join(members, "id", "left_anti").select("id", "component").union(candidate_families(rarest))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by near-duplicate links.

    Returns a row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, its own included.
    Words are what stands between ASCII white space, with ASCII letters
    lower-cased; a text of fewer than five words is one shingle; one without
    words has none and links with nothing. Rows with equal ids and different
    texts are compared like any others. A row with a null id gets null for its component unless links lead to another.
    """
    blocks = TextBlocks(docs, doc_id, text)
    places = min(blocks.meeting_places, max(MOST_PLACES, blocks.count // 16))
    shared = blocks.meet(blocks.run(partial(send_prefixes, places=places), None, PRINTS), count_shingles)
    profiles = tables.stable(blocks.run(partial(profile, places=places), shared, PROFILE))

    sets = profiles.where(F.size("entries") > 0)
    families = tables.stable(divided(tables.stable(candidate_families(tables.stable(with_enough_in_common(sets, blocks, places)))), sets))
    # A large family is compared in blocks of documents, each with itself and every other.
    sized = families.join(sets.select("row", "n_shingles"), F.col("id") == F.col("row"))
    needed = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
    parts = sized.groupBy("component").agg(F.ceil(needed).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = families.join(parts, "component").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = members.select("id", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("key"))
    candidates = sets.where(may_be_among(sets.row, families.select("id")))
    rows = groups.join(candidates, groups.id == candidates.row).select("key", "row", "n_shingles", "shingles")
    links = blocks.meet(rows, verify, "a long, b long")

    copies = blocks.copies.select(F.col("key").alias("a"), F.col("value").alias("b"))
    with_words = profiles.where("n_shingles > 0").select(F.col("row").alias("a"))
    found = connected_components(links.union(copies.join(with_words, "a", "left_semi")))
    smallest = found.join(profiles.select("row", "doc"), F.col("id") == F.col("row")).groupBy("component").agg(F.min("doc").alias("smallest"))
    grouped = found.join(smallest, "component").select("id", "smallest")
    result = profiles.join(grouped, profiles.row == grouped.id, "left")
    component = F.coalesce("smallest", "doc")
    return result.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_shingles", F.when(component != NO_ID, component).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
