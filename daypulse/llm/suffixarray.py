"""Suffix arrays by induced sorting, with permuted common prefixes.

Suffixes that are smaller than their right neighbour are S, the others L; an
S suffix after an L one is leftmost-smaller. Once those are in order, one
sweep over the buckets of first characters puts all L suffixes in order, and one
sweep back all S suffixes. The sweeps work on whole buckets at a time.
"""

from __future__ import annotations

import numpy as np

from daypulse.llm.wordarrays import RunHasher, mix


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """Which suffixes are S. The last character, a unique smallest one, is."""
    change = np.flatnonzero(s[1:] != s[:-1])
    ends = np.concatenate([change, [len(s) - 1]])
    rises = np.concatenate([s[change] < s[change + 1], [True]])
    return np.repeat(rises, np.diff(np.concatenate([[-1], ends])))


def _append(out: np.ndarray, heads: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Put suffixes at the free ends of their buckets, in order."""
    order = np.argsort(chars, kind="stable")
    chars, suffixes = chars[order], suffixes[order]
    counts = np.bincount(chars, minlength=len(heads))
    rank = np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[heads[chars] + step * rank] = suffixes
    heads += step * counts


def _induce(s: np.ndarray, small: np.ndarray, leftmost: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost-smaller ones."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    chars = np.flatnonzero(sizes)
    out = np.full(len(s), -1, dtype=np.int64)

    by_char = leftmost[np.argsort(s[leftmost], kind="stable")]
    cut = np.searchsorted(s[by_char], np.arange(len(sizes) + 1))
    heads = starts.copy()
    for c in chars:
        done = starts[c]
        while done < heads[c]:  # suffixes that start with a run of c bring on one another
            batch, done = out[done : heads[c]], heads[c]
            before = batch[batch > 0] - 1
            before = before[~small[before]]
            _append(out, heads, s[before], before, 1)
        before = by_char[cut[c] : cut[c + 1]]
        before = before[before > 0] - 1
        _append(out, heads, s[before], before, 1)

    tails = ends - 1
    for c in chars[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            batch, done = out[tails[c] + 1 : done + 1][::-1], tails[c]
            before = batch[batch > 0] - 1
            before = before[small[before]]
            _append(out, tails, s[before], before, -1)
        batch = out[starts[c] : heads[c]][::-1]
        before = batch[batch > 0] - 1
        before = before[small[before]]
        _append(out, tails, s[before], before, -1)
        if c == 0:
            out[0] = len(s) - 1
    return out


def _order_of_names(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string of names, given their order by first name alone.

    ``fresh`` marks where the next name begins. Suffixes that still tie are compared by what
    follows, twice as far each time; all others keep their place.
    """
    n, reach = len(order), 1
    order, places = order.copy(), np.arange(n)
    rank = np.full(n, -1, dtype=np.int64)  # of each suffix: the place where its ties begin
    rank[order] = np.maximum.accumulate(np.where(fresh, places, 0))
    tied = places
    while True:
        alone = fresh & np.concatenate([fresh[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            return order
        suffixes = order[tied]
        after = np.where(suffixes + reach < n, rank[np.minimum(suffixes + reach, n - 1)] + 1, 0)
        keys = rank[suffixes] * (n + 1) + after
        by_key = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by_key], suffixes[by_key]
        order[tied] = suffixes
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(fresh, tied, 0))
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` holds integers from 1 to 511."""
    s = np.concatenate([text, [0]]).astype(np.uint16)
    small = _smaller_than_next(s)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(s)
    out = _induce(s, small, leftmost, sizes)
    if len(leftmost) > 1:
        # That order is right up to the next leftmost-smaller suffix; equal pieces share a name.
        is_leftmost = np.zeros(len(s), dtype=bool)
        is_leftmost[leftmost] = True
        pieces = out[is_leftmost[out]]
        stop = np.concatenate([leftmost[1:] + 1, [len(s)]])
        code = RunHasher(mix(s.astype(np.uint64) + np.uint64(1)))(leftmost, stop)
        where = np.searchsorted(leftmost, pieces)
        fresh = np.concatenate([[True], code[where][1:] != code[where][:-1]])
        out = _induce(s, small, leftmost[_order_of_names(where, fresh)], sizes)
    return out[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the text: length of the prefix its suffix shares with the one before it in order.

    Where the two suffixes also agree one character to the left, the value is
    one less than at the place before; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    known = np.ones(n, dtype=bool)
    at = np.flatnonzero((before > 0) & (np.arange(n) > 0))
    known[at] = text[at - 1] != text[before[at] - 1]
    length = np.zeros(n, dtype=np.int64)

    # Seven characters at a time, packed with nine bits each, then the rest one by one.
    padded = np.concatenate([text, np.zeros(7, text.dtype)]).astype(np.uint64)
    seven = np.zeros(n, dtype=np.uint64)
    for k in range(7):
        seven = (seven << np.uint64(9)) | padded[k : n + k]
    for values, stride in ((seven, 7), (text, 1)):
        live = np.flatnonzero(known & (before >= 0))
        while len(live):
            a, b = live + length[live], before[live] + length[live]
            inside = (a + stride <= n) & (b + stride <= n)
            live, a, b = live[inside], a[inside], b[inside]
            live = live[values[a] == values[b]]
            length[live] += stride
    source = np.maximum.accumulate(np.where(known, np.arange(n), 0))
    return np.where(known, length, np.maximum(0, length[source] - (np.arange(n) - source)))
