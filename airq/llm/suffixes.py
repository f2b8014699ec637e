"""Suffix arrays and common prefixes of many short texts at once, in numpy."""

from __future__ import annotations

import numpy as np


PAD = 8


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of all texts, each padded with a byte that UTF-8 never has, and
    where each begins."""
    data = np.frombuffer(b"".join([t + b"\xff" * PAD for t in texts]), np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(t) + PAD for t in texts])[:-1])).astype(np.int64)


def suffix_array(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of :func:`join_texts` data, sorted by the text from there to its text's end.

    Larsson-Sadakane refinement: suffixes are sorted by their first bytes, then only those
    still tied are sorted by the rank of what follows, which doubles the compared length.
    Equal suffixes stay in order of position.
    """
    n = len(data)
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    # Eight bytes as one number, first byte highest.
    heads = np.ndarray((n,), ">u8", data.tobytes() + b"\xff" * PAD, 0, (1,)).astype(np.uint64)
    heads[ends - np.arange(n) < PAD] = np.uint64(2**64 - 1)  # within the padding: no text of the next
    order = np.argsort(heads, kind="stable")
    ranks = np.empty(n, np.int64)
    heads = heads[order]
    first = np.concatenate(([True], heads[1:] != heads[:-1]))
    ranks[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = ~(first & np.append(first[1:], True))
    length, longest = PAD, int(np.diff(np.append(starts, n)).max())
    while length < longest and tied.any():
        slots = np.flatnonzero(tied)
        rows = order[slots]
        group, after = ranks[rows], rows + length
        after = np.where(after < ends[rows], ranks[np.minimum(after, n - 1)], n)
        by = np.argsort(group * (n + 1) + after, kind="stable")
        rows, group, after = rows[by], group[by], after[by]
        order[slots] = rows
        first = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
        ranks[rows] = np.maximum.accumulate(np.where(first, slots, 0))
        tied[slots] = ~(first & np.append(first[1:], True))
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in ``order``.

    Kasai's rule: a suffix shares at most one byte less than the suffix one position
    earlier did, so comparison goes on from there. All texts, which begin at ``starts``,
    are walked abreast. Lengths stop at ``limit``.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(limit, np.uint8)])
    found = np.zeros(n, np.int64)
    ends = np.append(starts[1:], n)
    at, stop, shared = starts.copy(), ends, np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        shared = np.where(other < 0, 0, np.maximum(shared - 1, 0))
        active = np.flatnonzero((other >= 0) & (shared < limit))
        while len(active):
            here, there = at[active] + shared[active], other[active] + shared[active]
            active = active[(here < stop[active]) & (padded[here] == padded[there])]
            shared[active] += 1
            active = active[shared[active] < limit]
        found[at] = shared
        at = at + 1
        live = at < stop
        at, stop, shared = at[live], stop[live], shared[live]
    return found[order]
