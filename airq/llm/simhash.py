"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits; a bit is 1 if more than half of the document's shingle
hashes have it set. Distinct fingerprints are joined with themselves by walking a
binary trie over their bits: pairs of trie nodes go down together, their differing
bits add up, and a pair is dropped as soon as it has more than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.components import component_edges
from airq.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PAIRS_AT_ONCE = 1 << 19
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, unsigned; 0 if it has no words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], SEED) for s, e in
                          zip(starts[:len(words) - last].tolist(), ends[last:].tolist())),
                         np.uint64, len(words) - last)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The key column and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words)
                                 for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
            .mapInArrow(work, f"key {kind}, fingerprint long")
            .withColumnRenamed("key", key))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the linked positions ``a`` and ``b`` in one component each; labels are roots."""
    while True:
        a, b = labels[a], labels[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        labels[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further


def _changes(labels: np.ndarray) -> np.ndarray:
    """How often the label has changed up to each position."""
    return np.cumsum(np.diff(labels, prepend=labels[:1]) != 0)


def trie_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Component roots, as positions, of sorted fingerprints within each group.

    A trie node is a range of positions with common leading bits. Pairs of nodes are
    walked depth first in blocks, so memory stays bounded however many pairs a dense
    group has; pairs of nodes that are one component already are dropped. Neighbours are
    linked first, which makes most of a dense group one component before the walk.
    """
    labels = np.arange(len(prints))
    close = np.flatnonzero((groups[1:] == groups[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits))
    _merge(labels, close, close + 1)
    changes = _changes(labels)
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    after = np.append(first[1:], len(prints))
    many = after - first > 1
    first, after = first[many], after[many]
    ones = {}
    stack = [(63, np.stack([first, after, first, after, np.zeros_like(first)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        joined = ((changes[pairs[0]] == changes[pairs[1] - 1]) & (changes[pairs[2]] == changes[pairs[3] - 1])
                  & (labels[pairs[0]] == labels[pairs[2]]))
        pairs = pairs[:, ~joined]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0][single], pairs[2][single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        if near.any():
            _merge(labels, a[near], b[near])
            changes = _changes(labels)
        pairs = pairs[:, ~single]
        if not pairs.shape[1] or bit < 0:
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(
                ([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        count, (lo1, hi1, lo2, hi2, diff) = ones[bit], pairs
        mid1, mid2 = hi1 - count[hi1] + count[lo1], hi2 - count[hi2] + count[lo2]
        two = lo1 != lo2
        below = np.concatenate([
            np.stack([lo1, mid1, lo2, mid2, diff]), np.stack([mid1, hi1, mid2, hi2, diff]),
            np.stack([lo1, mid1, mid2, hi2, diff + 1]),
            np.stack([mid1, hi1, lo2, mid2, diff + 1])[:, two]], axis=1)
        keep = ((below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
                & ~((below[0] == below[2]) & (below[1] - below[0] == 1)))
        stack.append((bit - 1, below[:, keep]))
    return labels


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most
    ``max_bits`` apart, directly or through others.

    The bits are cut into ``max_bits + 2`` blocks. Two close fingerprints agree in at
    least two whole blocks, so each fingerprint goes to one group for every two blocks,
    and a trie join within the groups finds every close pair.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << i for i in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    chosen = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    routed = (prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])))
              .select(F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("place"),
                      "fingerprint"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                # The last group may go on in the next batch.
                cut = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
            else:
                cut = held.shape[1]
            if cut:
                place, found = held[0][:cut], held[1][:cut].view(np.uint64)
                order = np.lexsort((found, place))
                found = found[order]
                roots = trie_links(place[order], found, max_bits)
                linked = roots != np.arange(cut)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[linked].view(np.int64)),
                     pa.array(found[roots[linked]].view(np.int64))], ["a", "b"])
                held = held[:, cut:]

    return (routed.repartition("place").sortWithinPartitions("place")
            .mapInArrow(work, "a long, b long").distinct())


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Return the key column, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key reachable over links, the row's own included.
    Null and wordless texts have fingerprint zero and are linked like any other.
    Repeated rows stay; null keys name no component. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    joined = component_edges(near_fingerprints(distinct.select("fingerprint"), max_bits))
    classes = (distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("_root", F.coalesce("component", "fingerprint")))
    least = classes.groupBy("_root").agg(F.min("_least").alias("component_id"))
    named = classes.select("fingerprint", "_root").join(least, "_root")
    return (marked.join(named, "fingerprint")
            .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
