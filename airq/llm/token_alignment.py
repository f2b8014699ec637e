"""Align the tokens of two tokenizers and count how often their ids stand for each other.

Both tokenizers encode a text; where tokens of both end at the same byte, the text is cut
into groups. Within a group every token of one is linked to those of the other that share
bytes with it.

Documents are dealt into blocks. Each pair of linked ids has, per block, a bitmap of the
documents that hold it, kept as one plane per binary digit of the number of links. Joining
the planes by OR and counting bits gives the documents of a pair in a block, and blocks add
up. The same bitmaps then carry each pair's count back to the documents that hold it. Only
bytes with a bit set are stored, so a rare pair takes a few bytes a block, and no step
handles links one by one outside the block they are from.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airq.llm.bpe import SPLIT, byte_alphabet, read_vocabulary
from airq.llm.text import slices
from airq.session import scratch_path

BLOCK_BYTES = 4 << 20
STRETCHES_KEPT = 300_000
# No token of either vocabulary reaches across a single space between two words.
GAP = re.compile(r"(?<=\S)(?= \S)")
UNEVEN = re.compile(r"\s\s|\s\Z|\A\s")
# Eight documents of a block: a plane's number, which eight, and their bits.
PLANE_BYTE = np.dtype([("plane", "u1"), ("at", "<u2"), ("bits", "u1")])
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# Rows of documents fill the first of these, rows of pairs the last four.
FIELDS = {"block": pa.int64(), "place": pa.int32(), **dict.fromkeys(COUNTS, pa.int64()), "groups": pa.string(),
          "a": pa.int32(), "b": pa.int32(), "docs": pa.int64(), "bitmap": pa.binary()}


class Stretches:
    """Ids of one vocabulary for numbered stretches of text, one after the other."""

    def __init__(self):
        self.ids, self.ends = array("q"), array("q", [0])

    def add(self, ids: list[int]) -> None:
        """Note the ids of the next stretch."""
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these stretches in a row, and how many each has."""
        ends = np.array(self.ends)
        n = ends[numbers + 1] - ends[numbers]
        at = np.arange(n.sum()) + np.repeat(ends[numbers + 1] - np.cumsum(n), n)
        return np.array(self.ids)[at], n


class Aligned(NamedTuple):
    """Some texts' numbers of tokens, groups and links, groups as text, and all links."""

    counts: dict[str, np.ndarray]
    groups: list[str]
    link_text: np.ndarray
    link_pair: np.ndarray


class Aligner:
    """Encodes texts with both vocabularies and remembers stretches it has seen."""

    def __init__(self, spec: str, model: bytes):
        file = json.loads(spec)
        letters = byte_alphabet()
        added = {t["content"] for t in file.get("added_tokens", ())}
        ids = {bytes(letters[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in added}
        made = [ids[bytes(letters[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)]
                for m in file["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("the ids of the byte-level vocabulary must be in the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT.pattern, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size = np.zeros(max(ids.values()) + 1, np.int64)
        self.a_size[list(ids.values())] = [len(token) for token in ids]
        self.b_size = np.array([len(token) for token in self.b_bytes])
        # Every id with what can follow it in the list of groups.
        self.listed = [f"{i}{end}" for i in range(max(len(self.a_size), len(pieces))) for end in ",|;"]
        # Some vocabularies have pieces of several words; texts then stay whole.
        self.apart = not any("▁" in p.lstrip("▁") for p in pieces)
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.left, self.right = Stretches(), Stretches()

    def _stretches(self, text: str) -> list[str]:
        """The parts of " " + ``text`` that can be encoded on their own."""
        if not self.apart:
            return [" " + text]
        if UNEVEN.search(text):
            return GAP.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def _learn(self, parts: list[str]) -> None:
        """Number and encode stretches; -1 stands for those that the tokens don't give back."""
        for part, pieces in zip(parts, self.b.encode([p[1:] for p in parts], num_threads=1)):
            if b"".join([self.b_bytes[i] for i in pieces]) == part.encode():
                self.number[part] = len(self.left.ends) - 1
                self.left.add(self.a.encode_ordinary(part))
                self.right.add(pieces)
            else:
                self.number[part] = -1

    def align(self, texts: list[str | None]) -> Aligned:
        """Tokens, groups and links of texts; none where a token list doesn't give the text back."""
        if len(self.number) > STRETCHES_KEPT:
            self._clear()
        split = [self._stretches(t) if t else [] for t in texts]
        self._learn(sorted({p for parts in split for p in parts if p not in self.number}))
        numbers = [[self.number[p] for p in parts] for parts in split]
        numbers = [[] if -1 in parts else parts for parts in numbers]
        text_of = np.repeat(np.arange(len(texts)), [len(parts) for parts in numbers])
        flat = np.fromiter((n for parts in numbers for n in parts), np.int64)
        a, n_a = self.left.of(flat)
        b, n_b = self.right.of(flat)
        text_a, text_b = np.repeat(text_of, n_a), np.repeat(text_of, n_b)
        # Mark in all texts' bytes where tokens of each end. A link is a stretch between two
        # marks, and a group one between two places where both end.
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        marks = np.zeros(end_a[-1] + 1 if len(a) else 0, np.uint8)
        marks[end_a] |= 1
        marks[end_b] |= 2
        ends = marks[marks > 0].astype(np.int64)
        i, j = np.cumsum(ends & 1) - (ends & 1), np.cumsum(ends >> 1) - (ends >> 1)
        both = ends == 3
        counts = {"n_a": text_a, "n_b": text_b, "n_groups": text_a[i[both]], "n_links": text_a[i]}
        return Aligned({k: np.bincount(v, minlength=len(texts)) for k, v in counts.items()},
                       self._listed(a, b, i[both], j[both], np.bincount(np.concatenate([text_a, text_b]),
                                                                        minlength=len(texts))),
                       text_a[i], a[i] << 16 | b[j])

    def _listed(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                sizes: np.ndarray) -> list[str]:
        """Groups as text, from the place of each group's last tokens and each text's number of tokens."""
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        entries = np.empty(len(a) + len(b), np.int64)
        follows_a, follows_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        follows_a[last_a], follows_b[last_b] = 1, 2
        entries[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = a * 3 + follows_a
        entries[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b * 3 + follows_b
        ends = np.cumsum(sizes)
        listed = self.listed.__getitem__
        return ["".join(map(listed, entries[end - size:end].tolist()))[:-1] for end, size in zip(ends, sizes)]


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    """One per Python worker and pair of vocabularies."""
    return Aligner(spec, model)


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of the links ``pairs[i]`` in document ``docs[i]`` (below 65,536) of a block.

    Returns the distinct pairs, each one's number of documents, the end of its bytes, and the
    bytes of all as :data:`PLANE_BYTE`.
    """
    held, times = np.unique(pairs << 16 | docs, return_counts=True)
    if not len(held):
        return held, held, held, np.empty(0, PLANE_BYTE)
    planes = [np.flatnonzero(times >> k & 1) for k in range(int(times.max()).bit_length())]
    key = np.concatenate([(held[rows] >> 16 << 24) | k << 16 | (held[rows] & 0xFFFF) for k, rows in enumerate(planes)])
    key.sort()
    first = np.flatnonzero(np.diff(key >> 3, prepend=-1))  # of each eight documents
    cells = np.empty(len(first), PLANE_BYTE)
    cells["plane"], cells["at"] = key[first] >> 16 & 0xFF, (key[first] & 0xFFFF) >> 3
    cells["bits"] = np.bitwise_or.reduceat(np.uint8(1) << (key & 7).astype(np.uint8), first)
    owner = key[first] >> 24
    # OR of a pair's planes, then the number of bits.
    place = np.argsort(owner << 13 | cells["at"], kind="stable")
    spot = (owner << 13 | cells["at"])[place]
    starts = np.flatnonzero(np.diff(spot, prepend=-1))
    bits = np.bitwise_count(np.bitwise_or.reduceat(cells["bits"][place], starts))
    ids, at = np.unique(spot[starts] >> 13, return_index=True)
    return ids, np.add.reduceat(bits.astype(np.int64), at), np.searchsorted(owner, ids, "right"), cells


def links_in(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index into ``cells``, document and number of links for every bit that is set."""
    row, bit = np.nonzero(np.unpackbits(cells["bits"][:, None], axis=1, bitorder="little"))
    return row, cells["at"][row].astype(np.int64) * 8 + bit, np.int64(1) << cells["plane"][row].astype(np.int64)


def _postings(found: list[Aligned]) -> dict:
    """Columns of a block's pairs, from the links of its texts."""
    first = np.cumsum([0] + [len(part.groups) for part in found])
    pairs, docs, until, cells = pair_bitmaps(np.concatenate([part.link_pair for part in found]),
                                             np.concatenate([part.link_text + n for part, n in zip(found, first)]))
    offsets = np.concatenate([[0], until * PLANE_BYTE.itemsize]).astype(np.int32)
    bitmap = pa.Array.from_buffers(pa.binary(), len(pairs),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(cells.tobytes())])
    return {"a": pairs >> 16, "b": pairs & 0xFFFF, "docs": docs, "bitmap": bitmap}


def _blocks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Rows of documents, and rows of pairs whenever a block is full."""
    block, size, docs = TaskContext.get().partitionId() << 32, 0, 0
    found: list[Aligned] = []
    schema = None

    def rows(columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = np.full(n, block)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, f.type) if f.name not in columns else columns[f.name]
             if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema],
            schema=schema)

    for batch in batches:
        schema = schema or pa.schema([("doc", batch.column(0).type), *FIELDS.items()])
        for start, length in slices(batch.column(1), BLOCK_BYTES // 2):
            part = batch.slice(start, length)
            texts = part.column(1).to_pylist()
            new = aligner.align(texts)
            yield rows({"doc": part.column(0), "place": np.arange(docs, docs + length), **new.counts,
                        "groups": new.groups})
            found.append(new._replace(groups=[None] * length))
            docs += length
            size += sum(map(len, filter(None, texts)))
            if size >= BLOCK_BYTES or docs > 50_000:
                yield rows(_postings(found))
                block, size, docs, found = block + 1, 0, 0, []
    if found:
        yield rows(_postings(found))


def _returned(block: pa.Table) -> pa.Table:
    """For each document of a block, its links to best partners and the counts of all."""
    bitmaps = block["bitmap"].to_pylist()
    row, place, times = links_in(np.frombuffer(b"".join(bitmaps), PLANE_BYTE))
    pair = np.repeat(np.arange(len(bitmaps)), [len(x) // PLANE_BYTE.itemsize for x in bitmaps])[row]
    best, total = np.zeros((2, place.max() + 1), np.int64)
    np.add.at(best, place, times * block["best"].to_numpy()[pair])
    np.add.at(total, place, times * block["n"].to_numpy()[pair])
    docs = np.unique(place)
    return pa.table({"block": pa.repeat(block["block"][0], len(docs)), "place": docs.astype(np.int32),
                     "n_best": best[docs], "count_sum": total[docs]})


def align_tokens(docs: DataFrame, key: str, text: str, vocabulary: str | None = None,
                 model: bytes | None = None, groups: Column | None = None) -> DataFrame:
    """Per row: ``doc`` (the key), numbers of tokens, groups and links, ``groups`` and scores.

    ``groups`` lists the aligned ids as ``a1,a2|b1;a3|b2,b3``; what is needed of this column
    alone can be asked for by an expression, which spares moving long lists. A pair of ids counts the rows
    that hold it linked: ``count_sum`` adds this up over a text's links, and ``n_best`` has
    the links whose count is the highest of their first id, ties included.

    Texts that are null or empty, or that the tokens don't give back byte by byte, have no
    tokens: zeros and an empty ``groups``. Repeated rows count each. ``vocabulary`` is the
    text of a byte-level tokenizer file, ``model`` the content of a sentence-piece model; by
    default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    if model is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
            model = f.read()
    files = spark.sparkContext.broadcast((vocabulary or read_vocabulary(), model))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    schema = rows.select("doc").schema
    for name, kind in FIELDS.items():
        schema = schema.add(name, from_arrow_type(kind))
    path = scratch_path(spark, "token-links")
    rows.mapInArrow(lambda batches: _blocks(batches, _aligner(*files.value)), schema).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(schema).parquet(path)

    pairs = written.where("bitmap is not null").select("block", "a", "b", "docs", "bitmap")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    # At most one row per id of the other vocabulary, so no window is large.
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("a"))).cast("long"))
    scores = (pairs.join(counts, ["a", "b"]).select("block", "bitmap", "n", "best").groupBy("block")
              .applyInArrow(_returned, "block long, place int, n_best long, count_sum long"))
    none = F.lit(0).cast("long")
    listed = written.where("bitmap is null").select(
        "block", "place", "doc", *COUNTS, (F.col("groups") if groups is None else groups).alias("groups"))
    return (listed.join(scores, ["block", "place"], "left")
            .select("doc", *COUNTS, F.coalesce("n_best", none).alias("n_best"),
                    F.coalesce("count_sum", none).alias("count_sum"), "groups"))
