"""Encode texts to byte-pair token ids and decode them, with exact ids.

Byte-pair encoding has one encoding for every prefix of a word, so each prefix has
one last token. The encoder finds it for all prefixes from left to right: a suffix
automaton over the vocabulary gives the tokens that end there, and the right one is
the token that the merge rules would keep apart from the last token of the prefix
before it. Following these last tokens back from the end gives the ids. The work per
word is linear in its length, whatever its merges.

Token ids are kept packed, four little-endian bytes each, as training jobs read them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.text import keep_given

WORDS_KEPT = 300_000
PAIRS_KEPT = 250_000
# How byte-level vocabularies split text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word always starts at a space that something other than white space follows.
CHUNK = re.compile(r"(?= \S)")
UNEVEN = re.compile(r"\s\s|\s\Z")
NEVER = float("inf")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(c): b for c, b in [*zip(plain, plain), *((256 + i, b) for i, b in enumerate(rest))]}


class Vocabulary:
    """A byte-level vocabulary with its merges, read from the text of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_alphabet()
        plain = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        ids = {plain[t]: i for t, i in spec["model"]["vocab"].items()}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.added = added
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.bytes_of = {**{i: b for b, i in ids.items()}, **{i: t.encode() for t, i in added.items()}}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: its merge's rank and parts
        whole = {i for b, i in ids.items() if len(b) == 1}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (ids[plain[t]] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            token = ids[self.bytes_of[left] + self.bytes_of[right]]
            self.rank[left, right] = rank
            if token in self.made:
                continue
            self.made[token] = rank, left, right
            # Tokens that the merges never leave whole can't be in an encoding.
            if left in whole and right in whole and self._apart(left, right, rank):
                whole.add(token)
        self._pairs = 0
        self._build({b: i for b, i in ids.items() if i in whole})

    def _apart(self, left: int, right: int, joined: float = NEVER) -> bool:
        """Whether no merge crosses the border of two neighbours before rank ``joined``.

        Goes back through the merges that made the tokens at the border, latest first.
        A crossing merge wins if its rank comes before those of the merges that take
        its parts away; on equal ranks the merge further left goes first.
        """
        left_until = right_until = joined
        while True:
            rank = self.rank.get((left, right), NEVER)
            if rank < left_until and (rank <= right_until if right_until != joined else rank < joined):
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_until, _, left = left_made
            else:
                right_until, right, _ = right_made

    def _build(self, tokens: dict[bytes, int]) -> None:
        """Suffix automaton of all tokens: steps by byte, suffix links, and the length of
        each state's longest string. A token is always the longest string of its state."""
        step, link, length = [{}], [-1], [0]
        state_of = {}
        for word, token in tokens.items():
            last = 0
            for c in word:
                known = step[last].get(c)
                if known is not None and length[known] == length[last] + 1:
                    last = known
                    continue
                if known is None:
                    new = len(step)
                    step.append({})
                    length.append(length[last] + 1)
                    link.append(0)
                    at = last
                    while at >= 0 and c not in step[at]:
                        step[at][c] = new
                        at = link[at]
                    if at >= 0:
                        link[new] = self._split(step, link, length, at, c)
                    last = new
                else:
                    last = self._split(step, link, length, last, c)
            state_of[last] = token
        # The tokens that end a state's longest string, longest first, as a linked list.
        # Each has the tokens that were tried before it, with whether they fit; -1 is the start.
        nodes: list = [None] * len(step)
        nodes[0] = {}, 0, None, None, None
        self._fitting = []
        for s in sorted(range(1, len(step)), key=length.__getitem__):
            link_node = nodes[link[s]]
            found = shorter = link_node[3]
            if s in state_of:
                self._fitting.append({-1: True})
                found = state_of[s], length[s], shorter, self._fitting[-1]
            nodes[s] = {}, length[s], link_node, found, shorter
        for node, steps in zip(nodes, step):
            node[0].update((c, nodes[s]) for c, s in steps.items())
        self._start = nodes[0]

    @staticmethod
    def _split(step: list, link: list, length: list, at: int, c: int) -> int:
        """The state whose longest string is that of ``at`` plus ``c``, cloned if need be."""
        target = step[at][c]
        if length[target] == length[at] + 1:
            return target
        clone = len(step)
        step.append(dict(step[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = clone
        while at >= 0 and step[at].get(c) == target:
            step[at][c] = clone
            at = link[at]
        return clone

    def _fits(self, before: int, token: int, tried: dict[int, bool]) -> bool:
        """Whether ``token`` can follow ``before``, remembered in ``tried``."""
        if self._pairs >= PAIRS_KEPT:
            self._pairs = 0
            for known in self._fitting:
                known.clear()
                known[-1] = True
        self._pairs += 1
        fits = tried[before] = self._apart(before, token)
        return fits

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word."""
        last, back = [-1], [0]
        steps, longest, link, whole, part = self._start
        size = end = 0
        for c in word:
            end += 1
            while (node := steps.get(c)) is None:
                steps, size, link, _, _ = link
            steps, longest, link, whole, part = node
            size += 1
            # A state's longest string may be longer than what was matched.
            found, taken, shorter, tried = whole if size == longest else part
            while not (tried[before] if (before := last[end - taken]) in tried
                       else self._fits(before, found, tried)):
                found, taken, shorter, tried = shorter
            last.append(found)
            back.append(taken)
        ids = []
        while end:
            ids.append(last[end])
            end -= back[end]
        return ids[::-1]


class Encoder:
    """Encodes texts with a vocabulary, remembering the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._packed = {i: i.to_bytes(4, "little") for i in vocabulary.bytes_of}
        # Words, and stretches from space to space, which are often a word.
        self._seen: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        return self._keep(word, b"".join(map(self._packed.__getitem__, self.vocabulary.encode_word(word.encode()))))

    def _chunk(self, chunk: str) -> bytes:
        words = SPLIT.findall(chunk)
        if len(words) == 1:
            return self._word(chunk)
        seen = self._seen.get
        return self._keep(chunk, b"".join([seen(w) or self._word(w) for w in words]))

    def _keep(self, text: str, packed: bytes) -> bytes:
        if len(text) < 64:
            if len(self._seen) >= WORDS_KEPT:
                self._seen.clear()
            self._seen[text] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if UNEVEN.search(text):
            chunks = CHUNK.split(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + x for x in rest]]
        seen = self._seen.get
        return b"".join([seen(c) or self._chunk(c) for c in chunks])

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; none for null."""
        special = self.vocabulary.special
        if not text or not special or not special.search(text):
            return self._plain(text or "")
        out, at = [], 0
        for found in special.finditer(text):
            out += [self._plain(text[at:found.start()]),
                    np.array([self.vocabulary.added[found[0]]], "<u4").tobytes()]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    """One per Python worker and vocabulary, as building the automaton takes a second."""
    return Encoder(Vocabulary(spec))


@lru_cache(maxsize=2)
def _token_bytes(spec: str) -> list[bytes]:
    model = json.loads(spec)
    letters = byte_alphabet()
    found = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in model.get("added_tokens", ())}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def read_vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


def _replace(rows: DataFrame, column: str, new: str, kind: str, function) -> DataFrame:
    """``rows`` with ``new`` in place of ``column``, made from it by ``function``.

    A given column called ``new`` is kept under that name with ``_given`` added.
    """
    if new != column:
        rows = keep_given(rows, new)
    others = [c for c in rows.columns if c != column]
    fields = [rows.schema[c] for c in others]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([function(x.as_py()) for x in batch.column(len(others))],
                            pa.binary() if kind == "binary" else pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*others, new])

    schema = type(rows.schema)(fields).add(new, kind)
    return rows.select(*others, column).mapInArrow(work, schema)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids",
           vocabulary: str | None = None) -> DataFrame:
    """Replace the text column by packed token ids; the other columns stay.

    Ids equal those of the tokenizers library for the same file, without tokens added
    around a text; special tokens written in a text become their ids. A null or empty
    text has no ids. ``vocabulary`` is the text of a tokenizer file.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    return _replace(docs, text, ids, "binary", lambda t: _encoder(spec.value).encode(t))


def decode(encoded: DataFrame, ids: str = "ids", text: str = "text",
           vocabulary: str | None = None) -> DataFrame:
    """Replace packed token ids by their text, special tokens included."""
    spec = encoded.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def work(packed: bytes | None) -> str:
        tokens = _token_bytes(spec.value)
        found = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join([tokens[i] for i in found]).decode("utf-8", "replace")

    return _replace(encoded, ids, text, "string", work)


def token_count(ids: str = "ids"):
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
