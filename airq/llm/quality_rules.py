"""Quality rules for text, kept as a ledger of bit masks.

Every rule is evaluated once per text. The ledger holds what was measured and one bit for
each rule that failed. A policy is a named choice of rules; judging a policy, comparing
versions of one or asking what a single rule costs reads the bits alone, never the texts.

The rules are those published for web corpora: enough words, words of usual length, few
symbols, mostly words with letters, few list items and cut-off lines, and little repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.text import slices

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letter_words", "n_list_lines", "n_cut_lines")
# A rule's place is its bit in the ledger, so new rules go at the end. Each states a failure.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "list_lines": "10 * n_list_lines > 9 * n_lines",
    "cut_lines": "10 * n_cut_lines > 3 * n_lines",
}
# Versions stay as they are once used; a change of mind is a new version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}


def mask(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy, given by name or as its rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def repeated_words(words: list[bytes], text_of: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which words lie in a run of ``window`` words that its text has twice or more.

    ``text_of`` has the number of each word's text. Runs are compared through numbers given
    to all distinct runs of one, two, four and eight words, so equal numbers mean equal words.
    """
    hit = np.zeros(len(words) + 1, np.int64)
    n = len(words) - window + 1
    if n > 0:
        codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
        size = 1
        while size < window:
            step = min(size, window - size)
            codes = pd.factorize(codes[:-step] * (codes.max() + 1) + codes[step:])[0].astype(np.int64)
            size += step
        inside = np.flatnonzero(text_of[:n] == text_of[window - 1:])
        runs = pd.factorize(codes[inside] * (int(text_of[-1]) + 1) + text_of[inside])[0]
        starts = inside[np.bincount(runs)[runs] > 1]
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + window, -1)
    return np.cumsum(hit[:-1]) > 0


def measure(texts: list[str | None]) -> np.ndarray:
    """One row of :data:`MEASURES` per text."""
    found = np.zeros((len(texts), len(MEASURES)), np.int64)
    words: list[bytes] = []
    for row, text in zip(found, texts):
        if not text:
            continue
        raw = text.encode()
        own = raw.split()
        words += own
        solid = raw.translate(None, WHITE)
        lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
        bare = [x.strip() for x in lines]
        row[:] = (len(own), len(text) - len(raw) + len(solid), len(solid) - len(solid.translate(None, SYMBOLS)),
                  len(lines) - len(set(lines)), 0, len(lines),
                  len(own) - sum(not w.translate(None, NOT_LETTERS) for w in own),
                  sum(x.startswith((b"- ", b"* ", "•".encode())) for x in bare),
                  sum(x.endswith((b"...", "…".encode())) for x in bare))
    text_of = np.repeat(np.arange(len(texts)), found[:, 0])
    found[:, 4] = np.bincount(text_of[repeated_words(words, text_of)], minlength=len(texts))
    return found


def ledger(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc`` (the key), all :data:`MEASURES` and ``failed``, the bits of the rules that failed.

    One row per row of ``docs``, repeated ones included. A null or empty text has no words
    and fails the rule on few words.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1)):
                part = batch.slice(start, length)
                columns = measure(part.column(1).to_pylist()).T
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["doc", *MEASURES])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    schema = rows.select("doc").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    bits = [f"if({failure}, {1 << n}L, 0L)" for n, failure in enumerate(RULES.values())]
    return rows.mapInArrow(work, schema).withColumn("failed", F.expr(" | ".join(bits)))


def passes(policy: str | tuple[str, ...], failed: str = "failed") -> Column:
    """Whether a text of the ledger fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policies: tuple[str, ...] = tuple(POLICIES)) -> DataFrame:
    """What each rule does in each policy.

    Columns: ``policy``, ``rule``, ``texts`` (all), ``kept`` by the policy, ``failing`` the
    rule, and ``only``: texts that this rule alone rejects, which the policy would keep
    without it. Texts are first counted by their bits, so the work doesn't grow with the
    number of policies. An empty ledger gives no rows.
    """
    names = list(RULES)
    asked = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(mask(p)).alias("mask"), F.lit(1 << names.index(rule)).alias("bit"))
                      for p in policies for rule in POLICIES[p]])
    patterns = entries.groupBy("failed").agg(F.count("*").alias("n"))
    judged = patterns.select("n", "failed", F.explode(asked).alias("a")).select("n", "failed", "a.*")
    bits = F.col("failed").bitwiseAND(F.col("mask"))
    return judged.groupBy("policy", "rule").agg(
        F.sum("n").alias("texts"),
        F.sum(F.when(bits == 0, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(bits.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(bits == F.col("bit"), F.col("n")).otherwise(0)).alias("only"))
