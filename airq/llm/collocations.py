"""Find phrases whose words stand together more often than their parts would by chance.

Phrases are counted as language-model estimators count them, in sorted streams on disk
instead of one large table of counts. Tasks write sorted runs of three-word phrases with
their counts; runs are merged, and shorter phrases are counted on the way, as all that
start alike stand together. What is frequent is then kept in two orders. In prefix order a
phrase comes right after its own first parts, in suffix order right after its last parts,
so one pass over each stream gives the counts of all parts and of all longer phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.text import slices
from airq.session import ensure_checkpoint_dir

RUN_BYTES = 16 << 20
CUT = b"\xff"  # never part of UTF-8 text
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r\t", CUT * 10 + b" ")
BUCKETS_A_TASK = 4


def count_runs(texts: list[str], buckets: int) -> dict[int, bytes]:
    """Sorted runs of phrases with their counts, by bucket.

    Lines are ``word<tab>count`` and ``word word word<tab>count``; the last or the last two
    words are empty where a piece ends. All phrases with the same first two words share a
    bucket.
    """
    raw = CUT.join([t.encode() for t in texts] + [b""]).lower().translate(PIECES)
    words = [w for w in raw.replace(CUT, b" " + CUT + b" ").split(b" ") if w]
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    order = np.array(sorted(range(len(distinct)), key=lambda i: (distinct[i] != CUT, distinct[i])))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    at = rank[codes]
    names = [b"", *distinct[order[1:]]]
    if len(names) == 1:
        return {}
    digest = np.array([zlib.crc32(w) for w in names], np.int64)
    size = len(names)
    second = np.append(at[1:], 0)
    third = np.where(second == 0, 0, np.append(at[2:], [0, 0]))
    inside = at > 0
    pairs, pair = np.unique(at[inside] * size + second[inside], return_inverse=True)
    phrases, times = np.unique(pair * size + third[inside], return_counts=True)
    pair, last = np.divmod(phrases, size)
    first, middle = np.divmod(pairs[pair], size)
    bucket = (digest[first] * 31 + digest[middle]) % buckets
    lines: dict[int, list[bytes]] = {}
    for b, i, j, k, n in zip(bucket.tolist(), first.tolist(), middle.tolist(), last.tolist(), times.tolist()):
        lines.setdefault(b, []).append(b"%b %b %b\t%d" % (names[i], names[j], names[k], n))
    for i, n in enumerate(np.bincount(at, minlength=size).tolist()[1:], 1):
        lines.setdefault(int(digest[i] % buckets), []).append(b"%b\t%d" % (names[i], n))
    return {b: b"\n".join(found) for b, found in lines.items()}


def merge_runs(runs: list[bytes], least: int) -> Iterator[tuple[list[bytes], int]]:
    """Phrases of one to three words in a bucket's runs with their counts, if ``least`` or more.

    Sorting runs that are sorted already merges them. The number of all single words follows
    under no words at all.
    """
    words = seen = pair_seen = 0
    phrase, pair = b"", b" "
    for line in [*sorted(b"\n".join(runs).split(b"\n")), b"\t0"]:
        new, _, n = line.partition(b"\t")
        if new == phrase:
            seen += int(n)
            continue
        if b" " not in phrase:
            words += seen
            if seen >= least:
                yield [phrase], seen
        else:
            start, _, last = phrase.rpartition(b" ")
            if start != pair:
                if pair_seen >= least and not pair.endswith(b" "):
                    yield pair.split(b" "), pair_seen
                pair, pair_seen = start, 0
            pair_seen += seen
            if last and seen >= least:
                yield phrase.split(b" "), seen
        phrase, seen = new, int(n)
    if pair_seen >= least and not pair.endswith(b" "):
        yield pair.split(b" "), pair_seen
    yield [], words


def frequent_phrases(docs: DataFrame, text: str, language: str, least: int) -> DataFrame:
    """``lang``, ``words`` (one to three) and ``n`` of all phrases found ``least`` times or more.

    Rows without words hold parts of each language's number of words.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_A_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1), RUN_BYTES):
                part = batch.slice(start, length)
                texts: dict[str, list[str]] = {}
                for lang, body in zip(*(c.to_pylist() for c in part.columns)):
                    texts.setdefault(lang, []).append(body)
                for lang, own in texts.items():
                    for bucket, run in count_runs(own, buckets).items():
                        yield pa.RecordBatch.from_pydict({"lang": [lang], "bucket": [bucket], "run": [run]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, runs = None, []
        for batch in batches:
            for lang, bucket, run in zip(*batch.columns):
                if (lang, bucket) != key:
                    if runs:
                        yield merged(key[0], runs)
                    key, runs = (lang, bucket), []
                runs.append(run.as_py())
        if runs:
            yield merged(key[0], runs)

    def merged(lang: pa.Scalar, runs: list[bytes]) -> pa.RecordBatch:
        words, counts = zip(*merge_runs(runs, least))
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(words)), pa.array(words, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
             pa.array(counts, pa.int64())], ["lang", "words", "n"])

    rows = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (rows.mapInArrow(write, "lang string, bucket long, run binary")
            .repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
            .mapInArrow(merge, "lang string, words array<string>, n long"))


def _with_parts(phrases: DataFrame, key: Column, one: str, two: str, longer: str) -> DataFrame:
    """Read the stream of phrases in the order of ``key``, their words from one of both ends.

    Adds the counts of the ``one`` and ``two`` words at that end of each phrase, which come
    just before it, and of the most frequent ``longer`` phrase that has one word more at the
    other end.
    """
    rows = phrases.withColumn("_key", key)
    start = Window.partitionBy("lang", F.col("_key")[0])
    so_far = start.orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size("words")

    def latest(n: int) -> Column:
        return F.last(F.when(size == n, F.col("n")), ignorenulls=True).over(so_far)

    same_two = Window.partitionBy("lang", F.col("_key")[0], F.get("_key", F.lit(1)))
    return (rows.withColumns({one: latest(1), two: latest(2)})
            .withColumn(longer, F.max(F.when(size == 3, F.col("n"))).over(same_two)).drop("_key"))


def exact_score(phrase: str, left: str, right: str) -> Column:
    """1,000,000 x phrase x phrase / (left x right) of counts up to 10^16, rounded down."""
    a, l, r = (F.col(c).cast("decimal(16, 0)") for c in (phrase, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7, 0)") * (a * a), l * r)


def collocations(docs: DataFrame, text: str, language: str, least: int = 10, most: int = 2000,
                 covered: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of two or three words per language.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its
    parts, ``n`` (the language's words) and ``score``: 1,000,000 x a x a / (l x r), rounded
    down, for the cut of the phrase that gives the least. Phrases stay within punctuation and
    lines; A-Z count as a-z. A phrase needs ``least`` occurrences, and is left out where a
    longer one that contains it has ``covered`` percent of them or more. Ties go to the more
    frequent phrase, then to the first by its bytes.

    A null language is ``und``; null and empty texts have no words; repeated rows count each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = frequent_phrases(docs, text, language, least).checkpoint()
    totals = counted.where("size(words) = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = counted.where("size(words) > 0")
    phrases = _with_parts(phrases, F.col("words"), "first", "first_two", "longer_right")
    phrases = _with_parts(phrases, F.reverse("words"), "last", "last_two", "longer_left")

    def cut(after: int, left: str, right: str) -> Column:
        return F.struct(exact_score("n", left, right).alias("score"), F.lit(after), F.col(left).alias("l"),
                        F.col(right).alias("r"))

    best = (F.when(F.size("words") == 2, cut(1, "first", "last"))
            .otherwise(F.least(cut(1, "first", "last_two"), cut(2, "first_two", "last"))))
    longer = F.greatest("longer_right", "longer_left")  # of those that aren't null
    kept = (phrases.where("size(words) > 1").withColumn("best", best)
            .where((F.size("words") == 3) | longer.isNull() | (100 * longer < covered * F.col("n")))
            .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "best.l", "best.r",
                    "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
