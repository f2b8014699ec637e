"""Phrase counts, scores and ranks against plain Python."""

import random
import re
from collections import Counter, defaultdict

from airq.llm import collocations as C


def by_hand(rows, least, most, covered=50):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(n >= least and 100 * n >= covered * a and p in (q[:2], q[1:])
                                   for q, n in f.items() if len(q) == 3):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), a, l, r, score))
        out += [(lang, rank, phrase.decode(), a, l, r, total, score)
                for rank, (_, _, phrase, a, l, r, score) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def strongest(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    return sorted(tuple(r) for r in C.collocations(docs, "text", "lang", **options).collect())


def test_equals_plain_python(spark):
    draw = random.Random(5)
    # Made-up words with prefixes of each other, control characters and letters outside ASCII.
    words = ["a", "ab", "A", "b", "b\x01", "É", "é", "c\x00", "東京", "-", "a b"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                     for _ in range(draw.randrange(90))), draw.choice(["en", "en", "en", "", None])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("red green blue " * 50, "fr"), ("tea", "de")] + [rows[0]] * 5
    for most in (7, 5000):
        assert strongest(spark, rows, most=most) == by_hand(rows, 10, most)
    assert strongest(spark, rows, least=2, covered=90) == by_hand(rows, 2, 2000, 90)


def test_counts_beyond_64_bits(spark):
    phrases = spark.createDataFrame([(3_000_000_000, 3_000_000_001)], "a long, l long")
    exact = C.exact_score("a", "l", "l")
    assert phrases.select(exact).first()[0] == 10**6 * 3_000_000_000**2 // 3_000_000_001**2


def test_no_texts(spark):
    assert strongest(spark, []) == [] == strongest(spark, [(None, "en"), ("", "en"), (" , ", "en")])
