"""The rule ledger against plain Python, its policies and ablations."""

import re
from collections import Counter

from airq.llm import quality_rules as Q

LINE = "one two three four five six seven eight nine ten"
# Made-up texts with repetition, symbols, odd white space and no words at all.
TEXTS = [None, "", " \n\t ", "word", f"{LINE}\n{LINE}\n\n{LINE} ", " ".join(f"w{i}é" for i in range(300)),
         "# $ % & | < > * x\n- item\n- item\n* other...", "a b\x0bc\x0cd\r\ne " * 9, "x " * 40_000,
         " ".join(["red", "green", "blue"] * 4 + [str(i) for i in range(30)])]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    hit = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "lone", None)],
                                 "id long, text string, failed string")
    rows = {r["doc"]: r for r in Q.ledger(docs, "id", "text").collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i][m] for m in Q.MEASURES[:5]) == by_hand(text), text
    assert rows[None]["n_words"] == 1 and len(rows) == len(TEXTS) + 1


def test_policies_and_ablations_read_the_bits(spark):
    few, long_words, symbols = (1 << list(Q.RULES).index(r) for r in ("few_words", "long_words", "symbols"))
    entries = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,), (long_words,)],
                                    "failed long")
    assert [r[0] for r in entries.select(Q.passes("base")).collect()] == [True, False, False, True, True, True]
    assert entries.where(Q.passes(("symbols",))).count() == 3
    found = {(r["policy"], r["rule"]): r[2:] for r in Q.ablations(entries).collect()}
    assert found["base", "few_words"] == (6, 4, 2, 2)
    assert found["web-1", "few_words"] == (6, 1, 2, 1)
    assert found["web-1", "symbols"] == (6, 1, 3, 2)
    assert found["web-1", "cut_lines"] == (6, 1, 0, 0)


def test_no_texts(spark):
    entries = Q.ledger(spark.createDataFrame([], "id long, text string"), "id", "text")
    assert entries.count() == 0 and Q.ablations(entries).count() == 0
