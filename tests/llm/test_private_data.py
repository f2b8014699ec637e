"""Identifiers in long texts, in odd contexts, and against plain regular expressions.

All identifiers here are made up.
"""

import random
import re
import time

from airq.llm import pii


def by_hand(text):
    def luhn(digits):
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return total % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0]))


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = pii.find_private(docs, "id", "text").select("doc", pii.span_list("base"), pii.span_list("spans")).collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_formats_equal_plain_expressions(spark):
    draw = random.Random(4)
    parts = ["a@b.co", "x.y+z@mail-1.example.org", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (235) 555-3801", "+1", "é", "日本", ".", " ", "\n", "@", "00", "-", "word "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(300)] + [None, ""]
    assert [base for base, _ in found(spark, texts)] == [by_hand(t) for t in texts]


def test_patterns_reach_over_long_names_and_other_identifiers(spark):
    texts = [f"write to user{i}@example.org today" for i in range(6)] + ["write to " + "b" * 90 + "@localhost today"]
    texts += [f"mail z{i}@b.com, phone +1 (235) 555-380{i}" for i in range(6)] + ["mail z@b.com, phone 235-555-3899"]
    spans = found(spark, texts)
    assert spans[6] == ("", "email:9:109") and spans[13] == ("email:5:12", "email:5:12,phone:20:32")


def test_masking_equals_plain_replacement(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice(["é", "x y ", f"u{i}@b.org", "z" * 3000, f" 10.0.0.{i} "]) for i in range(60))
             for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    masked = {r["id"]: r["text"] for r in pii.mask_private(docs, "id", "text").collect()}
    for n, (_, spans) in enumerate(found(spark, texts)):
        out, at = "", 0
        for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(","))):
            if end > at:
                out, at = out + texts[n][at:max(start, at)] + f"[{kind}]", end
        assert masked[n] == out + texts[n][at:]


def test_time_follows_the_length_of_a_text(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"at {i} u{i}@b.org" for i in range(n)))], "id long, text string")
        start = time.monotonic()
        assert pii.mask_private(docs, "id", "text").first()["text"].count("[email]") == n
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 16 * max(1.0, seconds(5_000))
