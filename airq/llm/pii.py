"""Find personal data by fixed formats, then more of it by the words around it.

Formats (e-mail address, IP address, card number, international phone number) give the
first identifiers. The words before them are candidate patterns. Patterns and the values
they introduce form a graph: a pattern is as good as the values it introduces, and a value
as good as its best pattern. A few rounds of scoring spread trust from the first
identifiers; values that trusted patterns introduce are then reported too, if they look
like the kind at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_TRUST = 0.8
LEAST_VALUES = 3
# Possessive repeats and the look-behinds change no match; they keep the search linear in
# long runs of letters or digits. \G lets an address start right where the last one ended.
_LOCAL = r"A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace({0}, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": rf"x.value rlike '^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
    "card": f"length({_DIGITS.format('x.value')}) between 16 and 19 and luhn_check({_DIGITS.format('x.value')})",
    "phone": f"length({_DIGITS.format('x.value')}) between 8 and 15",
}
# What a value found by its context must look like.
LIKE = {
    "email": "value rlike '^[^@]+@[^@]*[A-Za-z][^@]*$'",
    "ip": "value rlike '^[0-9A-Fa-f]+([.:][0-9A-Fa-f]*){3,7}$'",
    "card": f"length({_DIGITS.format('value')}) between 12 and 19 and value rlike '^[0-9-]+$'",
    "phone": f"length({_DIGITS.format('value')}) between 7 and 15 and value rlike '^[0-9().-]+$'",
}
_SPANS = "array<struct<start:int,end:int,value:string,gap:string>>"
# Stands for an identifier among the words before another one.
_OTHER = "<id>"
_BLOCK_BITS = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """The running ``join`` of an array of numbers, such as their running sum.

    Each round joins every number with the one twice as far back as the round before, so a
    long array takes a few rounds and not a copy for each element. Zeros stand before it.
    """
    steps = F.array(*[F.lit(1 << i) for i in range(31)])

    def doubled(done: Column, step: Column) -> Column:
        back = F.concat(F.array_repeat(F.lit(0), step), F.slice(done, F.lit(1), F.size(done) - step))
        return F.zip_with(done, back, join)

    return _let(numbers, lambda all: F.aggregate(F.filter(steps, lambda k: k < F.size(all)), all, doubled))


def _matches(text: str, pattern: str) -> Column:
    """All matches as ``start``, ``end`` (characters, end exclusive), ``value`` and the ``gap``
    since the match before."""
    quoted = "r'" + pattern + "'"
    found = F.expr(f"""filter(zip_with(regexp_extract_all({text}, {quoted}, 0), split({text}, {quoted}, -1),
                                       (value, gap) -> struct(value, gap)), x -> x.value is not null)""")

    def placed(found: Column) -> Column:
        sizes = F.transform(found, lambda x: F.char_length(x["gap"]) + F.char_length(x["value"]))
        return F.zip_with(found, _running(sizes, lambda x, y: x + y), lambda x, end: F.struct(
            (end - F.char_length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
            x["gap"].alias("gap")))

    return _let(found, placed)


def _in_context(matches: str) -> Column:
    """Tokens as ``start``, ``end``, ``value`` and ``pattern``: the two words before them, or null.

    A match starts at a token's first digit or @; what the token has before that is the end
    of the gap. Words are taken from as far back as need be. An identifier on the way counts
    as a word, but two of them are no pattern.
    """
    other = F.array(F.lit(_OTHER))

    def token(x: Column, parts: Column) -> Column:
        head = F.element_at(parts, -1)
        before = F.slice(parts, F.greatest(F.size(parts) - 2, F.lit(1)), F.least(F.size(parts) - 1, F.lit(2)))
        value = F.rtrim(F.concat(head, x["value"]), F.lit(".,;:!?)\"'"))
        start = x["start"] - F.char_length(head)
        return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                        F.filter(before, lambda w: w != "").alias("words"))

    def pattern(words: Column) -> Column:
        last = F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), F.lit(2))
        return F.when((F.size(words) > 1) & (F.size(F.array_remove(last, _OTHER)) > 0),
                      F.lower(F.array_join(last, " ")))

    def joined(x: Column, last: Column) -> Column:
        further = F.when(F.size(last["words"]) == 0, other).otherwise(last["words"])
        words = F.when(last.isNull(), x["words"]).otherwise(F.concat(further, other, x["words"]))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
                        _let(words, pattern).alias("pattern"))

    tokens = F.transform(matches, lambda x: _let(F.split(x["gap"], r"\s+"), lambda parts: token(x, parts)))
    return _let(tokens, lambda t: F.zip_with(t, F.slice(F.concat(F.array(F.lit(None)), t), F.lit(1), F.size(t)), joined))


def _base(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Spans of each format per row, and ``mentions``: tokens with a digit or @ that follow
    a pattern of two words."""
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"),
                       F.coalesce(F.col(text), F.lit("")).alias("t"))
    none = F.array().cast(_SPANS)
    for kind in KINDS:
        sign = {"email": "@", "phone": "+"}.get(kind)
        has = F.contains("t", F.lit(sign)) if sign else F.col("t").rlike(
            r"[0-9]\.[0-9]" if kind == "ip" else r"[0-9](?:[\x20-]?[0-9]){15}")
        rows = rows.withColumn(kind, F.when(has, _matches("t", FORMATS[kind])).otherwise(none))
        rows = rows.withColumn(kind, F.expr(f"filter({kind}, x -> {VALID[kind]})"))
        rows = rows.withColumn(kind, F.transform(kind, lambda x: x.dropFields("gap")))
    rows = rows.withColumn("matches", F.when(F.col("t").rlike("[0-9@]"), _matches("t", r"[0-9@]\S*+")).otherwise(none))
    mentions = F.filter(_in_context("matches"), lambda x: x["pattern"].isNotNull())
    return rows.select("doc", "text_hash", *KINDS, mentions.alias("mentions"))


def _discovered(base: DataFrame) -> DataFrame:
    """``doc``, ``text_hash`` and spans ``kind``, ``start``, ``end`` that trusted patterns add."""
    tokens = (base.select("doc", "text_hash", F.inline("mentions"))
              .select("*", F.lit(None).cast("string").alias("kind"), (F.col("end") - 1).alias("at")))
    known = base.select("doc", "text_hash", F.inline(F.concat(*[F.expr(
        f"""transform({k}, x -> struct(x.start as start, x.end as end, x.value as value,
                                       cast(null as string) as pattern, '{k}' as kind, x.start as at))""")
        for k in KINDS])))
    # For each token, the identifiers that start before its end.
    so_far = Window.partitionBy("doc", "text_hash").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    latest = {k: F.max(F.when(F.col("kind") == k, F.struct("start", "end", "value"))).over(so_far) for k in KINDS}
    tokens = tokens.unionByName(known).withColumns({f"in_{k}": v for k, v in latest.items()}).where("kind is null")
    over = {k: F.coalesce(F.col(f"in_{k}.end") > F.col("start"), F.lit(False)) for k in KINDS}
    opens = {k: over[k] & (F.col(f"in_{k}.start") >= F.col("start") - 1) for k in KINDS}
    # A seed's value is all of the identifier, which may hold spaces.
    seed = F.coalesce(*[F.when(opens[k], F.struct(F.lit(k).alias("kind"), F.col(f"in_{k}.value").alias("value")))
                        for k in KINDS])
    inside = over["email"] | over["ip"] | over["card"] | over["phone"]
    tokens = (tokens.withColumn("_seed", seed).where(F.col("_seed").isNotNull() | ~inside)
              .select("doc", "text_hash", "pattern", F.coalesce("_seed.value", "value").alias("value"), "start", "end",
                      F.col("_seed.kind").alias("seed")))
    edges = tokens.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= LEAST_VALUES)
    edges = edges.join(sizes, "pattern").checkpoint()
    values = edges.where("seed is not null").select("value", F.col("seed").alias("kind"),
                                                    F.lit(1.0).alias("trust")).distinct()
    for _ in range(ROUNDS):
        patterns = (edges.join(values, "value").groupBy("pattern", "kind")
                    .agg(F.sum("trust").alias("sum"), F.first("size").alias("size"),
                         F.count(F.when(F.col("seed") == F.col("kind"), 1)).alias("seeds"))
                    .where(F.col("seeds") >= LEAST_VALUES)
                    .select("pattern", "kind", (F.col("sum") / F.col("size")).alias("trust")))
        values = (edges.join(patterns, "pattern")
                  .select("value", "kind", F.when(F.col("seed") == F.col("kind"), 1.0)
                          .when(F.col("seed").isNotNull(), 0.0).otherwise(F.col("trust")).alias("trust"))
                  .groupBy("value", "kind").agg(F.max("trust").alias("trust")))
    trusted = patterns.where(F.col("trust") >= LEAST_TRUST).select("pattern", "kind")
    like = F.coalesce(*[F.when(F.col("kind") == k, F.expr(LIKE[k])) for k in KINDS])
    return (tokens.where("seed is null").join(trusted, "pattern").where(like)
            .select("doc", "text_hash", "kind", "start", "end").distinct())


def find_private(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return ``doc`` (the key), ``text_hash`` and arrays ``base`` and ``spans`` for every row.

    Elements are ``order`` (place of the kind in :data:`KINDS`), ``start``, ``end`` (in
    characters, end exclusive) and ``kind``, sorted. ``base`` has what the formats match,
    ``spans`` also what was found by context. A null text is empty and has neither;
    repeated rows stay, each with the same result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base = _base(docs, key, text).checkpoint()
    listed = F.concat(*[F.expr(
        f"transform({k}, x -> struct({n} as order, x.start as start, x.end as end, '{k}' as kind))")
        for n, k in enumerate(KINDS)])
    number = F.coalesce(*[F.when(F.col("kind") == k, n) for n, k in enumerate(KINDS)])
    more = (_discovered(base).groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_list(F.struct(number.alias("order"), "start", "end", "kind")).alias("more")))
    rows = base.select("doc", "text_hash", listed.alias("base"))
    same = rows["doc"].eqNullSafe(more["_doc"]) & (rows["text_hash"] == more["_hash"])
    return (rows.join(more, same, "left")
            .select("doc", "text_hash", "base", F.when(F.col("more").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _masked(blocks: Column, spans: Column) -> Column:
    """A text, given in blocks of equal length, with the kinds of sorted spans in their place.

    What stands between two spans is cut from the blocks that hold it.
    """
    ends = _running(F.transform(spans, lambda x: x["end"]), lambda x, y: F.greatest(x, y))

    def piece(x: Column, at: Column) -> Column:
        block = F.shiftright(at, _BLOCK_BITS)
        size = F.when(x.isNull(), F.shiftleft(F.size(blocks), _BLOCK_BITS)).otherwise(F.greatest(x["start"] - at, F.lit(0)))
        held = F.slice(blocks, block + 1, F.shiftright(at + size, _BLOCK_BITS) - block + 1)
        between = F.substring(F.array_join(held, ""), at.bitwiseAND((1 << _BLOCK_BITS) - 1) + 1, size)
        return F.concat(between, F.when(x["end"] > at, F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise(""))

    # Each span meets the end of what is done before it; the last end meets none.
    return F.array_join(F.zip_with(spans, F.concat(F.array(F.lit(0)), ends), piece), "")


def mask_private(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, such as ``[email]``.

    All rows and columns stay; null texts stay null. Where spans overlap, the first one
    covers what they share.
    """
    found = (find_private(docs, key, text).where("size(spans) > 0")
             .select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
             .distinct())
    same = docs[key].eqNullSafe(found["_doc"]) & (F.xxhash64(docs[text]) == found["_hash"])
    body = _let(F.array_sort(F.transform("_spans", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))),
                lambda spans: _let(F.regexp_extract_all(docs[text], F.lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}"), F.lit(0)),
                                   lambda blocks: _masked(blocks, spans)))
    joined = docs.join(found, same, "left")
    return joined.select(*[F.when(F.col("_spans").isNull(), docs[c]).otherwise(body).alias(c)
                           if c == text else docs[c] for c in docs.columns])
