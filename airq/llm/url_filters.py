"""Judge URLs by allow and block rules on hosts and path prefixes.

Each URL is expanded into host suffixes and path prefixes, the expressions a rule
could be written as. Expressions meet rules in an equi-join on a 32-bit prefix of
their SHA-256 digest; the whole digest then confirms the match, and the longest rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.text import ascii_lower

RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Null and texts without ``://`` have an empty host.
    """
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")),
                                        r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")),
                            r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def judge_urls(pages: DataFrame, key: str, url: str, rules: DataFrame,
               default: str = "allow") -> DataFrame:
    """Return the key column, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains, if the URL's path starts with the rule's; of several the longest
    (host and path together) wins, then the longer host, then ``block``. ``rule``
    is its host and path, null where no rule fits; such URLs get ``default``.
    Repeated rows are judged alike, and other columns of the input are left out.
    Rules with a null or empty host, or a null verdict, fit nothing.
    """
    rules = (rules.select(ascii_lower(F.col("host")).alias("rule_host"),
                          F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .where("length(rule_host) > 0 and verdict is not null"))
    # Only these numbers of labels and path lengths can equal a rule, so a URL is
    # expanded to no others. Both are bounded by the longest URL, not by the rules.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.collect_set(F.char_length("rule_path")).alias("lengths")).first()
    places = pages.select(F.col(key), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    labels, lengths = sorted(sizes["labels"]), sorted(sizes["lengths"])
    if not labels:
        return places.select(key, "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    prefixed = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    prefixed = prefixed.withColumn("short", F.substring("digest", 1, 8))
    fits = (places.select("host", "path").where("host != ''").distinct()
            .withColumn("suffix", F.explode(F.array(*[F.lit(n) for n in labels])))
            .where(F.size(F.split("host", r"\.")) >= F.col("suffix"))
            .withColumn("suffix", F.expr("substring_index(host, '.', -suffix)"))
            .withColumn("prefix", F.explode(F.array(*[F.lit(n) for n in lengths])))
            .where(F.char_length("path") >= F.col("prefix"))
            .withColumn("prefix", F.substring(F.col("path"), F.lit(1), F.col("prefix")))
            .withColumn("found", _digest(F.col("suffix"), F.col("prefix")))
            .withColumn("short", F.substring("found", 1, 8))
            .join(prefixed, "short").where("found = digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(
                (F.char_length("rule_host") + F.char_length("rule_path")).alias("size"),
                F.char_length("rule_host").alias("host_size"),
                (F.col("verdict") == "block").alias("blocks"),
                F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best")))
    return (places.join(fits, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
