"""Find benchmark passages in training documents with a positional inverted index.

Benchmark texts are cut into windows of consecutive words. The index holds, for
training documents, the positions of each window's rarest word together with the
words around it. Lists of the other words are thereby intersected at their offsets in
place: a look around each posting tells whether the whole phrase, or all its words in
any order, stand there. Windows with a word that no document has need no look at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.text import words
from airq.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
# Index terms are broadcast in blocks of at most this many 16-byte rows.
TERMS_AT_ONCE = 500_000


def _windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``item`` and ``phrase`` (the words of a window); a shorter item is one window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (items.select(F.col(key).alias("item"), words(F.col(text)).alias("w"))
            .where(F.size("w") > 0)
            .select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.slice("w", F.col("at"), F.lit(size)).alias("phrase")).distinct())


def _listed(positions: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``positions`` whose term is in ``terms``, a block of terms at a time."""
    blocks = -(-terms.count() // TERMS_AT_ONCE) or 1
    return reduce(DataFrame.unionByName, [
        positions.join(F.broadcast(terms.where(F.pmod("term", F.lit(blocks)) == n)), "term")
        for n in range(blocks)])


def passage_matches(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str,
                    item_text: str, window_words: int = WINDOW_WORDS,
                    proximity: bool = False) -> DataFrame:
    """Where windows of ``items`` occur in ``docs``.

    Returns ``doc`` (the key), ``text_hash``, ``item``, ``start`` (word number from 0),
    ``length`` in words and ``kind``: ``phrase`` for the exact words in order. With
    ``proximity``, also ``near`` where all words of a window stand within a window's
    length of its rarest word. Null texts have no words; repeated rows match alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = _windows(items, item_key, item_text, window_words)
    phrases = windows.select("phrase").distinct().withColumn("id", F.xxhash64("phrase"))
    terms = phrases.select("id", F.size("phrase").alias("length"),
                           F.posexplode("phrase").alias("offset", "word"))
    terms = terms.select("id", "length", "offset", F.xxhash64("word").alias("term")).checkpoint()
    tokens = docs.select(words(F.col(text)).alias("w"))
    counts = (_listed(tokens.select(F.explode("w").alias("word"))
                      .select(F.xxhash64("word").alias("term")), terms.select("term").distinct())
              .groupBy("term").agg(F.count("*").alias("n")))
    rarest = Window.partitionBy("id").orderBy("n", "offset")
    anchors = (terms.join(counts, "term")
               .withColumn("found", F.count("*").over(Window.partitionBy("id")))
               .where("found = length").withColumn("nth", F.row_number().over(rarest))
               .where("nth = 1").select("id", "term", "offset")
               .join(phrases, "id").select("term", "offset", "phrase").checkpoint())
    reach = window_words - 1
    index = (docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"),
                         words(F.col(text)).alias("w"))
             .select("doc", "text_hash", "w", F.posexplode("w").alias("pos", "word"))
             .withColumn("term", F.xxhash64("word")))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    postings = (_listed(index, anchors.select("term").distinct())
                .select("term", "doc", "text_hash", "pos", first.alias("first"),
                        F.slice("w", first + 1, F.lit(2 * reach + 1)).alias("around")))
    start = F.col("pos") - F.col("offset")
    length = F.size("phrase")
    in_order = (start >= 0) & (F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)),
                                       length) == F.col("phrase"))
    near = F.size(F.array_except("phrase", "around")) == 0 if proximity else F.lit(False)
    return (postings.join(anchors, "term")
            .withColumn("kind", F.when(in_order, "phrase").when(near, "near"))
            .where("kind is not null")
            .select("doc", "text_hash", "phrase", F.when(F.col("kind") == "phrase", start)
                    .otherwise(F.col("first")).alias("start"),
                    F.when(F.col("kind") == "phrase", length).otherwise(F.size("around"))
                    .alias("length"), "kind")
            .distinct().join(windows, "phrase").drop("phrase"))


def contamination(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str,
                  item_text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return per document the key, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any exact occurrence of a window; ``items`` is the
    sorted array of the items it came from, as strings. Documents without words, and all
    documents if ``items`` is empty, have zero hits. Repeated rows stay, each with the
    same result; other columns are left out.
    """
    found = passage_matches(docs, key, text, items, item_key, item_text, window_words)
    places = F.collect_set(F.struct("start", "length"))
    hit = F.array_distinct(F.flatten(F.transform(
        places, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))
    per_doc = found.groupBy("doc", "text_hash").agg(
        F.size(hit).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    counted = docs.select(F.col(key), F.xxhash64(text).alias("_hash"),
                          F.size(words(F.col(text))).cast("long").alias("n_words"))
    same = counted[key].eqNullSafe(per_doc["doc"]) & (counted["_hash"] == per_doc["text_hash"])
    return (counted.join(per_doc, same, "left")
            .select(counted[key], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
