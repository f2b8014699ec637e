"""Corpus jobs over the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Every job takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import (bpe, collocations, decontamination, passages, pii, quality_rules, sharding, simhash,
                      token_alignment, topk, toxicity, url_filters)
from airq.sources.tables import read_table

SHARDS = 16
TOXIC_FROM = 0.4
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents' ids, and of the texts decoded from them."""
    encoded = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"))
    counted = encoded.select("doc_id", bpe.token_count().alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return (bpe.decode(counted)
            .select("doc_id", "n_tokens", "ids_sha256",
                    F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A shard and slot for each document, and its shard once there is one more."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), "doc_id", "text",
                                    sharding.even_tree(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its URL."""
    rules = spark.createDataFrame(URL_RULES, url_filters.RULE_SCHEMA)
    return url_filters.judge_urls(read_table(spark, root, "pages"), "page_id", "url", rules)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of low and toxic content per document, and whether it counts as toxic."""
    return judged_toxic(read_table(spark, root, "documents").select("doc_id", "text"), root).drop("text")


def judged_toxic(docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the chain's probabilities and ``toxic``, fitted on the labelled ones."""
    labels = read_table(docs.sparkSession, root, "labels")
    chain = toxicity.fit_chain(docs, "doc_id", "text", labels, ("quality", "toxic"))
    return (toxicity.predict_chain(docs, "text", chain)
            .withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the items they are from."""
    found = decontamination.contamination(
        read_table(spark, root, "documents"), "doc_id", "text",
        read_table(spark, root, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk.top_products(read_table(spark, root, "embeddings"), "vec_id", "embedding",
                             F.col("vec_id") % 50 == 0)


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_private(read_table(spark, root, "documents"), "doc_id", "text")
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long) as n_{kind}")
              for kind in pii.KINDS]
    return found.select(F.col("doc").alias("doc_id"), *counts,
                        F.sha2(pii.span_list("base").cast("binary"), 256).alias("base_sha256"),
                        pii.span_list("spans").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    left = passages.remove_repeats(read_table(spark, root, "documents"), "doc_id", "text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes them."""
    entries = quality_rules.ledger(read_table(spark, root, "documents"), "doc_id", "text")
    return entries.select(F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", (~quality_rules.passes("base")).alias("base_failed"),
                          quality_rules.passes("web-1").alias("kept"), "failed")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its pairs are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = token_alignment.align_tokens(read_table(spark, root, "documents"), "doc_id", "text", groups=digest)
    return found.select(F.col("doc").alias("doc_id"), *token_alignment.COUNTS, "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of two or three words that stand together more often than by chance, by language."""
    return collocations.collocations(read_table(spark, root, "documents"), "text", "lang")
