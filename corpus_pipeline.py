"""Prepare the table ``documents`` for training: clean, deduplicate, mask and encode it.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last returns token ids in place of the text. Stages are written as
Parquet in the shared folder and read again, so a lost executor costs one stage at most.

Null and empty texts are kept, but as they are near duplicates of each other, one of them
stays. So does one of several equal rows. A column called like one that the last stage adds
is kept under its name with ``_given`` added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import bpe, decontamination, pii, queries, simhash
from airq.llm.text import keep_given
from airq.session import scratch_path
from airq.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on the labelled ones, doesn't reject."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return queries.judged_toxic(rows, root).where("not toxic").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    groups = simhash.near_duplicates(docs, "doc_id", "text")
    kept = (groups.where("doc_id <=> component_id").groupBy(F.col("doc_id").alias("_id"))
            .agg(F.count("*").alias("_rows")))
    first = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]))
    # Only ids that occur more than once need their repeated rows compared.
    return (first.where("_rows = 1").select(*docs.columns)
            .unionByName(first.where("_rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"])))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.passage_matches(docs, "doc_id", "text", read_table(spark, root, "benchmark"),
                                            "item_id", "text").select("doc", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of each identifier in its place."""
    masked = pii.mask_private(docs, "doc_id", "text")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with packed token ids and their number instead of the text."""
    return bpe.encode(keep_given(docs, "n_tokens")).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
