"""Exact highest inner products by aggregating sorted lists without random access.

A vector is cut into parts. For a query, each part gives a list of all candidates sorted
by that part's share of the score. The lists are read from the top at equal depth. A
candidate met in some lists has a lower and an upper bound on its score; one not met yet
can't exceed the sum of the lists' last values. Reading stops when no outsider can reach
the best k, and the few candidates left get their whole scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
PARTS = 4
FIRST_DEPTH = 64
EXACT = float(1 << 53)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``id``, ``vector`` packed into blocks of one dimension: ``ids``, ``width``, ``data``.

    A block has each row once, so copies can't take the places of other candidates.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[tuple[int, bytes], None]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(width))
            return pa.RecordBatch.from_arrays([
                pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                pa.array([width], pa.int32()),
                pa.array([b"".join(vectors)], pa.binary())],
                ["ids", "width", "data"])

        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().astype("<f8")
            ends = np.cumsum([len(x) for x in batch.column(1)])
            for i, vector in zip(batch.column(0).to_pylist(), np.split(flat, ends[:-1])):
                rows_of = held.setdefault(len(vector), {})
                rows_of[i, vector.tobytes()] = None
                if len(rows_of) == size:
                    yield packed(len(vector))
        for width in list(held):
            yield packed(width)

    return rows.select("id", "vector").mapInArrow(work, "ids binary, width int, data binary")


def best_of_block(query: np.ndarray, vectors: np.ndarray, lists: np.ndarray, own: np.ndarray,
                  k: int) -> np.ndarray:
    """Positions of all candidates that can be among the k best for one query.

    ``lists`` has one row of part scores for each list; ``own`` marks what isn't a
    candidate. The caller ranks the positions by whole score.
    """
    n = lists.shape[1]
    least = lists.min(axis=1)
    depth = min(n, FIRST_DEPTH)
    while depth < n:
        tops = np.argpartition(lists, n - depth, axis=1)[:, n - depth:]
        last = np.take_along_axis(lists, tops, 1).min(axis=1)
        met = np.unique(tops)
        met = met[~own[met]]
        shares = lists[:, met]
        read = shares >= last[:, None]
        lower = np.where(read, shares, least[:, None]).sum(axis=0)
        upper = np.where(read, shares, last[:, None]).sum(axis=0)
        if len(met) >= k:
            bound = np.partition(lower, len(met) - k)[len(met) - k]
            if last.sum() < bound:
                return met[upper >= bound]
        depth *= 4
    return np.flatnonzero(~own)


def _answers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_ids, ids, width, query_data, data in zip(*[c.to_pylist() for c in batch.columns]):
            query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
            queries = np.frombuffer(query_data, "<f8").reshape(len(query_ids), width)
            vectors = np.frombuffer(data, "<f8").reshape(len(ids), width)
            # Rows of one id and score are the same row only if their vectors are.
            prints = [xxhash.xxh3_128_digest(v) for v in vectors]
            largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1)
            if largest >= EXACT:  # beyond whole numbers in doubles: Python's integers
                queries, vectors = (np.vectorize(int, otypes=[object])(x) for x in (queries, vectors))
            parts = [slice(*x) for x in zip(*[np.linspace(0, width, PARTS + 1).astype(int)[i:][:PARTS]
                                              for i in (0, 1)])]
            out = []
            for at in range(0, len(query_ids), 64):
                some = queries[at:at + 64]
                lists = np.stack([some[:, p] @ vectors[:, p].T for p in parts], axis=1)
                for query_id, query, shares in zip(query_ids[at:at + 64], some, lists):
                    found = best_of_block(query, vectors, shares, ids == query_id, k)
                    scores = shares[:, found].sum(axis=0)
                    best = sorted(zip((-scores).tolist(), ids[found].tolist(), found.tolist()))[:k]
                    out += [(int(query_id), i, min(max(int(-s), -(1 << 63)), (1 << 63) - 1), prints[place])
                            for s, i, place in best]
            if out:
                *numbers, marks = zip(*out)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers),
                                                  pa.array(marks, pa.binary())], ["query_id", "id", "score", "print"])


def top_products(vectors: DataFrame, key: str, vector: str, is_query, k: int = 5,
                 scale: int = 256) -> DataFrame:
    """The k candidates with the highest inner product for each query row.

    Components count as ``floor(scale * x)``. ``is_query`` is a condition on the rows;
    every other row is a candidate, queries of other keys included. Returns ``query_id``,
    ``rank`` from 1, the key column and ``score``; ties go to the smaller key, and scores
    beyond a long stay at its limit. Rows with a null key or vector, or with a null or
    non-finite component, take no part; vectors meet those of their own dimension. Rows
    that share a query's key aren't its candidates; a repeated candidate row counts once,
    and rows that repeat a query's key are searched as the one with the largest vector.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(finite)
            .select(F.col(key).alias("id"), whole.alias("vector"), is_query.alias("asks")))
    asked = rows.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = _blocks(rows, BLOCK_ROWS).withColumn("lane", F.xxhash64("ids"))
    lanes = blocks.select("lane", "width").distinct()
    queries = (_blocks(asked, QUERY_ROWS).toDF("query_ids", "width", "query_data")
               .join(lanes, "width").drop("width"))
    found = (queries.join(blocks, "lane").select("query_ids", "ids", "width", "query_data", "data")
             .mapInArrow(lambda batches: _answers(batches, k), "query_id long, id long, score long, print binary")
             .distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
