"""Turn counted copies of a row back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies that one task makes of a row.
COPIES_PER_TASK = 1 << 20


def expand_copies(counted: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its column ``copies`` says, numbered from 0 in ``copy``.

    A row with very many copies is made in chunks that are spread over tasks.
    """
    others = [c for c in counted.columns if c != copies]
    big = F.col(copies) > COPIES_PER_TASK
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / COPIES_PER_TASK))
    few = counted.where(~big).withColumn("_chunk", F.lit(0).cast("long"))
    many = counted.where(big).withColumn("_chunk", F.explode(chunks)).repartition(*others, "_chunk")
    start = F.col("_chunk") * COPIES_PER_TASK
    end = F.least(F.col(copies), start + COPIES_PER_TASK) - 1
    return few.unionByName(many).select(*others, F.explode(F.sequence(start, end)).alias("copy"))
