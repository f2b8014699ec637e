"""Column expressions and batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is.

    Text of one byte per character takes the built-in, which is much faster and
    does the same there.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def words(text: Column) -> Column:
    """Words of a text: runs of letters a-z, digits and non-ASCII characters, A-Z lower-cased.

    Null has none.
    """
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def slices(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of a text column that hold about ``most`` bytes each.

    A longer text is a stretch of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end - start
        start = end


def keep_given(rows: DataFrame, *names: str) -> DataFrame:
    """Make room for new columns: given ones called like them get ``_given`` added to their names."""
    for name in names:
        kept = name
        while kept in rows.columns:
            kept += "_given"
        rows = rows.withColumnRenamed(name, kept)
    return rows
