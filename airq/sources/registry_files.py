"""The device registry as headered CSV files, in any historical layout.

A multi-file CSV read binds columns by position, so files whose headers differ
(the 9-column layout, the older 8-column one without ``is_indoor``, or any
column order) would be silently mixed up. Files are therefore grouped by
their header line first, each group is read with a schema in that group's
column order, and the groups are united by column name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schema as S

# RFC 4180 quoting, and no trimming: names keep their leading and trailing spaces.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_registry_csv(df: DataFrame, path: str, columns: list[str] | None = None,
                       mode: str = "errorifexists") -> str:
    """Write registry rows as headered CSV in the given column layout."""
    cols = columns or S.REGISTRY_COLUMNS
    writer = df.select(*cols).write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def csv_headers(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """First line of every CSV file under ``path``: ``(file, header)``.

    Only lines of each file's first split are considered, and those are read
    in order by a single task, so the earliest of them is the header.
    """
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
             .text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), "value",
                     F.monotonically_increasing_id().alias("pos")))
    return lines.groupBy("file").agg(F.min_by("value", "pos").alias("header"))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       pattern: str = "*.csv") -> DataFrame:
    """Every headered CSV file under ``path`` in the columns of ``schema``.

    Files are grouped by header line and each group is read in its own column
    order; a column a layout lacks comes back as NULL, and columns outside the
    schema are dropped. Only the distinct header lines and file paths reach
    the driver.
    """
    types = {f.name: f.dataType for f in schema.fields}
    layouts = csv_headers(spark, path, pattern).groupBy("header").agg(
        F.collect_list("file").alias("files")).collect()
    parts = []
    for row in layouts:
        names = [n.strip().strip('"') for n in row["header"].split(",")]
        file_schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
        reader = spark.read.schema(file_schema)
        for k, v in CSV_OPTIONS.items():
            reader = reader.option(k, v)
        df = reader.csv(row["files"])
        parts.append(df.select(*[(F.col(c) if c in names else F.lit(None).cast(types[c])).alias(c)
                                 for c in types]))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_registry_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Every registry CSV file under ``path``, bound by header name.

    Rows from the older 8-column layout come back with a NULL ``is_indoor``.
    """
    return read_csv_by_header(spark, path, S.REGISTRY_SCHEMA, pattern)
