"""Writers for output tables.

An output table is a folder of versions. Each write lands in a new
``version=<sortable id>`` sub-folder, and the version counts as committed once
Spark has written its ``_SUCCESS`` marker at job commit. Readers take the newest
committed version, so a table is replaced all at once, a reader never sees a
half-written table, and a run stopped part-way leaves only an uncommitted
folder that is ignored when the run is started again. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when absent)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    path = path.rstrip("/")
    return [n for n in list_names(spark, path)
            if n.startswith(VERSION_PREFIX)
            and path_exists(spark, f"{path}/{n}/{COMMIT_MARKER}")]


def current_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a table, or None."""
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def new_version_id() -> str:
    """A version id that sorts by creation time and is unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, header: bool = True) -> str:
    """Publish ``df`` as the new current version of the table at ``path``."""
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", header).csv(target)
    else:
        writer.format(fmt).save(target)
    return target


def read_current(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema=None) -> DataFrame:
    """The newest committed version of a table written by :func:`write_table`."""
    current = current_version_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append rows to an insert-only table such as the device registry."""
    df.write.mode("append").format(fmt).save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))
    return path
