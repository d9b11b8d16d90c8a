"""Table sinks that replace a whole table, as Parquet folders under the output folder.

Tables that change by merges are kept by ``voltaic.plans.versions``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import output_dir


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                folder: str | None = None) -> DataFrame:
    """Replace the stored table ``name`` with ``df``; return it, also as a temporary view.

    Tables are Parquet folders under ``folder`` (default: ``tables`` under
    the output folder), replaced by path, so a new session can replace a
    table an earlier one wrote without a shared catalog.
    """
    spark = df.sparkSession
    path = os.path.join(folder, name) if folder else table_folder(spark, "tables", name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.parquet(path)
    if partition_by:
        stored = stored.select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_folder(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_dir(spark), *parts)


def write_partitioned(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """Replace the Parquet folder at ``path`` with ``df``, partitioned by ``partition_by``.

    The rebalance hint lets adaptive execution split a hot partition value
    over several tasks and merge small ones, so each folder gets files of a
    sensible size instead of one file per task and value.
    """
    df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)


def files_mark(*tables: DataFrame) -> str:
    """A mark of the files that tables are read from; it changes with any file's name, size or time of change."""
    marks = []
    for df in tables:
        files = df.select(*[f"_metadata.{x}" for x in ("file_path", "file_size", "file_modification_time")]).distinct()
        marks.append("-".join(str(x) for x in files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()))
    return hashlib.md5(" ".join(marks).encode()).hexdigest()
