"""Intermediate tables on the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaic.session import checkpoint_dir


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one job.

    Tables are written once and read back, which cuts the lineage and
    survives lost executors.  ``drop`` removes a table this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        """Path of a table or file folder called ``name``; it counts as written here."""
        self._written.add(name)
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read from there."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(name)


def split_count(spark: SparkSession) -> int:
    """Shuffle partitions of the session: what a cluster's owner sizes for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """``name`` as Spark reads it whole, dots and all."""
    return "`" + name.replace("`", "``") + "`"
