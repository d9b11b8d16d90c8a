"""Session helpers: a tuned SparkSession and the shared folders a job writes to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on.  Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time; the session time
# zone is pinned so that dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "voltaic.output.dir"


def build_session(app_name: str = "voltaic", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_dir(spark: SparkSession) -> str:
    """Folder that holds the tables a job writes.

    ``voltaic.output.dir`` wins; otherwise the session's warehouse folder,
    which on a cluster is shared storage.
    """
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
    if value.startswith("file:"):
        value = value[len("file:"):]
    return value.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set under the output folder, so that
    checkpoints land on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = os.path.join(output_dir(spark), "_checkpoints")
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir() or value


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage where a small intermediate result feeds several
    actions, so the upstream plan runs once instead of once per action (and
    once, not twice, as an uncached ``checkpoint()`` would).
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"voltaic-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
