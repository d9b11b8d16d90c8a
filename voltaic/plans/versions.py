"""Stored tables that change by whole commits.

Each partition value has a folder per version.  A numbered commit record names
the folders that make up the table and the inputs applied so far, so both change
together: a stop before the record is published leaves the last version, a stop
after it the new one.  Readers follow the last record.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltaic.operators.joins import salted_join
from voltaic.operators.upsert import latest_per_key


class CommitLog:
    """Numbered commit records under ``root``, and the data folders they name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def last_commit(self) -> dict | None:
        """The record in force: number, folder per partition value, folders of applied inputs."""
        path, store = self._path("commits")
        names = [x.getPath().getName() for x in store.listStatus(path)] if store.exists(path) else []
        names = [x for x in names if x.endswith(".json") and not x.startswith((".", "_"))]
        if not names:
            return None
        return json.loads(self.spark.read.text(f"{self.root}/commits/{max(names)}", wholetext=True).first()[0])

    def _publish(self, record: dict) -> None:
        """Put the record under its number in one step; fails if another writer took the number."""
        partial, store = self._path(f"commits/.{uuid.uuid4().hex}")
        out = store.create(partial)
        out.write(json.dumps(record).encode())
        out.close()
        final, _ = self._path(f"commits/{record['number']:012d}.json")
        if store.exists(final) or not store.rename(partial, final):
            raise RuntimeError(f"{self.root} was changed by another writer; run the job again")

    def _write(self, rows: DataFrame, split: Column) -> dict[str, str]:
        """Write rows into a new folder; returns the folder of each value of ``split``."""
        name = f"data/{uuid.uuid4().hex}"
        rows.withColumn("_part", split).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.root}/{name}")
        path, store = self._path(name)
        parts = [x.getPath().getName() for x in store.listStatus(path) if x.isDirectory()]
        self._written.update(f"{name}/{x}" for x in parts)
        return {x.removeprefix("_part="): f"{name}/{x}" for x in parts}

    def applied(self) -> DataFrame:
        """Ids (``payload_id``) of all inputs applied so far."""
        folders = [f"{self.root}/{x}" for x in (self.last_commit() or {"applied": []})["applied"]]
        return self.spark.read.schema("payload_id long").parquet(*folders) if folders else self.spark.createDataFrame([], "payload_id long")

    def _keep_ids(self, applied: DataFrame) -> str:
        """Write ids of applied inputs; returns their folder."""
        name = f"applied/{uuid.uuid4().hex}"
        applied.select("payload_id").write.parquet(f"{self.root}/{name}")
        return name

    def _drop_unused(self, old: set[str], new: set[str]) -> None:
        """Remove folders that this object wrote and the new record no longer names."""
        for name in self._written & (old - new):
            self._delete(name)
            self._written.discard(name)

    def _delete(self, name: str) -> None:
        path, store = self._path(name)
        store.delete(path, True)


class VersionedTable(CommitLog):
    """The table kept under ``root``, split by column ``partition_by``, which must be part of every key."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "year"):
        super().__init__(spark, root)
        self.partition_by = partition_by

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows``."""
        self._publish({"number": 0, "parts": self._write(rows, F.col(self.partition_by)), "applied": [], "schema": rows.schema.json()})

    def _read(self, record: dict, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(record["schema"]))
        folders = [f"{self.root}/{record['parts'][x]}" for x in parts if x in record["parts"]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The table as of the last commit."""
        record = self.last_commit()
        return self._read(record, list(record["parts"]))

    def merge(self, batch: DataFrame, keys: list[str], applied: DataFrame | None = None, order: list[str] | None = None) -> None:
        """Upsert ``batch`` by ``keys`` and record the inputs ``applied`` in the same commit; start the table if there is none.

        The batch is computed once.  Only partitions that it touches are read
        and written again.  Replaced folders that this object wrote are removed
        afterwards.
        """
        record, reduced = self.last_commit(), f"batches/{uuid.uuid4().hex}"
        latest = latest_per_key(batch, keys, order)
        if record is None:
            self.create(latest)
            record = self.last_commit()
            if applied is None:
                return
        latest = latest.select(*self._read(record, []).columns)
        latest.write.parquet(f"{self.root}/{reduced}")
        latest = self.spark.read.schema(latest.schema).parquet(f"{self.root}/{reduced}")
        columns = latest.columns
        touched = [str(x[0]) for x in latest.select(self.partition_by).distinct().collect()]
        kept = salted_join(self._read(record, touched), latest.select(*keys), keys, "left_anti").select(*columns)
        ids = [] if applied is None else [self._keep_ids(applied)]
        parts = record["parts"] | (self._write(kept.unionByName(latest), F.col(self.partition_by)) if touched else {})
        self._publish(record | {"number": record["number"] + 1, "parts": parts, "applied": [*record["applied"], *ids]})
        self._drop_unused(set(record["parts"].values()), set(parts.values()))
        self._delete(reduced)


class TableSet(CommitLog):
    """Several tables under ``root`` that change together.

    ``replace`` writes new rows beside the old ones, and ``read`` sees them at
    once; others see nothing until ``publish`` puts all changes in one record.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.record = self.last_commit() or {"number": -1, "tables": {}, "applied": [], "notes": {}}
        self.tables = dict(self.record["tables"])

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table, or only the given parts of it."""
        table = self.tables[name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        folders = [f"{self.root}/{x}" for part, x in table["parts"].items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, split: Column | None = None, parts: list[str] | None = None) -> DataFrame:
        """Put ``rows`` in place of the given parts, or of the whole table; ``split`` says which part a row belongs to."""
        kept = {} if parts is None else {part: x for part, x in self.tables[name]["parts"].items() if part not in parts}
        written = self._write(rows, F.lit("all") if split is None else split)
        self.tables[name] = {"parts": kept | written, "schema": rows.schema.json()}
        return self.read(name)

    def publish(self, applied: DataFrame | None = None, notes: dict | None = None) -> None:
        """Make all changes, the ids of the inputs they come from and any ``notes`` the state in force."""
        ids = [] if applied is None else [self._keep_ids(applied)]
        old, self.record = self.record, {"number": self.record["number"] + 1, "tables": self.tables, "applied": [*self.record["applied"], *ids],
                                         "notes": self.record["notes"] | (notes or {})}
        self._publish(self.record)
        self.tables = dict(self.tables)
        self._drop_unused(*({x for table in r["tables"].values() for x in table["parts"].values()} for r in (old, self.record)))
