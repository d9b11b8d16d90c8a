"""One typed table per feed, whose columns appear and widen as responses arrive.

A column's type is the narrowest that holds all its values so far: boolean,
bigint, double or string.  Rows are written once, in the types in force after
their own response, and cast to the current types when read, so a wider type
never rewrites a table.  Types, their history and the applied responses are kept
in the same commit as the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.plans.versions import CommitLog
from voltaic.session import materialize

HISTORY_SCHEMA = "feed string, column_name string, data_type string, run_id bigint, fetched_at timestamp_ntz"
#: Column of every stored row with the response it came from.
RESPONSE = "_response_id"


def column_type(kinds: set[str]) -> str:
    """The narrowest type for values of these kinds."""
    if len(kinds) == 1:
        return next(iter(kinds))
    return "double" if kinds == {"bigint", "double"} else "string"


def _kind(value: Column) -> Column:
    """The type that a JSON value needs by itself; null for a JSON null."""
    found = F.schema_of_variant(value)
    return (F.when(found == "VOID", None).when(found == "BOOLEAN", "boolean").when(found == "BIGINT", "bigint")
            .when((found == "DOUBLE") | found.startswith("DECIMAL"), "double").otherwise("string"))


def _records(responses: DataFrame) -> DataFrame:
    """One row per element of each ``data`` array, with its fields as a map; null for what is no object."""
    data = F.try_variant_get(F.parse_json("body"), "$.data", "array<variant>")
    rows = responses.select("feed", "fetched_at", "run_id", F.col("response_id").alias(RESPONSE), F.explode(data).alias("record"))
    return rows.withColumn("record", F.try_variant_get("record", "$", "map<string,variant>"))


def _column_name(key: str, taken: list[str]) -> str:
    """``key``, with underscores until it differs from all names taken in more than case."""
    known = {x.lower() for x in (*taken, RESPONSE, "_part")}
    while key.lower() in known:
        key += "_"
    return key


class TypedTables(CommitLog):
    """The typed tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.record = self.last_commit() or {"number": -1, "tables": {}, "history": [], "applied": []}

    def read(self, feed: str) -> DataFrame:
        """All records of a feed in its current columns and types."""
        table, out = self.record["tables"][feed], None
        types = {x["name"]: column_type(set(x["kinds"])) for x in table["columns"].values()}
        for part in table["parts"]:
            schema = ", ".join([f"`{RESPONSE}` bigint", *(f"{_quoted(name)} {kind}" for name, kind in part["types"].items())])
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/{part['folder']}")
            rows = rows.select(RESPONSE, *[(F.col(_quoted(name)) if name in part["types"] else F.lit(None)).cast(kind).alias(name)
                                           for name, kind in types.items()])
            out = rows if out is None else out.union(rows)
        return out

    def history(self) -> DataFrame:
        """One row for each response after which a column was new or had another type."""
        rows = [(*row[:4], dt.datetime.fromisoformat(row[4])) for row in self.record["history"]]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA)

    def append(self, responses: DataFrame) -> None:
        """Add the records of all responses not applied before, in order of ``fetched_at``, then ``run_id``.

        ``responses`` has response_id, run_id, feed, fetched_at and body.  Later
        calls must bring later responses.  A body that is not valid JSON fails the
        call before anything changes.  Only the first response of each feed, key
        and kind of value reaches the driver: at most four for each column.
        """
        pending = responses.join(self.applied().withColumnRenamed("payload_id", "response_id"), "response_id", "left_anti")
        ids = materialize(pending.select(F.col("response_id").alias("payload_id")))
        if not ids.limit(1).count():
            return
        records = materialize(_records(pending))
        fields = records.select("feed", "fetched_at", "run_id", F.explode("record").alias("key", "value"))
        firsts = (fields.withColumn("kind", _kind(F.col("value"))).where("kind is not null").groupBy("feed", "key", "kind")
                  .agg(F.min(F.struct("fetched_at", "run_id")).alias("at")).collect())
        tables, history = dict(self.record["tables"]), list(self.record["history"])
        for feed in sorted(row.feed for row in records.select("feed").distinct().collect()):
            table = tables.get(feed, {"columns": {}, "parts": []})
            columns, parts = {key: dict(x) for key, x in table["columns"].items()}, list(table["parts"])
            events = {}
            for row in firsts:
                if row.feed == feed:
                    events.setdefault(tuple(row["at"]), []).append((row.key, row.kind))
            steps = [(None, _types(columns))]
            for at in sorted(events):
                before = _types(columns)
                for key, kind in sorted(events[at]):
                    column = columns.setdefault(key, {"name": _column_name(key, [x["name"] for x in columns.values()]), "kinds": []})
                    column["kinds"] = sorted({*column["kinds"], kind})
                after = _types(columns)
                history += [(feed, key, kind, at[1], at[0].isoformat()) for key, kind in after.items() if before.get(key) != kind]
                if after != before:
                    steps.append((at, after))
            names = {key: x["name"] for key, x in columns.items()}
            for (since, types), (until, _) in zip(steps, [*steps[1:], (None, None)], strict=True):
                rows = records.where((F.col("feed") == feed) & _from(since) & ~(_from(until) if until else F.lit(False)))
                rows = rows.select(RESPONSE, *[F.try_element_at("record", F.lit(key)).cast(kind).alias(names[key]) for key, kind in types.items()])
                parts += [{"folder": folder, "types": {names[key]: kind for key, kind in types.items()}}
                          for folder in self._write(rows, F.lit("all")).values()]
            tables[feed] = {"columns": columns, "parts": parts}
        record = {"number": self.record["number"] + 1, "tables": tables, "history": history,
                  "applied": [*self.record["applied"], self._keep_ids(ids)]}
        self._publish(record)
        self.record = record


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _types(columns: dict[str, dict]) -> dict[str, str]:
    return {key: column_type(set(x["kinds"])) for key, x in columns.items()}


def _from(at: tuple[dt.datetime, int] | None) -> Column:
    """Whether a row's response is the one at ``at`` or a later one."""
    if at is None:
        return F.lit(True)
    return F.struct("fetched_at", "run_id") >= F.struct(F.lit(at[0].isoformat()).cast("timestamp_ntz"), F.lit(at[1]).cast("bigint"))
