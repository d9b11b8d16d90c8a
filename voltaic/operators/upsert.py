"""Keyed upsert and current-state reduction for raw feed tables.

Within a batch, each key keeps the row with the latest ``fetched_at``, then
the greatest value (null lowest).  The choice is one aggregation of an
ordered struct per key, so partial aggregation collapses repeated keys
before the shuffle and no window ever holds a hot key.  Stored rows whose
key has no batch row are kept unchanged, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.joins import salted_join
from voltaic.schemas import RAW_COLUMNS

_PICK = "_pick"


def _order_struct(df: DataFrame, keys: list[str], order: list[str]):
    rest = [c for c in df.columns if c not in keys and c not in order]
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None,
                   extra_aggs: list | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (default fetched_at, then value).

    Struct comparison puts nulls lowest.  Rows still tied differ only in
    later columns, which also break the tie deterministically.
    """
    order = order or ["fetched_at", "value"]
    picked = df.groupBy(*keys).agg(F.max(_order_struct(df, keys, order)).alias(_PICK), *(extra_aggs or []))
    extra = [c for c in picked.columns if c not in keys and c != _PICK]
    inner = [c for c in df.columns if c not in keys]
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in inner], *extra
                         ).select(*df.columns, *extra)


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key has no batch row, plus the batch's latest row per key.

    A batch row always replaces the stored rows of its key, even with a null
    value.  Applying the same batch twice gives the same table.
    """
    latest = latest_per_key(batch, keys)
    kept = salted_join(stored, latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*stored.columns)).select(*stored.columns)


def latest_raw_values(raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """A raw table reduced to its current state, with per-key row and value counts."""
    keys = keys or ["country_code", "series_name", "year", "month"]
    out = latest_per_key(raw.select(*RAW_COLUMNS), keys, extra_aggs=[
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values")])
    return out.select(*RAW_COLUMNS, "n_rows", "n_values")
