"""Competition ranks ("1 + number of strictly greater values") without one-task windows.

Ranks are computed over distinct values with their multiplicities, so a
window only sees one row per distinct value.  Without partition columns the
distinct values are cut into buckets at approximate quantiles (a handful of
boundaries reach the driver), each bucket ranks its own values, and a tiny
broadcast table of bucket totals supplies the offsets; no single task ever
holds all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import materialize

# Up to this many rows one bucket (one task) ranks them all; beyond it the
# values are cut at approximate quantiles.
SINGLE_BUCKET_ROWS_KEY = "voltaic.rank.singleBucketRows"
DEFAULT_SINGLE_BUCKET_ROWS = 200_000
_CNT = "_rank_count"
_BEFORE = "_rank_before"
_BUCKET = "_rank_bucket"


def rank_table(df: DataFrame, value: str, rank_col: str, partition_by: list[str] | None = None,
               buckets: int | None = None) -> DataFrame:
    """One row per (partition, distinct ``value``): ``rank_col`` = 1 + rows with a greater value.

    Nulls rank after all values and tie with each other, as ``rank()`` over a
    descending, nulls-last order would give.  ``value`` must be numeric when
    ``partition_by`` is empty.  ``df`` should be cheap to recompute (for
    example read from a checkpoint): without partitions it is read twice,
    once for the bucket bounds.
    """
    parts = list(partition_by or [])
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias(_CNT))
    order = F.col(value).desc_nulls_last()
    if parts:
        w = (Window.partitionBy(*parts).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
        ranks = counts.withColumn(_BEFORE, F.coalesce(F.sum(_CNT).over(w), F.lit(0)))
    else:
        limit = int(df.sparkSession.conf.get(SINGLE_BUCKET_ROWS_KEY, str(DEFAULT_SINGLE_BUCKET_ROWS)))
        if buckets is None and df.limit(limit + 1).count() <= limit:
            n = 1
        else:
            n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        probs = [i / n for i in range(1, n)]
        bounds = sorted(set(counts.where(F.col(value).isNotNull())
                            .approxQuantile(value, probs, 0.001))) if probs else []
        v = F.col(value).cast("double")
        if bounds:
            arr = F.array(*[F.lit(float(b)) for b in bounds])
            bucket = F.size(F.filter(arr, lambda b: b > v))
        else:
            bucket = F.lit(0)
        bucketed = counts.withColumn(
            _BUCKET, F.when(F.col(value).isNull(), F.lit(len(bounds) + 1)).otherwise(bucket))
        # At most len(bounds) + 2 rows: the rows of all earlier buckets give the offset.
        totals = bucketed.groupBy(_BUCKET).agg(F.sum(_CNT).alias("_bucket_total"))
        offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        local = (Window.partitionBy(_BUCKET).orderBy(order)
                 .rowsBetween(Window.unboundedPreceding, -1))
        ranks = (bucketed.withColumn("_local", F.coalesce(F.sum(_CNT).over(local), F.lit(0)))
                 .join(F.broadcast(offsets.select(_BUCKET, "_offset")), _BUCKET)
                 .withColumn(_BEFORE, F.col("_offset") + F.col("_local")))
    return ranks.select(*parts, value, (F.col(_BEFORE) + 1).cast("long").alias(rank_col))


def attach_rank(df: DataFrame, ranks: DataFrame, value: str, rank_col: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Join a ``rank_table`` back to the rows it was computed from (nulls match nulls)."""
    parts = list(partition_by or [])
    aliases = [f"_rank_p{i}" for i in range(len(parts))]
    ranks = ranks.select(*[F.col(p).alias(a) for p, a in zip(parts, aliases)],
                         F.col(value).alias("_rank_v"), rank_col)
    cond = [F.col(p) == F.col(a) for p, a in zip(parts, aliases)]
    cond.append(F.col(value).eqNullSafe(F.col("_rank_v")))
    return df.join(ranks, cond, "inner").drop(*aliases, "_rank_v")


def rank_desc(df: DataFrame, value: str, rank_col: str, partition_by: list[str] | None = None,
              buckets: int | None = None, materialize_input: bool = True) -> DataFrame:
    """Add ``rank_col`` = 1 + rows (in the same partition) with a strictly greater ``value``.

    Nulls rank after all values and tie with each other.  Without partition
    columns the input is first materialised (unless ``materialize_input`` is
    false because it is already cheap to recompute), since the bucket
    bounds need a pass over it before the ranks can be planned.
    """
    if not partition_by and materialize_input:
        df = materialize(df)
    return attach_rank(df, rank_table(df, value, rank_col, partition_by, buckets), value, rank_col,
                       partition_by)
