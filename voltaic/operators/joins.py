"""Join helpers that keep broadcasts bounded and split hot groups.

* ``bounded_broadcast`` broadcasts a side only after checking that it holds
  at most ``voltaic.broadcast.maxRows`` rows; beyond that the join is left to
  a shuffle join, where adaptive execution can still split skewed partitions.
* ``salted_join`` spreads every group of the large side over several buckets
  and copies the per-group side once per bucket, so a key that holds a third
  of all rows is handled by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.rounding import from_nano, to_nano

MAX_BROADCAST_ROWS_KEY = "voltaic.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
SALT_BUCKETS_KEY = "voltaic.skew.saltBuckets"
DEFAULT_SALT_BUCKETS = 8
_SALT = "_salt"


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


# Size checks already made in this application, keyed by plan and input files.
_CHECKED: dict[tuple, bool] = {}


def _at_most(df: DataFrame, limit: int) -> bool:
    files = tuple(sorted(df.inputFiles()))
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), files, limit)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(limit + 1).count() <= limit
    return _CHECKED[key]


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count stops at ``max_rows + 1``; its answer is kept for the same
    plan over the same input files, so a job that joins the same dimension
    several times checks it once.  Rewritten inputs have new file names and
    are checked again.
    """
    limit = max_rows if max_rows is not None else _conf_int(
        df, MAX_BROADCAST_ROWS_KEY, DEFAULT_MAX_BROADCAST_ROWS)
    return F.broadcast(df) if _at_most(df, limit) else df


def salt_buckets(df: DataFrame) -> int:
    return max(1, _conf_int(df, SALT_BUCKETS_KEY, DEFAULT_SALT_BUCKETS))


def salted_join(big: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner",
                buckets: int | None = None) -> DataFrame:
    """Join ``big`` with a side holding few rows per key, splitting hot keys.

    Each row of ``big`` takes a bucket from its position in the scan, so even
    a group made of exact copies is split; ``per_group`` is repeated once per
    bucket, and never broadcast: Spark would judge it by its size before that.
    ``how`` may be inner, left, left_semi or left_anti.
    """
    n = buckets if buckets is not None else salt_buckets(big)
    extra = [] if how in ("left_semi", "left_anti") else [c for c in per_group.columns if c not in keys]
    if n <= 1:
        return big.join(per_group, keys, how).select(*big.columns, *extra)
    salted = big.withColumn(_SALT, F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int"))
    spread = per_group.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).hint("merge")
    return salted.join(spread, [*keys, _SALT], how).select(*big.columns, *extra)


def with_group_sum(df: DataFrame, keys: list[str], value: str, alias: str,
                   buckets: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over each group of ``keys`` to every row.

    The sum is exact (nano units), pre-aggregated (partial aggregation before
    the shuffle) and joined back with salting, instead of a window whose hot partition would
    land in a single task.
    """
    totals = df.groupBy(*keys).agg(from_nano(F.sum(to_nano(value))).alias(alias))
    return salted_join(df, totals, keys, "inner", buckets)
