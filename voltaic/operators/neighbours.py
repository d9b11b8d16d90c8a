"""Most similar generation mixes: exact top-k cosine neighbours without all pairs.

Mix vectors are scaled to unit length and projected on one direction p.
For unit vectors, ``cos(x, y) >= s`` implies ``|p.x - p.y| <= sqrt(2 - 2s)``,
so a country's true neighbours lie within a band of its projection.  The
projection axis is cut into buckets at approximate quantiles (a few hundred
boundaries at most reach the driver), and:

1. each country is compared with the countries of its own and the two
   adjacent buckets (an equi-join on bucket, i.e. a bucketed band join);
2. its k-th best similarity so far gives a radius; a country whose radius
   reaches past the buckets it saw is compared again with every bucket the
   radius touches.

Step 2 only widens where step 1 cannot prove the answer, so the result is
exact while pairs are only formed inside bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.rounding import from_nano, sum_nano
from voltaic.session import materialize

_EPS = 1e-9


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def mix_similarity_neighbours(sums: DataFrame, k: int = 3, buckets: int | None = None,
                              bucket_rows: int = 2000, max_buckets: int = 1024) -> DataFrame:
    """For each country, the ``k`` other countries with the most similar mix.

    Ties are broken by ``neighbour_code`` ascending; position 1 is the most
    similar.  Countries with a zero vector are left out.  Without
    ``buckets``, the projection is cut into about one bucket per
    ``bucket_rows`` countries (at most ``max_buckets``), so the pairs formed
    grow linearly with the number of countries.
    """
    per_source = materialize(sums.groupBy("country_code", "series_name").agg(
        from_nano(sum_nano("value")).alias("v")))
    codes = sorted(r[0] for r in per_source.select("series_name").distinct().collect())
    wide = per_source.groupBy("country_code").pivot("series_name", codes).agg(F.first("v"))
    raw = F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).cast("double") for c in codes])
    vec = wide.select("country_code", raw.alias("x"))
    norm = F.sqrt(_dot(F.col("x"), F.col("x")))
    unit = (vec.withColumn("_n", norm).where(F.col("_n") > 0)
            .select("country_code", F.transform("x", lambda v: v / F.col("_n")).alias("u")))
    # Projection direction: the normalised mean of the unit vectors plus a
    # tilt, so that identical mixes still spread when the mean is degenerate.
    dim = len(codes)
    mean = unit.agg(*[F.avg(F.col("u")[i]).alias(f"m{i}") for i in range(dim)]).first()
    p = [float(mean[f"m{i}"] or 0.0) + (i + 1) * 1e-3 for i in range(dim)]
    length = sum(v * v for v in p) ** 0.5 or 1.0
    p = [v / length for v in p]
    # The projected vectors feed several joins below: checkpoint them once.
    proj = materialize(unit.withColumn("t", _dot(F.col("u"), F.array(*[F.lit(v) for v in p]))))
    if buckets is None:
        n = proj.count()
        buckets = 1 if n <= bucket_rows else int(min(max_buckets, -(-n // bucket_rows)))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(proj.approxQuantile("t", probs, 0.001))) if probs else []
    arr = F.array(*[F.lit(b) for b in bounds]) if bounds else None
    bucket = F.size(F.filter(arr, lambda b: b <= F.col("t"))) if arr is not None else F.lit(0)
    proj = proj.withColumn("b", bucket.cast("int"))
    nb = len(bounds) + 1
    # Bucket b covers [lo_b, hi_b) with lo_0 = -inf and hi_last = +inf.
    edges = [float("-inf")] + bounds + [float("inf")]
    lo_arr = F.array(*[F.lit(v) for v in edges[:-1]])
    hi_arr = F.array(*[F.lit(v) for v in edges[1:]])

    def best(queries: DataFrame) -> DataFrame:
        """Top-k candidates per query over the buckets listed in ``qb``."""
        q = queries.select(F.col("country_code").alias("q_code"), F.col("u").alias("qu"),
                           F.explode("qb").alias("b"))
        cand = (q.join(proj.select("b", F.col("country_code").alias("neighbour_code"), "u"), "b")
                .where(F.col("q_code") != F.col("neighbour_code"))
                .select("q_code", "neighbour_code", _dot(F.col("qu"), F.col("u")).alias("similarity")))
        w = Window.partitionBy("q_code").orderBy(F.col("similarity").desc(), F.col("neighbour_code").asc())
        return cand.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)

    first = proj.withColumn("qb", F.sequence(F.greatest(F.col("b") - 1, F.lit(0)),
                                             F.least(F.col("b") + 1, F.lit(nb - 1))))
    found = best(first)
    kth = found.groupBy("q_code").agg(F.count(F.lit(1)).alias("n"), F.min("similarity").alias("s_k"))
    radius = F.when(F.col("n") >= k, F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("s_k"))) + _EPS
                    ).otherwise(F.lit(3.0))
    check = (first.join(kth, first.country_code == kth.q_code, "left")
             .withColumn("r", F.coalesce(radius, F.lit(3.0))))
    lo_seen = F.element_at(lo_arr, F.greatest(F.col("b") - 1, F.lit(0)) + 1)
    hi_seen = F.element_at(hi_arr, F.least(F.col("b") + 1, F.lit(nb - 1)) + 1)
    proven = (F.col("t") - F.col("r") >= lo_seen) & (F.col("t") + F.col("r") < hi_seen)
    settled = check.where(proven).select("country_code")
    wider = check.where(~proven)
    lo_b = F.size(F.filter(arr, lambda b: b <= F.col("t") - F.col("r"))) if arr is not None else F.lit(0)
    hi_b = F.size(F.filter(arr, lambda b: b <= F.col("t") + F.col("r"))) if arr is not None else F.lit(0)
    second = wider.select("country_code", "u", F.sequence(lo_b, hi_b).alias("qb"))
    exact = (found.join(settled, found.q_code == settled.country_code, "left_semi")
             .unionByName(best(second)))
    return exact.select(F.col("q_code").alias("country_code"), F.col("position").cast("int").alias("position"),
                        "neighbour_code", "similarity")
