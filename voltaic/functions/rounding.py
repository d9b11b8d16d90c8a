"""Exact sums and decimal-style rounding for measures held as doubles.

Measures are sums of values with a few decimals, and floating-point sums
depend on the order rows are added in: 1.9915 may come out as
1.9914999999999998, which then rounds to 1.991 instead of 1.992.  Sums are
therefore taken over fixed-point integers in nano units (``to_nano``), which
is exact and order-independent.  Sums within a country-month stay a fast
``long`` aggregation; sums over a country's whole history use ``sum_nano``.  They
are turned back into the nearest double only for output.

``F.round(x, n)`` on a double rounds the shortest decimal text of the value,
so 1.005 becomes 1.01 although the double lies below the half.  Shares are
instead rounded by scaling first: multiply by 10**n, round half away from
zero, divide.  Mart means are fixed to three decimals (``round3``/``dec3``,
exact for values with up to nine decimals) and then rounded again in
decimal arithmetic (``round_dec``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC3 = "decimal(18,3)"
NANO = 1e9


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_away(x, n: int) -> Column:
    """Scale by 10**n, round half away from zero, scale back (a double)."""
    scale = float(10 ** n)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def to_nano(x) -> Column:
    """A measure as a whole number of nano units (exact for up to nine decimals)."""
    return F.round(_col(x) * F.lit(NANO), 0).cast("long")


def sum_nano(x) -> Column:
    """Exact sum of a measure in nano units, wide enough for any number of rows."""
    return F.sum(F.round(_col(x) * F.lit(NANO), 0).cast("decimal(28,0)"))


def from_nano(n) -> Column:
    """Nano units back to the nearest double."""
    return _col(n).cast("double") / F.lit(NANO)


def nano_round3(n, count=None) -> Column:
    """Nano units (or their mean over ``count`` rows) rounded half away to three decimals."""
    scale = F.lit(1e6) if count is None else F.lit(1e6) * _col(count)
    return F.round(_col(n).cast("double") / scale, 0) / F.lit(1000.0)


def round3(x) -> Column:
    """A double rounded half away from zero to three decimals, via its nano units."""
    return nano_round3(F.round(_col(x) * F.lit(NANO), 0))


def dec3(x) -> Column:
    """A double fixed to three decimals, as ``decimal(18,3)``."""
    return round3(x).cast(DEC3)


def round_dec(x, n: int) -> Column:
    """Fix to three decimals, round that decimal half up to ``n`` places; a double."""
    return F.round(dec3(x), n).cast("double")
