"""Display labels for headline figures.

``format_number`` rounds the exact binary value half to even, as Python's
string formatting does, so 0.25 gives 0.2 and 2.5 gives 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(x) -> Column:
    """One decimal followed by '%', without digit grouping (39.5825 -> '39.6%')."""
    c = F.col(x) if isinstance(x, str) else x
    return F.concat(F.regexp_replace(F.format_number(c, 1), ",", ""), F.lit("%"))


def thousands_label(x) -> Column:
    """A whole number with ',' between groups of three digits (1234567.4 -> '1,234,567')."""
    c = F.col(x) if isinstance(x, str) else x
    return F.format_number(c, 0)
