"""Surrogate row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(*parts) -> Column:
    """MD5 of the parts joined with no separator, shown as 8-4-4-4-12 hex.

    Integer parts are written as unpadded decimal text.  Any null part makes
    the id null, because ``concat`` propagates nulls.
    """
    text = F.concat(*[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])
    h = F.md5(text)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-"),
                    F.substring(h, 13, 4), F.lit("-"), F.substring(h, 17, 4), F.lit("-"),
                    F.substring(h, 21, 12))
