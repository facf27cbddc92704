"""Plan shaping for results read by several branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared(df: DataFrame) -> DataFrame:
    """Return ``df`` behind a boundary the optimizer does not push filters through.

    A small aggregate read by several branches (one per rule) would otherwise
    receive each branch's filter below it, giving every branch its own copy
    of the scan, decode and shuffle. Behind a one-element ``inline`` the
    branches share one identical subtree, so its shuffle is computed once and
    reused.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
