"""Joins with tables whose size is known only when the job runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of a few short columns go to every task up to so many rows; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def join_small(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner",
               entries: Column | None = None) -> DataFrame:
    """A join that sends ``right``, a written table, to every task if it is small by count.

    Where rows hold lists, ``entries`` is the length of a row's lists, and their sum must be as small.
    """
    small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    if small and entries is not None:
        small = (right.agg(F.sum(entries)).first()[0] or 0) <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)
