"""Sums with the two NULL rules the indicator tables use, and the count/percent fold.

Sums run over an exact decimal so that repeated refreshes produce bit-equal
doubles (``7.3 + 36.4`` is ``43.7``, not ``43.699999999999996``), which keeps
exact-repeat removal working on published history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellstat.schemas import SUM_DECIMAL


def exact(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(SUM_DECIMAL)


def sum_skip_nulls(c: Column | str) -> Column:
    """NULLs skipped; an empty or all-NULL group sums to 0."""
    return F.coalesce(F.sum(exact(c)), F.lit(0).cast(SUM_DECIMAL)).cast("double")


def sum_strict(c: Column | str) -> Column:
    """Any NULL input makes the sum NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(exact(c))).cast("double")


def sum_where(test: Column, value: Column | str) -> Column:
    """Skip-NULL sum of the values whose row passes the test (count or percent side of a fold)."""
    value = F.col(value) if isinstance(value, str) else value
    return sum_skip_nulls(F.when(test, value))
