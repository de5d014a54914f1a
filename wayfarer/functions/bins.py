"""Bins and binary flags built from ``F.when`` chains (right-closed edges)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default cutoffs and fill values, fitted once on a full history of site data.
ACTIVITY_EDGES = (17, 43, 97)
AGE_EDGES = (18, 33, 42)
AGE_CAP = 80
MEDIAN_AGE = 33.0
DURATION_EDGE = 877166.25
AVG_DURATION_EDGE = 16553.7889474


def bin_activity(count: Column, edges=ACTIVITY_EDGES) -> Column:
    """0 for no activity, then 1.. for counts at most each edge, last bin above."""
    expr = F.when(count == 0, 0)
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(count <= edge, i)
    return expr.otherwise(len(edges) + 1).cast("int")


def bin_age(age: Column, edges=AGE_EDGES) -> Column:
    """0 for a missing age, 1 below the first edge, then right-closed bins."""
    first, *rest = edges
    expr = F.when(age.isNull() | F.isnan(age), 0).when(age < first, 1)
    for i, edge in enumerate(rest, start=2):
        expr = expr.when(age <= edge, i)
    return expr.otherwise(len(edges) + 1).cast("int")


def bin_duration(value: Column, edge: float) -> Column:
    """0 if zero, 1 if at most ``edge``, else 2."""
    return F.when(value == 0, 0).when(value <= edge, 1).otherwise(2).cast("int")


def cap(value: Column, upper: float = AGE_CAP) -> Column:
    """Values above ``upper`` become ``upper``; null (and NaN) stays null."""
    clean = F.when(~F.isnan(value), value)
    return F.when(clean > upper, F.lit(float(upper))).otherwise(clean)


def not_equal_flag(value: Column, base) -> Column:
    """0 when equal to ``base``, else 1 (null included)."""
    return (~value.eqNullSafe(F.lit(base))).cast("int")
