"""Profiling operators: shapes, null counts, frequencies, numeric summaries,
percentiles, histograms and a correlation screen. Each returns a table.

Every profile is one aggregate over the input (multi-column profiles pack
their statistics into an array of structs and ``inline`` it), so a table is
scanned once however many columns are profiled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators.percentiles import group_percentiles


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column; NaN counts as null."""
    stats = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                      F.count(F.lit(1)).alias("rows"),
                      F.count_if(_is_missing(df, c)).cast("bigint").alias("nulls"))
             for c in df.columns]
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value as text, commonest first, ties by value."""
    v = F.col(col).cast("string")
    return (df.where(F.col(col).isNotNull()).groupBy(v.alias("value"))
              .agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.desc("count"), F.asc("value")))


def long_values(df: DataFrame, cols: list[str], table_name: str | None = None) -> DataFrame:
    """(table_name, column_name, value): the numbers of several columns below each other."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def describe_numeric(values: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``columns`` (table, column) of ``long_values``.

    Null and NaN are left out; a column without values has count 0 and nulls.
    """
    keys = ["table_name", "column_name"]
    every = values.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    x = F.when(~F.isnan("value"), F.col("value"))
    stats = values.groupBy(*keys).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = group_percentiles(values, keys, "value", [0.25, 0.5, 0.75])
    q = F.col("percentiles")
    return every.join(stats, keys, "left").join(quartiles, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), "max")


def percentiles(df: DataFrame, cols: list[str], ps: list[int]) -> DataFrame:
    """(column_name, p, value): linearly interpolated percentiles, p in percent; null for a column without values."""
    columns = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    found = group_percentiles(long_values(df, cols), ["column_name"], "value", [p / 100 for p in ps])
    each = F.transform(F.array(*map(F.lit, ps)), lambda p, i: F.struct(p.alias("p"), F.col("percentiles")[i].alias("value")))
    return columns.join(found, "column_name", "left").select("column_name", F.inline(each))


def approx_percentiles(df: DataFrame, col: str, ps: list[int], accuracy: int = 10000
                       ) -> DataFrame:
    """(p, value): sketch-based percentiles, each an input value; rank error about 1/accuracy."""
    q = F.percentile_approx(F.col(col), [p / 100.0 for p in ps], accuracy)
    return (df.where(F.col(col).isNotNull()).agg(q.alias("q"))
              .select(F.posexplode("q").alias("_i", "value"))
              .select(F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1)
                      .cast("int").alias("p"), "value"))


def histogram(df: DataFrame, col: str, bins: int = 10, upper: float | None = None) -> DataFrame:
    """Equal-width bins from the least to the greatest value, empty bins kept.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    A constant column puts every value in one bin. Two small aggregates: the
    range, then the counts; the bin list has ``bins`` rows.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    if upper is not None:
        values = values.where(F.col("v") <= upper)
    rng = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    n = 1 if hi == lo else bins
    w = (hi - lo) / n
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)) + 1, F.lit(n)) if w > 0 else F.lit(1)
    counts = values.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("lower"),
        F.when(F.col("id") == n, F.lit(float(hi))).otherwise(F.lit(lo) + F.col("id") * F.lit(w))
        .alias("upper"))
    return (edges.join(F.broadcast(counts), "bin", "left")
                 .select("bin", "lower", "upper",
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def student_t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of a t statistic: the regularised incomplete beta I_x(dof/2, 1/2)."""
    if dof <= 0:
        return float("nan")
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_cf(b, a, 1.0 - x) / b


def _beta_cf(a: float, b: float, x: float, iters: int = 300, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def correlation_screen(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """(feature, n, r, p_value): Pearson r of ``target`` with each feature over complete pairs.

    One aggregate computes every pair's count and co-moments; the p-value
    (t distribution, n - 2 degrees of freedom) is evaluated on those few
    numbers. r and p are null for a constant side or n < 3.
    """
    y = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        ok = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(ok, x), F.when(ok, y)
        aggs += [F.count(xs).alias(f"n{i}"), F.covar_samp(xs, ys).alias(f"c{i}"),
                 F.stddev_samp(xs).alias(f"sx{i}"), F.stddev_samp(ys).alias(f"sy{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(features):
        n, cov, sx, sy = row[f"n{i}"], row[f"c{i}"], row[f"sx{i}"], row[f"sy{i}"]
        r = p = None
        if n >= 3 and sx and sy and cov is not None:
            r = max(-1.0, min(1.0, cov / (sx * sy)))
            if abs(r) >= 1.0:
                p = 0.0
            else:
                t = r * math.sqrt((n - 2) / (1.0 - r * r))
                p = student_t_two_sided_p(t, n - 2)
        out.append((c, int(n), r, p))
    return df.sparkSession.createDataFrame(out, "feature string, n bigint, r double, p_value double")
