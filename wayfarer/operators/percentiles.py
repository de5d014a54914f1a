"""Exact percentiles of any number of groups by distributed selection.

Values are counted, sorted over all tasks and so cut into ranges. The counts of the ranges tell
which of them hold the wanted ranks, and only these are looked into. A group of any size is
spread over as many tasks as it has ranges, and no value reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import materialize


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, n) over values that are neither null nor NaN; adds up over parts of the data."""
    x = F.col(value).cast("double")
    return (df.select(*keys, x.alias(value)).where(F.col(value).isNotNull() & ~F.isnan(value))
              .groupBy(*keys, value).agg(F.count("*").alias("n")))


def percentiles_of_counts(counts: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """(keys, percentiles): for each share p, the value at place (rows - 1) * p of the ascending values.

    Between two values it is interpolated in proportion. ``counts`` has one row per group and distinct
    value with its number ``n``. A null key is a group of its own; a group without values is absent.
    """
    ranges = materialize(counts.select(*keys, F.col(value).alias("x"), "n").repartitionByRange(*keys, "x")
                               .withColumn("part", F.spark_partition_id()))
    group, part = Window.partitionBy(*keys), Window.partitionBy(*keys, "part")
    sizes = ranges.groupBy(*keys, "part").agg(F.sum("n").alias("inside"))
    upto = F.sum("inside").over(group.orderBy("part"))
    sizes = sizes.select(*[F.col(k).alias(f"{k}_") for k in keys], F.col("part").alias("part_"), upto.alias("upto"),
                         (upto - F.col("inside")).alias("before"), F.sum("inside").over(group).alias("total"))

    places = [(F.col("total") - 1) * F.lit(p) for p in shares]

    def covers(before: str, upto: str, rank: Column) -> Column:
        return (F.col(before) <= rank) & (rank < F.col(upto))

    ranks = [rank(place) for place in places for rank in (F.floor, F.ceil)]
    wanted = sizes.where(reduce(Column.__or__, [covers("before", "upto", r) for r in ranks]))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys], F.col("part") == F.col("part_"))
    upto = F.col("before") + F.sum("n").over(part.orderBy("x"))
    values = ranges.join(wanted.drop("upto"), same).withColumn("upto", upto).withColumn("from", upto - F.col("n"))

    def at(place: Column) -> Column:
        low, high = (F.max(F.when(covers("from", "upto", rank(place)), F.col("x"))) for rank in (F.floor, F.ceil))
        return low + (high - low) * F.max(place - F.floor(place))

    return values.groupBy(*keys).agg(F.array(*map(at, places)).alias("percentiles"))


def group_percentiles(df: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """``percentiles_of_counts`` for plain rows; nulls and NaN are left out."""
    return percentiles_of_counts(value_counts(df, keys, value), keys, value, shares)
