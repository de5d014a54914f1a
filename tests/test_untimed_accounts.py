"""Accounts whose logged actions were never timed, and dates with trailing white space."""

import os

from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_strict_date
from wayfarer.sources import tables


def test_a_date_with_a_line_feed_is_rejected(spark):
    dates = spark.createDataFrame([("2014-03-05",), ("2014-03-05\n",)], "d string")
    assert [r[0] is None for r in dates.select(parse_strict_date(F.col("d"))).collect()] == [False, True]
