"""Account-level operators: date parsing, fills, caps, bins and session enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions import bins
from wayfarer.functions.dates import parse_strict_date, unparsed, weekday
from wayfarer.functions.devices import merge_values
from wayfarer.operators.summary import NUMERIC_SUMMARY_COLUMNS, SUMMARY_COLUMNS

DATE_COLUMNS = ("date_account_created", "date_first_booking")
DATE_SUFFIX = {"date_account_created": "account_created", "date_first_booking": "first_booking"}
SUMMARY_CATEGORIES = ("action", "action_type", "action_detail", "device_type")


def parse_dates(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    """Replace date texts by dates and add ``valid``: no non-null text failed to parse."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | unparsed(F.col(c))
    return df.withColumns({**{c: parse_strict_date(F.col(c)) for c in cols}, "valid": ~bad})


def date_parts(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    """Year, month and weekday (Monday 0) of each parsed date column; null stays null."""
    out = {}
    for c in cols:
        s = DATE_SUFFIX[c]
        out[f"year_{s}"] = F.year(c)
        out[f"month_{s}"] = F.month(c)
        out[f"weekday_{s}"] = weekday(F.col(c))
    return df.withColumns(out)


def fill_booking_parts(df: DataFrame, col: str = "date_first_booking", observed: DataFrame | None = None) -> DataFrame:
    """Booking year, month and weekday with missing dates below the observed range.

    A missing year or month becomes the least observed one minus 1; the weekday runs Monday 1 to
    Sunday 7 with 0 for missing. ``observed`` has the same dates, if ``df`` is dear to compute.
    """
    dates = df if observed is None else observed
    before = {part: dates.agg(F.min(part(col)) - 1).scalar() for part in (F.year, F.month)}
    return df.withColumns({
        "year_first_booking": F.coalesce(F.year(col), before[F.year]),
        "month_first_booking": F.coalesce(F.month(col), before[F.month]),
        "weekday_first_booking": F.coalesce(weekday(F.col(col)) + 1, F.lit(0)).cast("int"),
    })


def cap_age(df: DataFrame, col: str = "age", upper: float = bins.AGE_CAP) -> DataFrame:
    return df.withColumn(col, bins.cap(F.col(col), upper))


def impute_age(df: DataFrame, col: str = "age", value: float | None = bins.MEDIAN_AGE) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast("double")))


def fill_affiliate_tracked(df: DataFrame, value: str = "untracked") -> DataFrame:
    return df.fillna({"first_affiliate_tracked": value})


def merge_mobile_browsers(df: DataFrame, col: str = "first_browser") -> DataFrame:
    return df.withColumn(col, merge_values(F.col(col)))


def binary_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "signup_flow_simple": bins.not_equal_flag(F.col("signup_flow"), 0),
        "not_English": bins.not_equal_flag(F.col("language"), "en"),
    })


def active_user_ids(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    return sessions.where(F.col(key).isNotNull()).select(key).distinct()


def inactive_accounts(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accounts whose id matches no session user (exact match)."""
    users = active_user_ids(sessions)
    return accounts.join(users, accounts["id"] == users["user_id"], "left_anti")


def attach_summary(accounts: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the session summary; accounts without one get 'missing' and 0.

    A single left join keeps every account exactly once; summary rows of
    unknown users drop out.
    """
    joined = accounts.join(summary, accounts["id"] == summary["user_id"], "left")
    absent = F.col("user_id").isNull()
    fills = {c: F.when(absent, F.lit("missing")).otherwise(F.col(c)) for c in SUMMARY_CATEGORIES}
    for c in NUMERIC_SUMMARY_COLUMNS:
        zero = F.lit(0).cast(summary.schema[c].dataType)
        fills[c] = F.when(absent, zero).otherwise(F.col(c))
    return joined.withColumns(fills).drop("user_id")


def activity_counts(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accounts with ``action_count``: their raw session rows (0 if none)."""
    counts = (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
                      .agg(F.count(F.lit(1)).alias("action_count")))
    joined = accounts.join(counts, accounts["id"] == counts["user_id"], "left").drop("user_id")
    return joined.withColumn("action_count", F.coalesce("action_count", F.lit(0)).cast("bigint"))


def summary_columns() -> tuple[str, ...]:
    return SUMMARY_COLUMNS
