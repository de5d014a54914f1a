"""Strict date parsing, date parts and the US federal holiday rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_strict_date(text: Column) -> Column:
    """A date only for text that is exactly ``yyyy-MM-dd`` and a real calendar day.

    The pattern rejects white space, other separators and suffixes; the
    lenient cast then rejects impossible days such as 2014-02-30.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def unparsed(text: Column) -> Column:
    """True for non-null text that :func:`parse_strict_date` rejects."""
    return text.isNotNull() & parse_strict_date(text).isNull()


def weekday(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


# Fixed-date federal holidays as (month, day); 19 June counts from 2021 on.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))
JUNETEENTH = (6, 19, 2021)
# Floating holidays as (month, weekday with Monday 0, first day, last day):
# third Monday of January and February, last Monday of May, first Monday of
# September, second Monday of October, fourth Thursday of November.
FLOATING_HOLIDAYS = ((1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31),
                     (9, 0, 1, 7), (10, 0, 8, 14), (11, 3, 22, 28))


def _is_fixed_holiday(d: Column) -> Column:
    month, day = F.month(d), F.dayofmonth(d)
    cond = F.lit(False)
    for m, dd in FIXED_HOLIDAYS:
        cond = cond | ((month == m) & (day == dd))
    jm, jd, since = JUNETEENTH
    return cond | ((month == jm) & (day == jd) & (F.year(d) >= since))


def is_federal_holiday(d: Column) -> Column:
    """Whether ``d`` is an observed US federal holiday.

    A fixed holiday on a Saturday is observed the Friday before and one on a
    Sunday the Monday after; only the observed day counts.
    """
    wd = weekday(d)
    observed_fixed = ((_is_fixed_holiday(d) & (wd < 5))
                      | ((wd == 4) & _is_fixed_holiday(F.date_add(d, 1)))
                      | ((wd == 0) & _is_fixed_holiday(F.date_sub(d, 1))))
    floating = F.lit(False)
    month, day = F.month(d), F.dayofmonth(d)
    for m, w, lo, hi in FLOATING_HOLIDAYS:
        floating = floating | ((month == m) & (wd == w) & day.between(lo, hi))
    return F.coalesce(observed_fixed | floating, F.lit(False))


def is_business_day(d: Column, holiday: Column | None = None) -> Column:
    """Monday to Friday and not a holiday."""
    holiday = is_federal_holiday(d) if holiday is None else holiday
    return F.coalesce((weekday(d) < 5) & ~holiday, F.lit(False))
