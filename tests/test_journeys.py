"""Visits, retention, funnel and lead times against reference SQL and a case worked out by hand."""

import datetime
import os

import pytest

from tests.conftest import SESSION_DDL
from wayfarer.plans import journey_jobs as jobs
from wayfarer.testing import assert_same_rows, duckdb_result

CASES = [
    (jobs.user_visits, jobs.USER_VISITS_SQL),
    (jobs.weekly_retention, jobs.WEEKLY_RETENTION_SQL),
    (jobs.booking_funnel, jobs.BOOKING_FUNNEL_SQL),
    (jobs.booking_lead_time, jobs.BOOKING_LEAD_TIME_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql, tables):
    data = os.path.join(data_root, tables)
    assert_same_rows(job(spark, data).toPandas(), duckdb_result(sql, data))


def test_visits_continue_over_midnight_and_at_exactly_the_gap(spark, tmp_path):
    times = ["01T23:00", "01T23:30", "02T00:00", "02T00:31", "04T10:00", "04T10:00"]
    rows = [("u", action, None, None, "x", None, datetime.datetime.fromisoformat(f"2014-01-{t}"))
            for action, t in zip(["a", "b", None, "d", "f", "e"], times)]
    spark.createDataFrame(rows, SESSION_DDL).write.parquet(str(tmp_path / "web_sessions.parquet"))
    found = jobs.user_visits(spark, str(tmp_path)).orderBy("visit").collect()
    assert [(r["visit"], r["actions"], r["first_action"], r["last_action"]) for r in found] == [
        (1, 3, "a", "message"), (2, 1, "d", "d"), (3, 2, "e", "e")]


def test_funnel_takes_equal_times_but_no_earlier_ones(spark, tmp_path):
    # Made-up accounts: in order over midnight, all at once, in the wrong order, and stopped after a search.
    steps = {"in_order": [("search", 1, 9), ("view_listing", 1, 8), ("view_listing", 2, 1), ("request_booking", 3, 1)],
             "at_once": [("request_booking", 1, 5), ("view_listing", 1, 5), ("search", 1, 5)],
             "backwards": [("request_booking", 1, 1), ("view_listing", 1, 2), ("search", 1, 3)],
             "stopped": [("search", 1, 1), ("SEARCH", 1, 2)], "other": [(None, 1, 1)], "stranger": [("search", 1, 1)]}
    log = [(user, action, None, None, "x", None, datetime.datetime(2014, 1, day, hour))
           for user, rows in steps.items() for action, day, hour in rows * 2]
    spark.createDataFrame(log, SESSION_DDL).write.parquet(str(tmp_path / "web_sessions.parquet"))
    accounts = [(user, "NDF" if user == "at_once" else "US") for user in [*steps, "silent"] if user != "stranger"]
    spark.createDataFrame(accounts, "id string, country_destination string").write.parquet(str(tmp_path / "train_accounts.parquet"))
    found = jobs.booking_funnel(spark, str(tmp_path)).orderBy("stage").collect()
    assert [r["accounts"] for r in found] == [5, 4, 2, 2, 1]
    assert [r["share_of_previous"] for r in found] == [None, 0.8, 0.5, 1.0, 0.5]
