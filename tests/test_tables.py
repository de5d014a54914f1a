"""Library jobs against their reference SQL in DuckDB, on the shared test tables."""

import os

import pytest

from wayfarer.plans import account_jobs, profile_jobs, score_jobs, session_jobs
from wayfarer.sources import ingest
from wayfarer.testing import assert_same_rows, duckdb_result

CASES = [
    (session_jobs.clean_sessions, session_jobs.CLEAN_SESSIONS_SQL),
    (session_jobs.session_summary, session_jobs.SESSION_SUMMARY_SQL),
    (session_jobs.tied_modes, session_jobs.TIED_MODES_SQL),
    (session_jobs.median_duration_per_action, session_jobs.MEDIAN_DURATION_PER_ACTION_SQL),
    (account_jobs.attach_session_summary, account_jobs.ATTACH_SESSION_SUMMARY_SQL),
    (account_jobs.collapse_rare_values, account_jobs.COLLAPSE_RARE_VALUES_SQL),
    (account_jobs.one_hot_encode, account_jobs.ONE_HOT_ENCODE_SQL),
    (account_jobs.business_day_calendar, account_jobs.BUSINESS_DAY_CALENDAR_SQL),
    (account_jobs.rebalance_classes, account_jobs.REBALANCE_CLASSES_SQL),
    (ingest.ingest_accounts, account_jobs.INGEST_ACCOUNTS_SQL),
    (profile_jobs.null_profile, profile_jobs.NULL_PROFILE_SQL),
    (profile_jobs.describe_numeric, profile_jobs.DESCRIBE_NUMERIC_SQL),
    (score_jobs.top5_destinations, score_jobs.TOP5_DESTINATIONS_SQL),
    (score_jobs.evaluate_holdout, score_jobs.EVALUATE_HOLDOUT_SQL),
    (score_jobs.classification_report, score_jobs.CLASSIFICATION_REPORT_SQL),
    (score_jobs.compare_distributions, score_jobs.COMPARE_DISTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    data = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, data).toPandas(), duckdb_result(sql, data))


def test_submission_csv_round_trip(spark, data_root, tmp_path):
    out = str(tmp_path / "submission")
    rows = score_jobs.write_submission(spark, os.path.join(data_root, "sf0.001"), output=out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["id", "country"]
    assert back.count() == rows.count()
    per_id = back.groupBy("id").count().collect()
    assert all(r["count"] == 5 for r in per_id)
