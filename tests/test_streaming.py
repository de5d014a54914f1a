"""Restart safety of the streaming summary and exactness of the incremental merge."""

import datetime

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.clean import clean_sessions
from wayfarer.operators.summary import session_summary
from wayfarer.streaming import summary_stream
from tests.conftest import SESSION_DDL


def _rows(start, n):
    # Made-up log rows: a hot user, nulls in every fillable column, repeats.
    t0 = datetime.datetime(2014, 1, 1)
    out = []
    for i in range(start, start + n):
        user = "hot" if i % 3 == 0 else f"u{i % 11}"
        action = None if i % 17 == 0 else f"a{i % 4}"
        typ = None if i % 5 == 0 else f"t{(i // 2) % 3}"
        detail = None if i % 7 == 0 else f"d{i % 2}"
        secs = None if i % 6 == 0 else float(i % 13)
        out.append((None if i % 29 == 0 else user, action, typ, detail, "iPhone", secs,
                    t0 + datetime.timedelta(minutes=i)))
    return out


@pytest.fixture
def batches(spark):
    return [spark.createDataFrame(_rows(s, n), SESSION_DDL) for s, n in ((0, 40), (40, 7), (47, 60))]


def test_stream_summary_survives_restart_and_takes_new_rows(spark, batches, tmp_path):
    source, out, checkpoint = (str(tmp_path / d) for d in ("source", "out", "checkpoint"))
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{source}/{i}")
        summary_stream.run_stream_summary(spark, f"{source}/*", out, checkpoint, buckets=2).awaitTermination()
    got = summary_stream.read_stream_summary(spark, out)
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = whole.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("action_count"), F.max("logged_at").alias("last_logged_at"))
    assert sorted(got.select(*expected.columns).collect()) == sorted(expected.collect())
