import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from wayfarer.session import build_session
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


SESSION_DDL = ("user_id string, action string, action_type string, action_detail string, "
               "device_type string, secs_elapsed double, logged_at timestamp_ntz")


@pytest.fixture
def sessions_df(spark):
    def make(rows):
        import datetime
        t = datetime.datetime(2014, 1, 1)
        full = [tuple(r) + (None,) * (6 - len(r)) + (t,) for r in rows]
        return spark.createDataFrame(full, SESSION_DDL)
    return make


@pytest.fixture
def changed_tables(spark, data_root, tmp_path):
    """A data folder like sf0.001 in which some tables are replaced or go through a function."""
    def make(name="data", **changes):
        for table in ("web_sessions", "train_accounts", "test_accounts", "destinations", "prediction_scores"):
            rows, change = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet"), changes.get(table)
            rows = rows if change is None else change(rows) if callable(change) else change
            rows.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"
    return make
