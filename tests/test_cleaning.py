"""Hand-computed cases for the session cleaning steps and per-user rollups."""

from pyspark.sql import functions as F

from wayfarer.operators import activity, clean, summary


def _col(df, name, order=("user_id", "secs_elapsed")):
    return [r[name] for r in df.orderBy(*order).collect()]


def test_user_mode_fill_keeps_rows_and_breaks_ties_low(sessions_df):
    # One (user, action) group with types x, y and a null: the null gets x.
    df = sessions_df([("u", "a", "x", "d", "dev", 1.0), ("u", "a", "y", "d", "dev", 2.0),
                      ("u", "a", None, "d", "dev", 3.0)])
    out = clean.impute_mode_by_user_action(df)
    assert out.count() == 3
    assert _col(out, "action_type") == ["x", "y", "x"]


def test_action_mode_counts_user_fills(sessions_df):
    rows = [("u1", "a", "x", "d", "dev", 1.0)] + [("u1", "a", None, "d", "dev", float(i))
                                                  for i in range(2, 5)]
    rows += [("u2", "a", "y", "d", "dev", 5.0), ("u2", "a", "y", "d", "dev", 6.0),
             ("u3", "a", None, "d", "dev", 7.0)]
    out = clean.impute_mode_by_action(sessions_df(rows))
    u3 = out.where(F.col("user_id") == "u3").first()
    assert u3["action_type"] == "x"


def test_override_rules_overwrite(sessions_df):
    df = sessions_df([("u", "lookup", "view", "p", "dev", 1.0),
                      ("u", "similar_listings_v2", None, None, "dev", 2.0),
                      ("u", "LOOKUP", "view", "p", "dev", 3.0)])
    out = clean.override_rules(df).orderBy("secs_elapsed").collect()
    assert (out[0]["action_type"], out[0]["action_detail"]) == ("lookup", "lookup")
    assert (out[1]["action_type"], out[1]["action_detail"]) == ("data", "similar_listings")
    assert (out[2]["action_type"], out[2]["action_detail"]) == ("view", "p")


def test_median_fill_per_action(sessions_df):
    df = sessions_df([("u", "a", "t", "d", "dev", v) for v in (1.0, 2.0, 3.0, 10.0, None)]
                     + [("u", "b", "t", "d", "dev", None)])
    out = clean.impute_duration_median(df)
    filled = {r["action"]: r["secs_elapsed"] for r in out.where(
        F.col("action").isin("a", "b")).collect() if r["secs_elapsed"] in (2.5, None)}
    assert filled == {"a": 2.5, "b": None}


def test_clean_sessions_never_adds_nulls(sessions_df):
    df = sessions_df([(None, "a", "t", "d", "dev", 1.0), ("u", None, None, None, "dev", None),
                      ("u", "track_page_view", None, None, "dev", 4.0)])
    out = clean.clean_sessions(df).collect()
    assert len(out) == 2
    assert all(r["action_type"] is not None and r["action_detail"] is not None for r in out)
    assert {r["action"] for r in out} == {"message", "track_page_view"}


def test_distinct_counts_null_is_a_value(sessions_df):
    df = sessions_df([("u", "a", "t", "d", "dev", 1.0), ("u", "a", "t", "d", "dev", 1.0),
                      ("u", "b", "t", "d", "dev", 1.0), ("u", None, "t", "d", "dev", 1.0)])
    row = summary.distinct_counts_per_user(df).first()
    assert row["unique_actions"] == 3


def test_average_counts_untimed_rows(sessions_df):
    df = sessions_df([("u", "a", "t", "d", "dev", 10.0), ("u", "a", "t", "d", "dev", None)])
    assert summary.avg_duration_per_user(df).first()["avg_duration"] == 5.0


def test_summary_same_after_repartition(sessions_df):
    rows = [(f"u{i % 7}", f"a{i % 5}", None if i % 4 == 0 else f"t{i % 3}", f"d{i % 2}",
             "iPhone" if i % 3 else "Mac Desktop", None if i % 6 == 0 else float(i))
            for i in range(200)]
    df = sessions_df(rows)
    a = sorted(summary.session_summary(clean.clean_sessions(df)).collect())
    b = sorted(summary.session_summary(clean.clean_sessions(df.repartition(5))).collect())
    assert a == b


def test_filled_counts_are_no_more_than_the_counts(sessions_df):
    rows = [("u", "a", "x", "d", "dev", 1.0), ("u", "a", None, "e", "dev", 2.0), ("u", "b", None, None, "dev", None)]
    counts = activity.activity_counts(sessions_df(rows))
    filled = activity.filled_by_user(counts).orderBy("action", "action_detail").collect()
    assert [(r["action_type"], r["action_detail"], r["count"], r["untimed"]) for r in filled] == [
        ("x", "d", 1, 0), ("x", "e", 1, 0), (None, None, 1, 1)]
