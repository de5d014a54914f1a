"""Session-log cleaning: constant fills, group-mode imputation, rules and median fills.

The imputation statistics are computed from one value-count table per
(user_id, action, column, value), which Spark builds with a map-side partial
aggregation, so a hot user or a hot action never sends its raw rows to a
single task. Only the few rows that actually hold a null are joined to the
fitted fills; all other rows stream through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.grouping import per_user
from wayfarer.operators.percentiles import percentiles_of_counts, value_counts
from wayfarer.session import materialize

FILL_CONSTANTS = {"action": "message", "action_type": "missing", "action_detail": "missing"}
IMPUTED_COLUMNS = ("action_type", "action_detail")
# Actions whose (action_type, action_detail) are forced, overwriting the log.
OVERRIDE_RULES = {
    "similar_listings_v2": ("data", "similar_listings"),
    "lookup": ("lookup", "lookup"),
    "track_page_view": ("track_page_view", "track_page_view"),
}


def drop_null_users(df: DataFrame, key: str = "user_id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def fill_constants(df: DataFrame, values: dict[str, str] = FILL_CONSTANTS) -> DataFrame:
    """Replace nulls by fixed stand-ins; non-null values are never touched."""
    return df.fillna(values)


def override_rules(df: DataFrame, rules: dict[str, tuple[str, str]] = OVERRIDE_RULES,
                   key: str = "action", targets: tuple[str, str] = IMPUTED_COLUMNS
                   ) -> DataFrame:
    """Force the target columns for the named keys (exact match), overwriting non-null values."""
    exprs = {}
    for i, target in enumerate(targets):
        expr = None
        for name, values in rules.items():
            cond = F.col(key) == F.lit(name)
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        exprs[target] = expr.otherwise(F.col(target))
    return df.withColumns(exprs)


def value_counts_by(df: DataFrame, keys: list[str], cols: tuple[str, ...]) -> DataFrame:
    """(keys..., column_name, value, count): rows per value of each column in each group.

    Nulls are kept as their own value. One shuffle of partially aggregated rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in cols])
    return (df.select(*keys, F.inline(pairs))
              .groupBy(*keys, "column_name", "value")
              .agg(F.count(F.lit(1)).alias("count")))


def mode_of(value: Column, count: Column, where: Column | None = None) -> Column:
    """Aggregate: the non-null value with the largest count, lowest value on a tie."""
    cond = value.isNotNull() if where is None else (value.isNotNull() & where)
    return F.min(F.when(cond, F.struct((-count).alias("neg"), value.alias("value")))
                 ).getField("value")


def group_modes(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, column_name): the group's mode and how many of its rows are null."""
    v, n = F.col("value"), F.col("count")
    return (counts.groupBy(*keys, "column_name")
                  .agg(mode_of(v, n).alias("mode"),
                       F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls")))


def _action_modes_after_user_fill(counts: DataFrame, user_modes: DataFrame) -> DataFrame:
    """Per (action, column_name) mode, counting the values the per-user fill adds."""
    observed = counts.where(F.col("value").isNotNull()).select(
        "action", "column_name", "value", "count")
    filled = (user_modes.where(F.col("mode").isNotNull() & (F.col("nulls") > 0))
              .select("action", "column_name", F.col("mode").alias("value"),
                      F.col("nulls").alias("count")))
    per_value = (observed.unionByName(filled)
                 .groupBy("action", "column_name", "value")
                 .agg(F.sum("count").alias("count")))
    return (per_value.groupBy("action", "column_name")
                     .agg(mode_of(F.col("value"), F.col("count")).alias("action_mode")))


def fill_counts(df: DataFrame, cols: tuple[str, ...] = IMPUTED_COLUMNS) -> DataFrame:
    """The value-count table every fill is fitted from (additive across batches)."""
    return per_user(df.select("user_id", "action", *cols), lambda rows: value_counts_by(rows, ["user_id", "action"], cols))


def action_modes(counts: DataFrame) -> DataFrame:
    """(action, column_name, action_mode) after the per-user fill, from a value-count table."""
    return _action_modes_after_user_fill(counts, group_modes(counts, ["user_id", "action"]))


def fills_from_counts(counts: DataFrame, per_action: bool = True,
                      cols: tuple[str, ...] = IMPUTED_COLUMNS) -> DataFrame:
    """Fill values for every (user_id, action) group that holds a null in ``cols``.

    Level 1 is the group's own commonest value; level 2 (``per_action``) the
    commonest value of the action over all users after level 1.
    """
    user_modes = group_modes(counts, ["user_id", "action"])
    needed = user_modes.where(F.col("nulls") > 0)
    if per_action:
        modes = _action_modes_after_user_fill(counts, user_modes)
        needed = (needed.join(modes.withColumnRenamed("action", "_a"),
                              on=[needed["action"].eqNullSafe(F.col("_a")),
                                  needed["column_name"] == modes["column_name"]],
                              how="left")
                        .select("user_id", "action", needed["column_name"],
                                F.coalesce("mode", "action_mode").alias("fill")))
    else:
        needed = needed.select("user_id", "action", "column_name", F.col("mode").alias("fill"))
    return (needed.groupBy("user_id", "action")
                  .agg(*[F.max(F.when(F.col("column_name") == c, F.col("fill"))).alias(f"{c}__fill")
                         for c in cols]))


def fitted_fills(df: DataFrame, per_action: bool = True,
                 cols: tuple[str, ...] = IMPUTED_COLUMNS) -> DataFrame:
    """Fit the fills of ``df``; the value-count table is checkpointed once and reused."""
    counts = materialize(fill_counts(df, cols))
    return fills_from_counts(counts, per_action, cols)


def action_medians(df: DataFrame, key: str = "action", value: str = "secs_elapsed") -> DataFrame:
    """Exact median of ``value`` per ``key``, for keys that have any."""
    return medians_from_counts(value_counts(df, [key], value), key, value)


def medians_from_counts(counts: DataFrame, key: str = "action", value: str = "secs_elapsed") -> DataFrame:
    """Exact median per key from a (key, value, n) table."""
    return percentiles_of_counts(counts, [key], value, [0.5]).select(
        key, F.col("percentiles")[0].alias(f"{value}__fill"))


def apply_fills(df: DataFrame, fills: DataFrame | None, medians: DataFrame | None,
                cols: tuple[str, ...] = IMPUTED_COLUMNS, value: str = "secs_elapsed"
                ) -> DataFrame:
    """Coalesce nulls with fitted fills, joining only the rows that hold a null."""
    out_cols = df.columns
    need = F.lit(False)
    if fills is not None:
        for c in cols:
            need = need | F.col(c).isNull()
    if medians is not None:
        need = need | F.col(value).isNull()
    todo = df.where(need)
    rest = df.where(~need)
    if fills is not None:
        f = fills.withColumnRenamed("user_id", "_u").withColumnRenamed("action", "_a")
        todo = todo.join(f, on=[todo["user_id"] == f["_u"], todo["action"].eqNullSafe(f["_a"])],
                         how="left")
        todo = todo.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__fill")) for c in cols})
    if medians is not None:
        m = medians.withColumnRenamed("action", "_m")
        todo = todo.join(m, on=todo["action"].eqNullSafe(m["_m"]), how="left")
        todo = todo.withColumn(value, F.coalesce(F.col(value), F.col(f"{value}__fill")))
    return rest.unionByName(todo.select(*out_cols))


def impute_mode_by_user_action(df: DataFrame) -> DataFrame:
    """Fill null types and details with the same user's commonest value for the same action."""
    return apply_fills(df, fitted_fills(df, per_action=False), None)


def impute_mode_by_action(df: DataFrame) -> DataFrame:
    """Per-user fill, then the action's commonest value over all users (counting level-1 fills)."""
    return apply_fills(df, fitted_fills(df, per_action=True), None)


def impute_duration_median(df: DataFrame) -> DataFrame:
    """Fill null ``secs_elapsed`` with the exact median of the same action."""
    return apply_fills(df, None, action_medians(df))


def finish_cleaning(df: DataFrame) -> DataFrame:
    """Forced rules for three actions, then remaining null type/detail -> 'missing'."""
    return fill_constants(override_rules(df), {c: FILL_CONSTANTS[c] for c in IMPUTED_COLUMNS})


def with_named_actions(raw: DataFrame) -> DataFrame:
    """Rows with a user, a null action named 'message'."""
    return fill_constants(drop_null_users(raw), {"action": FILL_CONSTANTS["action"]})


def clean_sessions(raw: DataFrame) -> DataFrame:
    """The whole cleaning cascade, in order.

    1. drop rows without a user; 2. null action -> 'message'; 3. per-user and
    then per-action commonest type and detail; 4. forced rules for three
    actions; 5. remaining nulls -> 'missing'; 6. null durations -> the
    action's exact median. Every other column passes through unchanged.
    """
    base = with_named_actions(raw)
    return finish_cleaning(apply_fills(base, fitted_fills(base, per_action=True),
                                       action_medians(base)))


def tied_modes(df: DataFrame, keys: tuple[str, ...] = ("user_id", "action"),
               col: str = "action_type") -> DataFrame:
    """Every value tied for the largest count within each group, with the tie size."""
    from pyspark.sql import Window
    counts = (df.where(F.col(col).isNotNull())
                .groupBy(*keys, col).agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(*keys)
    return (counts.withColumn("_top", F.max("count").over(w))
                  .where(F.col("count") == F.col("_top"))
                  .withColumn("ties", F.count(F.lit(1)).over(w))
                  .select(*keys, col, "count", "ties"))
