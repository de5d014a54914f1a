"""Fitted encoders: rare-value collapsing, one-hot vocabularies, min-max scaling,
label indexing, class weights, rebalancing and the hash-based holdout split.

Each encoder fits a small state on training rows (vocabularies, ranges, class
counts) and applies it to any rows. States whose size could grow with the data
stay DataFrames and are joined; states bounded by construction (kept rare-value
vocabularies hold at most 1 / share values; label classes) are collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    """A deterministic number in [0, 1) from a key and a seed.

    The first 32 bits of md5(seed ':' key): independent of row order and
    partitioning, and reproducible in any SQL engine with md5.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0


def holdout_split(df: DataFrame, key: str = "id", fraction: float = 0.2, seed: int = 2,
                  name: str = "split") -> DataFrame:
    """Tag each row 'holdout' (about ``fraction`` of keys) or 'train' by a hash of its key."""
    return df.withColumn(name, F.when(unit_hash(F.col(key), seed) < fraction, "holdout")
                         .otherwise("train"))


# --- rare values -------------------------------------------------------------

RARE_SHARES = {"first_browser": 0.005, "language": 0.001, "affiliate_provider": 0.005,
               "action": 0.005, "action_type": 0.005, "action_detail": 0.005,
               "device_type": 0.005}
RARE_REPLACEMENT = {"affiliate_provider": "other"}


@dataclass
class RareValueModel:
    kept: dict[str, list[str]]
    replacement: dict[str, str] = field(default_factory=dict)
    default: str = "Other"

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, values in self.kept.items():
            other = F.lit(self.replacement.get(c, self.default))
            out[c] = F.when(F.col(c).isNull(), F.col(c)).when(
                F.col(c).isin(values), F.col(c)).otherwise(other)
        return df.withColumns(out)


def frequent_values(df: DataFrame, least: dict[str, float]) -> dict[str, list[str]]:
    """The values of each column that at least ``least[column]`` rows hold, sorted.

    A sketch of bounded size names the candidates, among them all such values, and only these are
    counted. So a column with millions of rare values never has all of them grouped. Below one row in
    5000 the sketch gives no such promise; then every value is counted.
    """
    cols, total = list(least), df.count()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    share = min(least.values()) / max(total, 1) / 2
    if share >= 1e-4:
        sketched = df.select(*cols).freqItems(cols, min(share, 1.0))
        named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").alias("values")) for c in cols])
        named = sketched.select(F.inline(named)).select("column_name", F.explode("values").alias("value"))
        values = values.join(F.broadcast(named), ["column_name", "value"])
    thresholds = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(least[c])))])
    kept = (values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= F.element_at(thresholds, F.col("column_name"))).collect())
    return {c: sorted(r["value"] for r in kept if r["column_name"] == c) for c in cols}


def fit_rare_values(train: DataFrame, shares: dict[str, float] = RARE_SHARES,
                    replacement: dict[str, str] = RARE_REPLACEMENT) -> RareValueModel:
    """Keep values held by at least share x T training rows (T = training rows), at most 1 / share per column."""
    total = train.count()
    return fit_rare_counts(train, {c: share * total for c, share in shares.items()}, replacement)


def fit_rare_counts(train: DataFrame, least: dict[str, float], replacement: dict[str, str] = RARE_REPLACEMENT
                    ) -> RareValueModel:
    """Keep values held by at least a given number of training rows per column."""
    return RareValueModel(frequent_values(train, least), dict(replacement))


# --- one-hot vocabularies ----------------------------------------------------

ONE_HOT_COLUMNS = ("gender", "signup_method", "language", "affiliate_channel",
                   "affiliate_provider", "first_affiliate_tracked", "signup_app",
                   "first_device_type", "first_browser")


def fit_vocabulary(train: DataFrame, cols=ONE_HOT_COLUMNS) -> DataFrame:
    """(column_name, level, position): distinct non-null training values, 1-based, sorted."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                      for c in cols])
    levels = (train.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.withColumn("position", F.row_number().over(w).cast("int"))


def one_hot_long(df: DataFrame, vocabulary: DataFrame, cols=ONE_HOT_COLUMNS,
                 key: str = "id") -> DataFrame:
    """(id, column_name, level, position): the indicator set for each row and column.

    A null or unseen value gives level and position null (all indicators 0).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                      for c in cols])
    long = df.select(key, F.inline(pairs))
    joined = long.join(vocabulary, ["column_name", "level"], "left")
    return joined.select(key, "column_name",
                         F.when(F.col("position").isNotNull(), F.col("level")).alias("level"),
                         "position")


# --- min-max scaling ----------------------------------------------------------

@dataclass
class MinMaxModel:
    ranges: dict[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (lo, hi) in self.ranges.items():
            x = F.col(c).cast("double")
            if lo is None or hi is None or hi == lo:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
        return df.withColumns(out)


def fit_min_max(train: DataFrame, cols: list[str]) -> MinMaxModel:
    """Least and greatest training value of every column, in one aggregate."""
    row = train.agg(*[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)]
                    ).first()
    return MinMaxModel({c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)})


# --- labels and class weights -------------------------------------------------

def label_counts(df: DataFrame, label: str = "country_destination") -> DataFrame:
    return (df.where(F.col(label).isNotNull()).groupBy(label)
              .agg(F.count(F.lit(1)).alias("count")))


def encode_labels(df: DataFrame, label: str = "country_destination") -> DataFrame:
    """(country, label_index, count): 0-based index in code-point order of the labels."""
    counts = label_counts(df, label)
    w = Window.orderBy(label)
    return counts.select(F.col(label).alias("country"),
                         (F.row_number().over(w) - 1).cast("int").alias("label_index"),
                         F.col("count").cast("bigint").alias("count"))


def class_weights(df: DataFrame, label: str = "country_destination") -> DataFrame:
    """(country, n, weight = N / n) over rows with a label."""
    counts = label_counts(df, label)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(label).alias("country"), F.col("count").cast("bigint").alias("n"),
                         (total / F.col("count")).alias("weight"))


def class_weight_totals(df: DataFrame, weights: DataFrame, label: str = "country_destination"
                        ) -> DataFrame:
    """Total weight per class over the labelled rows, and whether it equals N."""
    rows = df.where(F.col(label).isNotNull())
    joined = rows.join(F.broadcast(weights), rows[label] == weights["country"])
    per_class = joined.groupBy("country").agg(F.sum("weight").alias("total_weight"),
                                              F.count(F.lit(1)).alias("_n"))
    n = F.sum("_n").over(Window.partitionBy())
    return per_class.select("country", "total_weight",
                            (F.abs(F.col("total_weight") - n) <= 1e-9 * n).alias("equals_n"))


def class_copies(df: DataFrame, label: str = "country_destination", key: str = "id", seed: int = 7,
                 name: str = "copies") -> DataFrame:
    """How often to use each row so that every class carries about N / K rows; rows not used at all are left out.

    Each row counts floor(m) or floor(m) + 1 times, m = N / (K n_class); the
    extra copy is decided by a hash of the key, so the result does not depend
    on row order or partitioning.
    """
    rows = df.where(F.col(label).isNotNull())
    counts = label_counts(rows, label)
    stats = counts.select(label, (F.sum("count").over(Window.partitionBy())
                                  / (F.count(F.lit(1)).over(Window.partitionBy())
                                     * F.col("count"))).alias("_m"))
    joined = rows.join(F.broadcast(stats), label)
    whole = F.floor("_m")
    copies = (whole + F.when(unit_hash(F.col(key), seed) < F.col("_m") - whole, 1)
              .otherwise(0)).cast("int")
    return joined.withColumn(name, copies).where(F.col(name) > 0).drop("_m")


def rebalance_classes(df: DataFrame, label: str = "country_destination", key: str = "id",
                      seed: int = 7) -> DataFrame:
    """Repeat or thin rows so every class carries about N / K rows, see ``class_copies``."""
    return (class_copies(df, label, key, seed, "_copies")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies"))
