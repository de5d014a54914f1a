"""Mixing sources to target weights with exact block quotas for every output shard."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.units import WORD
from wayfarer.session import materialize, new_table_path

BLOCKS = 1024
SHARD_WORDS = 20_000_000


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1),
                   ratio: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """How many words the mix should take from each source.

    Sources in code-point order, null last, get the weights in turn and share ``ratio`` times
    all words. A target stops at ``most`` times its source; the rest is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, left = {}, names, min(ratio, most) * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(targets[s] for s in full))
        free = [s for s in free if s not in targets]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive halving.

    Each half gets its share of all blocks; which sources they come from is a multivariate
    hypergeometric draw. So shards are of equal size, and the quotas add up exactly.
    """
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    share = int(quotas.sum()) * half // shards
    first = random.multivariate_hypergeometric(quotas, share, method="marginals")
    return np.vstack([split_quotas(first, half, random), split_quotas(quotas - first, shards - half, random)])


def draw_counts(sizes: np.ndarray, target: float, random: np.random.Generator) -> np.ndarray:
    """How often to take each block so that their sizes add up to nearly ``target``.

    Every block is taken as often as the target holds all of them, and some once more: blocks in
    a random order wherever one still fits, then one that lessens the gap. Small sources of
    uneven blocks get several orders, and the closest sum wins.
    """
    total = int(sizes.sum())
    times = int(target // total) if total else 0
    rest = target - times * total
    best, least = np.zeros(len(sizes), np.int64), rest
    for _ in range(50):
        if least <= 0.001 * target:
            break
        extra, gap = np.zeros(len(sizes), np.int64), rest
        for i in random.permutation(len(sizes)):
            if 0 < sizes[i] <= gap:
                extra[i], gap = 1, gap - sizes[i]
        over = np.where((extra == 0) & (sizes > 0), np.abs(sizes - gap), np.inf)
        if over.min() < gap:
            extra[over.argmin()], gap = 1, over.min()
        if gap < least:
            best, least = extra, gap
    return best + times


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), ratio: float = 1.5, most: float = 2.0,
             shards: int | None = None, seed: int = 17) -> DataFrame:
    """Which output shards take each row, so that every source nears its target.

    A hash deals the rows of a source to BLOCKS blocks, so a source of any size is planned from
    as many totals. `draw_counts` says how often each block is taken, `split_quotas` how many of
    a source's blocks each shard gets, and a random order of the drawn blocks which ones. The
    driver holds one row per source, never more. Unless given, the number of shards follows the words of the
    mix, SHARD_WORDS for each.

    Returns id, size (words; 0 for a null text), source, source_size, target, block and
    ``shards``: a list with one entry for each time the row is taken. Documents stay whole, so a
    source's sum misses its target by at most half its smallest document left out. Reruns agree.
    A null source is a source; rows that repeat an id are planned together; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    source = F.col(source_col).cast("string")
    path = new_table_path(spark, "document_sizes")
    docs.select(
        F.col(id_col).alias("id"), F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        source.alias("source"), F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("size"))
    sizes = {r.source: r.size_ for r in blocks.groupBy("source").agg(F.sum("size").alias("size_")).collect()}
    targets = source_targets(sizes, weights, ratio, most)
    shards = shards or max(16, -(-int(sum(targets.values())) // SHARD_WORDS))

    def random_for(name: str | None, step: int) -> np.random.Generator:
        return np.random.default_rng([seed, step, name is None, zlib.crc32((name or "").encode())])

    def draw(name: str | None, group: pd.DataFrame) -> np.ndarray:
        return draw_counts(group["size"].to_numpy(), targets[name], random_for(name, 0))

    def quota(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"source": [key[0]], "blocks": [int(draw(key[0], group.sort_values("block")).sum())]})

    drawn = {r.source: r.blocks for r in blocks.groupBy("source").applyInPandas(
        quota, "source string, blocks long").collect()}
    names = sorted(drawn, key=lambda s: (s is None, s or ""))
    by_shard = split_quotas(np.array([drawn[s] for s in names], np.int64), shards, np.random.default_rng(seed))
    quotas = {s: by_shard[:, i].tolist() for i, s in enumerate(names)}

    def deal(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        name, group = key[0], group.sort_values("block")
        taken = random_for(name, 1).permutation(np.repeat(np.arange(len(group)), draw(name, group)))
        found: list[list[int]] = [[] for _ in range(len(group))]
        for block, shard in zip(taken, np.repeat(np.arange(shards), quotas[name])):
            found[block].append(int(shard))
        return pd.DataFrame({"source": [name] * len(group), "block": group["block"].to_numpy(), "shards": found,
                             "source_size": sizes[name], "target": float(targets[name])})

    dealt = blocks.groupBy("source").applyInPandas(
        deal, "source string, block int, shards array<int>, source_size long, target double")
    same = rows["source"].eqNullSafe(dealt["source"]) & (rows["block"] == dealt["block"])
    return rows.join(dealt, same).select("id", "size", rows["source"], "source_size", "target", rows["block"], "shards")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", shards: int | None = None, seed: int = 17, **options
                  ) -> DataFrame:
    """The mixed rows themselves, once for each time they are taken, shuffled inside each shard.

    Each shard is one partition, so written files keep to the quotas. Keeps the columns of
    ``docs``. Rows that repeat an id are taken as often as that id.
    """
    plan = materialize(plan_mix(docs, id_col, shards=shards, seed=seed, **options).select("id", "shards").dropDuplicates(["id"]))
    shards = shards or 1 + (plan.agg(F.max(F.array_max("shards"))).first()[0] or 0)
    mixed = docs.join(plan.withColumnsRenamed({"id": "_mix_id", "shards": "_mix_shards"}),
                      docs[id_col].eqNullSafe(F.col("_mix_id")))
    order = F.xxhash64("_mix_id", "_mix_shard", F.lit(seed))
    return mixed.withColumn("_mix_shard", F.explode("_mix_shards")).repartitionById(
        shards, F.col("_mix_shard")).sortWithinPartitions(order).select(*[docs[c] for c in docs.columns])


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"))
