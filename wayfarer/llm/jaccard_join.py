"""Exact near-duplicate groups by a similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.units import slices
from wayfarer.session import materialize, new_table_path

# Similarity as a whole percentage, so that the test of a pair is exact.
PERCENT = 80
WIDTH = 5
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                  0xA0761D6478BD642F)]
# Most frequent shingles that every task knows. They only order the shingles of a set, so their
# number changes the speed and never a result.
FREQUENT = 200_000
BITMAP = 1 << 24
# A list with more sets would give many pairs, so its sets are put into one cluster instead.
LONG = 64


class WordHashes(dict):
    """The 64-bit hash of each word, kept for the words of one batch."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run."""
    words = text.lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(ids) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    n = max(0, len(ids) - WIDTH + 1)
    found = np.zeros(n, np.uint64)
    for at, factor in enumerate(FACTORS):
        found += ids[at:at + n] * factor
    return np.unique(found ^ (found >> np.uint64(29)))


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set; documents with equal sets share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        hashes = WordHashes()
        yield batch, [shingle_set(t.as_py() or b"", hashes) for t in batch.column("text")]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and size of each row's set, and as rows without id the shingles that many sets share."""
    names, seen, kind = ["id", "text_hash", "key", "n", "frequent"], [], None

    def frequent() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(seen), return_counts=True)
        found, counts = found[counts > 2], counts[counts > 2]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(found), kind), pa.nulls(len(found), pa.int64()), pa.array(found.view(np.int64)), pa.array(counts),
             pa.array([True] * len(found), pa.bool_())], names)

    for batch, sets in sets_of(batches):
        kind = batch.column("id").type
        keys = pa.array([set_key(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), keys,
                                          pa.array([*map(len, sets)], pa.int64()), pa.array([False] * len(sets))], names)
        seen += sets
        if sum(map(len, seen)) > 8_000_000:
            yield frequent()
            seen = []
    if seen:
        yield frequent()


def rest(n: Column) -> Column:
    """Shingles of a set of ``n`` that are not indexed: one fewer than a partner must share."""
    return F.ceil(n * PERCENT / 100) - 1


def early(n: int) -> int:
    """Indexed shingles of a set of ``n`` that find partners as large as it or larger.

    Three quarters of them; more than a ninth of the set, since such partners share the rest.
    """
    indexed = n - -(-n * PERCENT // 100) + 1
    return max(indexed - indexed // 4, n * (100 - PERCENT) // (100 + PERCENT) + 1)


def required(n: Column, m: Column) -> Column:
    """Shingles that two sets of these sizes must share."""
    return F.ceil((n + m) * PERCENT / (100 + PERCENT))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least PERCENT.

    A T-occurrence search over inverted lists. The shingles of a set are ordered from rare to
    frequent. Only the short lists of the first fifth are merged, in as many tasks as there are
    buckets of shingles, counting how often two sets meet. A pair that meets too rarely to reach
    the required overlap is dropped. The rest of a pair's shingles stand in the long lists: each
    is looked up by binary search in the partner's set, which gives the exact overlap.

    Equal sets are one entry from the start. Large groups of near copies would meet in all pairs,
    so each set first joins the cluster of the leader that it meets most often, even if the two
    meet too rarely to be linked or only in one long list. The sets of a cluster are compared in
    blocks that give only the links that hold each group together; pairs of sets are formed only between clusters. So no
    link between groups is lost. What a set shares with a leader that it hardly meets stands late
    among its indexed shingles, so between clusters only the early ones of the smaller set count.

    Returns id, text_hash, n_shingles, component_id (the smallest id of the group) and kept: whether the row
    stands for its group. If that id repeats with other texts, one text is kept; equal rows are all marked. A
    null or blank text has no shingles and is a group of its own, whose component_id is its id. Null
    ids are ignored as the smallest one and kept; repeated ids each give a row; an empty table gives none.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    path = new_table_path(spark, "shingle_sets")
    texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _summaries, f"id {kind}, text_hash long, key long, n long, frequent boolean").write.parquet(path)
    summaries = spark.read.parquet(path)
    rows = summaries.where("not frequent").select("id", "text_hash", "key", "n")
    lists = _shared_lists(spark, texts, summaries)

    # The leader of a list is its set with the longest other lists: the original among its copies.
    by_shingle = Window.partitionBy("shingle")
    sized = lists.withColumn("length", F.count("*").over(by_shingle))
    weight = sized.groupBy("key").agg((F.sum("length") / F.first("n")).alias("weight"))
    weighed = sized.join(weight, "key").withColumn("leader", F.max(F.struct("weight", "key")).over(by_shingle)["key"])
    met = weighed.withColumn("leader_n", F.max(F.struct("weight", "key", "n")).over(by_shingle)["n"]).where("key <> leader")
    clusters = _clusters(_frequent_pairs(met.select(
        F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("leader").alias("b"), F.col("leader_n").alias("n_b"),
        "length"), parts=4, long_lists=True))

    # What is left are pairs from different clusters, found in the early part of the smaller set.
    placed = lists.join(clusters, "key", "left").withColumn("cluster", F.coalesce("cluster", "key"))
    parts = placed.groupBy("shingle", "cluster").agg(F.collect_list(F.struct("n", "key", "early")).alias("sets"))
    mixed = parts.withColumn("clusters", F.count("*").over(by_shingle)).where("clusters > 1").drop("clusters")
    left, right = mixed.alias("l"), mixed.alias("r")
    pairs = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.cluster") != F.col("r.cluster")))
    pairs = pairs.select(F.explode(F.filter("l.sets", lambda x: x["early"])).alias("x"),
                         F.col("r.sets").alias("others"))
    pairs = pairs.select("x", F.explode(F.filter("others", lambda y: (F.col("x.n") * 100 >= y["n"] * PERCENT) & (
        F.struct(F.col("x.n"), F.col("x.key")) < F.struct(y["n"], y["key"])))).alias("y"))
    crossing = _frequent_pairs(pairs.select(F.col("x.key").alias("a"), F.col("x.n").alias("n_a"),
                                            F.col("y.key").alias("b"), F.col("y.n").alias("n_b")), early=True)
    crossing = materialize(crossing.select("a", "b"))
    wanted = clusters.select("key").union(crossing.select(F.explode(F.array("a", "b"))))
    sets = _sets_by_key(texts, rows, wanted)
    sizes = rows.select("key", "n").distinct()
    groups = connected_components(_cluster_links(sets, clusters.join(sizes, "key")).unionByName(_verified(sets, crossing)))

    named = rows.join(groups, rows["key"] == groups["node"], "left").select(
        "id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("group"))
    named = materialize(named)
    first = named.where("n > 0 and id is not null").groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    return named.join(first, "group", "left").select(
        F.col("id").alias(id_col), "text_hash", F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id"),
        (F.col("id").isNull() | F.coalesce(F.struct("id", "text_hash") == F.col("first"), F.lit(True))).alias("kept"))


def _frequent_pairs(pairs: DataFrame, parts: int = 1, early: bool = False, long_lists: bool = False) -> DataFrame:
    """Pairs that meet often enough in the merged lists to reach the required overlap.

    With ``parts``, that share of the needed meetings is enough. With ``early``, only meetings in
    the early shingles of the smaller set, a, were counted. With ``long_lists``, one meeting in a
    list of more than LONG sets is enough too.
    """
    longest = F.max("length") if long_lists else F.lit(0)
    counted = pairs.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("count"), longest.alias("longest"))
    unseen = rest(F.greatest("n_a", "n_b"))
    if early:
        indexed = F.col("n_a") - rest(F.col("n_a"))
        least = F.floor(F.col("n_a") * (100 - PERCENT) / (100 + PERCENT)) + 1
        first = F.greatest(indexed - F.floor(indexed / 4), least)
        unseen = F.greatest(unseen, F.col("n_a") - first)
    return counted.where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT) & (
        (F.col("count") * parts >= required(F.col("n_a"), F.col("n_b")) - unseen) | (F.col("longest") > LONG)))


def _clusters(met: DataFrame) -> DataFrame:
    """Key and cluster of each set that follows a leader or is one.

    Near copies of near copies follow different leaders, which in turn follow the original, so
    each set moves up to the leader of its leader a few times. Clusters only decide where two
    sets are compared: any choice of them gives the same links.
    """
    chosen = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("cluster")).withColumnRenamed("a", "key")
    chosen = materialize(chosen)
    top = chosen.select(F.col("cluster").alias("key")).distinct().join(chosen.select("key"), "key", "left_anti")
    clusters = chosen.unionByName(top.withColumn("cluster", F.col("key")))
    for _ in range(4):
        above = clusters.select(F.col("key").alias("cluster"), F.col("cluster").alias("above"))
        clusters = materialize(clusters.join(above, "cluster").select("key", F.col("above").alias("cluster")))
    return clusters


def _shared_lists(spark: SparkSession, texts: DataFrame, summaries: DataFrame) -> DataFrame:
    """The merged inverted lists with two sets or more, as rows of shingle, key, n and early."""
    top = summaries.where("frequent").groupBy("key").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "key").limit(FREQUENT).collect()
    common = np.array([r.key for r in top], np.int64).view(np.uint64)
    order = np.argsort(common)
    level = np.log2(np.array([r.n for r in top], float))[order].astype(np.int8) + 1 if top else np.zeros(0, np.int8)
    shared = spark.sparkContext.broadcast((common[order], level))
    total = summaries.where("not frequent").agg(F.sum("n")).first()[0] or 0
    buckets = max(16, total // 2_000_000)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, level = shared.value
        for _, sets in sets_of(batches):
            found, keys, sizes = [], [], []
            for s in {set_key(s): s for s in sets if len(s)}.values():
                n = len(s)
                first = n - (-(-n * PERCENT // 100)) + 1
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    s_level = np.where(common[at] == s, level[at], 0)
                    chosen = s[np.argsort(s_level, kind="stable")[:first]] if s_level.any() else s[:first]
                else:
                    chosen = s[:first]
                found.append(chosen)
                keys.append(set_key(s))
                sizes.append(n)
            if not found:
                continue
            counts = [*map(len, found)]
            is_early = np.concatenate([np.arange(len(f)) < early(n) for f, n in zip(found, sizes)])
            rows = np.column_stack([np.concatenate(found).view(np.int64), np.repeat(np.array(keys, np.int64), counts),
                                    np.repeat(np.array(sizes, np.int64), counts), is_early])
            bucket = (rows[:, 0].view(np.uint64) * FACTORS[0] >> np.uint64(33)).astype(np.int64) % buckets
            rows = rows[np.argsort(bucket, kind="stable")]
            edges = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
            full = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), pa.array([rows[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())],
                ["bucket", "postings"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(frame["postings"]), np.int64).reshape(-1, 4)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        rows = rows[new]
        same = rows[1:, 0] == rows[:-1, 0]
        kept = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        return pd.DataFrame(rows[kept], columns=["shingle", "key", "n", "early"]).astype({"early": bool})

    path = new_table_path(spark, "inverted_lists")
    texts.mapInArrow(index, "bucket long, postings binary").groupBy("bucket").applyInPandas(
        merge, "shingle long, key long, n long, early boolean").write.parquet(path)
    return spark.read.parquet(path)


def _sets_by_key(texts: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Key and shingles of every set whose key is in ``wanted``, as a table.

    One document stands for each set. A bitmap of fixed size over the hashes of their ids leaves
    out most other texts before they are cut into shingles; the few sets that it lets through
    find no partner later.
    """
    ids = rows.join(wanted.distinct(), "key", "left_semi").groupBy("key").agg(F.min(F.xxhash64("id")).alias("hash"))
    bits = np.zeros(BITMAP // 64, np.int64)
    for r in ids.groupBy(F.shiftright(F.col("hash").bitwiseAND(BITMAP - 1), 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect():
        bits[r.at] = r.bits
    shared = texts.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[batch.column("hash").to_numpy() & (BITMAP - 1)]))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in sets_of(chosen(batches)):
            found = {set_key(s): s for s in found if len(s)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found], pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())],
                ["key", "shingles"])

    path = new_table_path(texts.sparkSession, "compared_sets")
    hashed = texts.select(F.xxhash64("id").alias("hash"), "text")
    hashed.mapInArrow(sets, "key long, shingles binary").dropDuplicates(["key"]).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def block_links(keys: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold together each group of similar sets: every set and the smallest key of its group."""
    found, column = np.unique(np.concatenate(sets), return_inverse=True)
    row, sizes = np.repeat(np.arange(len(sets)), [*map(len, sets)]), np.array([*map(len, sets)])
    shared = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(len(found), -1)
    place[shared] = np.arange(len(shared))
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 4096):
        part = (place[column] >= start) & (place[column] < start + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], place[column[part]] - start] = 1
        overlap += has @ has.T
    similar = 100 * overlap >= PERCENT * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(similar, True)
    label, before = np.array(keys), None
    while before is None or (label != before).any():
        before, label = label, np.where(similar, label, np.iinfo(np.int64).max).min(axis=1)
    return [(k, int(g)) for k, g in zip(keys, label) if k != g]


def _cluster_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) inside each cluster. A large cluster is dealt to blocks, and each two blocks meet in a task."""
    blocks = members.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).where("sets > 1").select(
        "cluster", F.ceil(F.greatest(F.col("sets") / 256, F.col("total") / 1_000_000)).cast("int").alias("blocks"))
    placed = members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    met = sets.join(materialize(placed.select("key", "cluster", "own", "blocks")), "key").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, sets, links = None, [], [], []
        for batch in batches:
            for *now, key, shingles in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                if now != block:
                    links += block_links(keys, sets) if len(keys) > 1 else []
                    block, keys, sets = now, [], []
                keys.append(key)
                sets.append(np.frombuffer(shingles, np.uint64))
        links += block_links(keys, sets) if len(keys) > 1 else []
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return met.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(compare, "a long, b long")


def _verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough, compared in full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                x, y = (x, y) if len(x) < len(y) else (y, x)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                similar.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    x, y = (sets.select(F.col("key").alias(a), F.col("shingles").alias(s)) for a, s in (("a", "x"), ("b", "y")))
    return materialize(pairs.select("a", "b")).join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows are told apart by id and text, so a document stays if only another one with its id is a near
    copy. Of rows that repeat both, one stays. Rows with a null id, a null text or a blank one all stay.
    """
    found = near_duplicates(docs, id_col, text_col).where((F.col("n_shingles") > 0) & F.col(id_col).isNotNull())
    marked = found.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.first("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1")
    same = (docs[id_col] == F.col("_id")) & (F.xxhash64(docs[text_col].cast("binary")) == F.col("_hash"))
    repeated = docs.join(marked.where("_kept"), same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(marked, same, "left_anti").unionByName(repeated)
