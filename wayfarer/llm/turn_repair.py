"""Repairs the order of turns in damaged conversations at least cost, long ones in parallel pieces."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.session import materialize, new_table_path

# A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant. So far it has
# nothing (0), a system turn (1), or ends with the user (2) or the assistant (3). The next user or assistant
# turn leads to NEXT; at the end, DONE is the cost of the turns still to be inserted.
NEXT = (2, 2, 3, 2)
DONE = (0, 6, 3, 0)
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# One letter per row: initial of its role (s, u, a or another), and whether it is sound, truncated or must go.
CODES = "ABCDEFGHIJKL"
FAULTS = ("truncated", "blank", "duplicate")
VISIBLE = r"[^\x20\x09-\x0D]"

COSTS = T.ArrayType(T.IntegerType())
WAYS = T.ArrayType(T.StructType([T.StructField("leaves", T.IntegerType()),
                                 T.StructField("edits", T.ArrayType(T.StringType()))]))


@cache
def before_row(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Least costs from each state before a row to the end, and the edits that reach them.

    ``after`` holds the costs after the row. Only differences between costs matter, so the least is
    always 0. Edits are letters: u or a for an inserted turn, then D, K, or U or A for a row that gets
    another role. Of equal costs, the edits whose kinds (delete, insert, keep, rerole) sort first are taken.
    """
    fault, role = divmod(CODES.index(code), 4)
    extra = TRUNCATED if fault == 1 else 0

    def own(state: int) -> list[tuple[str, int, int]]:
        ways = [("D", DELETE, state)]
        if fault < 2:
            if (role, state) in {(0, 0), (1, 0), (1, 1), (1, 3), (2, 2)}:
                ways.append(("K", extra, role + 1))
            ways.append(("--UA"[NEXT[state]], REROLE + extra, NEXT[state]))
        return ways

    costs = [min(cost + after[to] for _, cost, to in own(state)) for state in range(4)]
    for state in (2, 3, 0, 1):
        costs[state] = min(costs[state], INSERT + costs[NEXT[state]])

    def edits(state: int) -> tuple[str, int]:
        fitting = [(edit, to) for edit, cost, to in own(state) if cost + after[to] == costs[state]]
        if fitting and fitting[0][0] == "D" or INSERT + costs[NEXT[state]] > costs[state]:
            return fitting[0]
        rest, to = edits(NEXT[state])
        return "--ua"[NEXT[state]] + rest, to

    return tuple(c - min(costs) for c in costs), tuple(map(edits, range(4)))


def before_piece(codes: str, after: tuple[int, ...], known: tuple[tuple[int, ...], tuple[int, ...]] | None = None
                 ) -> tuple[int, ...]:
    """Costs before a piece of a conversation, given those after it.

    ``known`` holds the costs after and before the piece of an earlier pass. As soon as the new
    costs differ from the old ones by a constant only, the rest of the old pass holds.
    """
    old = known and known[0]
    for code in reversed(codes):
        if after == old:
            return known[1]
        after, old = before_row(code, after)[0], old and before_row(code, old)[0]
    return after


def trace(codes: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each row of a piece entered in ``state``, and the state after it."""
    ways, edits = [], []
    for code in reversed(codes):
        after, way = before_row(code, after)
        ways.append(way)
    for way in reversed(ways):
        edit, state = way[state]
        edits.append(edit)
    while last and DONE[state]:
        state = NEXT[state]
        edits[-1] += "--ua"[state]
    return edits, state


@F.pandas_udf(COSTS)
def _first_pass(codes: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([before_piece(c, DONE if end else (0, 0, 0, 0)) for c, end in zip(codes, last)])


@F.pandas_udf(COSTS)
def _next_pass(codes: pd.Series, after: pd.Series, old_after: pd.Series, old_before: pd.Series) -> pd.Series:
    vectors = ([tuple(map(int, v)) for v in column] for column in (after, old_after, old_before))
    return pd.Series([before_piece(c, new, (old, before)) for c, new, old, before in zip(codes, *vectors)])


@F.pandas_udf(WAYS)
def _traces(codes: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    found = []
    for c, costs, start, end in zip(codes, after, first, last):
        ways = (trace(c, tuple(map(int, costs)), state, end) for state in range(1 if start else 4))
        found.append([{"leaves": state, "edits": edits} for edits, state in ways])
    return pd.Series(found)


@F.pandas_udf(COSTS)
def _entries(leaves: pd.Series) -> pd.Series:
    """The state in which each piece of a conversation is entered, from where each state leads."""
    found = []
    for pieces in leaves:
        states = [0]
        for piece in pieces[:-1]:
            states.append(int(piece[states[-1]]))
        found.append(states)
    return pd.Series(found)


def in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All rows with their first fault and a ``position`` that grows along each conversation; a written table."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                        text.alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), "role", F.left("text", F.lit(32)), F.xxhash64("text"),
             "row"]
    spark, path = turns.sparkSession, new_table_path(turns.sparkSession, "ordered_turns")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "position", F.monotonically_increasing_id()).drop("row").write.parquet(path)
    rows = spark.read.parquet(path)
    seen = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("first").isNull(), "duplicate").when(
        ~last.isin(".", "!", "?"), "truncated")
    return rows.join(seen.select("position", F.lit(True).alias("first")), "position", "left").withColumn(
        "fault", fault).drop("first")


def pieces(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Each conversation as strings of row codes, at most ``piece_rows`` long, numbered from 1."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    coded = rows.select("conv", "position", F.substring(F.lit(CODES), fault * 4 + role, 1).alias("code"))
    own = coded.groupBy("conv", F.floor(F.col("position") / piece_rows).alias("piece")).agg(
        F.min("position").alias("position"), F.array_sort(F.collect_list(F.struct("position", "code"))).alias("codes"))
    whole = Window.partitionBy("conv")
    return own.select("conv", F.row_number().over(whole.orderBy("piece")).alias("piece"), "position",
                      F.array_join("codes.code", "").alias("codes"), F.count("*").over(whole).alias("of"))


def _settled_costs(cut: DataFrame) -> DataFrame:
    """Adds ``after``: the costs after each piece, up to a constant.

    All pieces start at once, all but the last of a conversation from made-up costs. Then each takes
    over what the next piece found, until no piece gets other costs than it had.
    """
    last = F.col("piece") == F.col("of")
    made_up = F.when(last, F.array(*map(F.lit, DONE))).otherwise(F.array(*[F.lit(0)] * 4))
    state = materialize(cut.withColumns({"after": made_up, "before": _first_pass("codes", last)}))
    while True:
        following = state.select(F.col("conv").alias("c"), (F.col("piece") - 1).alias("p"), F.col("before").alias("found"))
        same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("p"))
        joined = state.join(following, same, "left").select(*state.columns, F.coalesce("found", "after").alias("found"))
        if joined.where("found <> after").isEmpty():
            return state.drop("before")
        state = materialize(joined.withColumn("before", _next_pass("codes", "found", "after", "before")).drop(
            "after").withColumnRenamed("found", "after"))


def row_edits(cut: DataFrame) -> DataFrame:
    """The edits of every row by its position."""
    single = cut.where("of = 1").withColumn("after", F.array(*map(F.lit, DONE)))
    settled = _settled_costs(cut.where("of > 1")).select(*single.columns)
    first, last = F.col("piece") == 1, F.col("piece") == F.col("of")
    one = single.withColumn("ways", _traces("codes", "after", first, last)).withColumn("enters", F.lit(0))
    many = materialize(settled.withColumn("ways", _traces("codes", "after", first, last)))
    enters = many.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("piece", F.col("ways.leaves").alias("leaves")))).alias("all"))
    enters = enters.select(F.col("conv").alias("c"), F.posexplode(_entries("all.leaves")).alias("p", "enters"))
    many = many.join(enters, F.col("conv").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("p") + 1)).drop("c", "p")
    chosen = one.unionByName(many).select("position", F.col("ways")[F.col("enters")]["edits"].alias("edits"))
    return chosen.select("position", F.posexplode("edits").alias("i", "edits")).select(
        (F.col("position") + F.col("i")).alias("position"), "edits")


def _edited(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit, in the order of position and step."""
    def edit(letter: Column, step: Column) -> Column:
        role = F.when(F.lower(letter) == "u", "user").when(F.lower(letter) == "a", "assistant").otherwise(F.col("role"))
        inserted = letter.isin("u", "a")
        return F.struct(step.alias("step"), F.translate(letter, "uaUA", "IIRR").alias("edit"), role.alias("role"),
                        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
                        F.when(~inserted, F.col("fault")).alias("fault"))

    return rows.join(edits, "position").select(
        "conv", "position", F.inline(F.transform(F.split("edits", ""), edit)))


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", piece_rows: int = 1 << 16) -> DataFrame:
    """Every turn of the repaired conversations and every turn left out, with its edit.

    A conversation should be an optional system turn followed by pairs of user and assistant,
    judged by the first letter of each role. Keeping a row (K) is free, inserting an empty turn (I) and
    changing a row's role (R) cost 3, deleting a row (D) costs 4. Rows without text and repeats of a role and text
    must go; a text that does not end with a full stop, question or exclamation mark costs 3 more if it stays.
    Of the cheapest repairs, the one whose edits come first in the alphabet is taken.

    Rows are ordered by turn, nulls first, then by role and text, over all tasks. Conversations are cut into pieces
    of at most ``piece_rows`` (a power of two), so one that holds a third of all rows is worked on in many tasks.
    Null roles and texts count as empty; rows with a null conversation form one of their own. Returns ``conv_col``, position,
    step, edit, role, text and fault; order by position and step. An empty table gives an empty result.
    """
    rows = in_order(turns, conv_col, turn_col, role_col, text_col)
    return _edited(rows, row_edits(pieces(rows, piece_rows))).withColumnRenamed("conv", conv_col)


def _read_out(edited: DataFrame) -> DataFrame:
    """Per conversation its edits in order and the SHA-256 of the repaired turns, read in one go along sorted rows."""
    conv_type = edited.schema["conv"].dataType

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, digest = None, None, None
        done: list[tuple] = []

        def results() -> pa.RecordBatch:
            columns = zip(*done) if done else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (conv, pa.string(), pa.string()))],
                                              ["conv", "audit", "repaired_sha256"])

        conv = pa.null()
        for batch in batches:
            conv = batch.schema.field("conv").type
            for key, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "edit", "role", "text"))):
                if audit is None or key != current:
                    if audit is not None:
                        done.append((current, "".join(audit), digest.hexdigest()))
                    current, audit, digest, separator = key, [], hashlib.sha256(), ""
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            yield results()
            done.clear()
        if audit is not None:
            done.append((current, "".join(audit), digest.hexdigest()))
            yield results()

    sorted_rows = edited.repartition("conv").sortWithinPartitions("conv", "position", "step")
    return sorted_rows.select("conv", "edit", "role", "text").mapInArrow(read, T.StructType([
        T.StructField("conv", conv_type), T.StructField("audit", T.StringType()),
        T.StructField("repaired_sha256", T.StringType())]))


def repair_report(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text", piece_rows: int = 1 << 16) -> DataFrame:
    """What was wrong with each of ``conversations`` and how it was repaired; see ``repair_turns``.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and truncated
    count rows by their first fault; illegal counts neighbours whose roles may not follow each other. Then come the
    cost, the edits in order (audit) and the SHA-256 of the repaired turns as lines ``role:text``. A conversation without
    rows has zeros, no edits and the hash of an empty text. ``conversations`` has one column with distinct ids.
    """
    rows = in_order(turns, conv_col, turn_col, role_col, text_col)
    cut = materialize(pieces(rows, piece_rows))
    spark, path = turns.sparkSession, new_table_path(turns.sparkSession, "repaired_turns")
    _edited(rows, row_edits(cut)).write.parquet(path)
    edited = spark.read.parquet(path)

    turn_span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    stats = rows.groupBy("conv").agg(F.coalesce(turn_span, F.lit(0)).cast("long").alias("gaps"), *[
        F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "K", 0).otherwise(INSERT)
    stays = (F.col("fault") == "truncated") & (F.col("edit") != "D")
    costs = edited.groupBy("conv").agg(F.sum(price + F.when(stays, TRUNCATED).otherwise(0)).alias("cost"))

    def illegal_pairs(roles: Column) -> Column:
        legal = sum((F.char_length(roles) - F.char_length(F.replace(roles, F.lit(pair), F.lit("")))) / 2
                    for pair in ("su", "ua", "au"))
        return F.char_length(roles) - 1 - legal

    roles = F.translate("codes", CODES, "suaosuaosuao")
    ends = cut.select("conv", "piece", illegal_pairs(roles).alias("within"), F.left(roles, F.lit(1)).alias("first"),
                      F.right(roles, F.lit(1)).alias("last"))
    seam = F.concat(F.lag("last").over(Window.partitionBy("conv").orderBy("piece")), "first")
    illegal = ends.withColumn("seam", F.coalesce(illegal_pairs(seam), F.lit(0))).groupBy("conv").agg(
        F.sum(F.col("within") + F.col("seam")).cast("long").alias("illegal"))

    report = conversations.select(F.col(conversations.columns[0]).alias("of"))
    for part in (stats, illegal, costs, _read_out(edited)):
        report = report.join(part, F.col("of").eqNullSafe(part["conv"]), "left").drop("conv")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        F.col("of").alias(conv_col), *numbers, "audit", "repaired_sha256")
