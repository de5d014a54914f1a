"""Turn repair against a search over all ways to repair a conversation."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from wayfarer.llm.turn_repair import repair_report, repair_turns

WHITE = " \t\n\x0b\x0c\r"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SCHEMA = "conv_id int, turn int, role string, text string, position string, step string"


def cheapest(rows):
    """Cost, edits and hash of the best repair: the first to be reached of all, by cost and edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(WHITE)
        faults.append("b" if not said else "d" if (role, text) in seen else "" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(waiting)
        if i == len(rows) and last in ("", "a"):
            lines = "\n".join(f"{role}:{text}" for role, text in kept)
            return cost, audit, hashlib.sha256(lines.encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        role = NEXT[last]
        heapq.heappush(waiting, (cost + 3, audit + "I", i, role[0], kept + ((role, ""),)))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last, kept))
            if faults[i] in ("", "t"):
                more = cost + 3 * (faults[i] == "t")
                heapq.heappush(waiting, (more + 3, audit + "R", i + 1, role[0], kept + ((role, text),)))
                if own[:1] == role[0] or own[:1] == "s" and last == "":
                    heapq.heappush(waiting, (more, audit + "K", i + 1, own[:1], kept + ((own, text),)))


@pytest.mark.parametrize("piece_rows", [1 << 16, 4, 1])
def test_equals_search_over_all_repairs(spark, piece_rows):
    # Conversations made up for this test, with every fault there is.
    chance = random.Random(piece_rows)
    rows = [(conv, turn, chance.choice(["user", "assistant"] * 3 + ["system", "tool", ""]),
             chance.choice(["Yes.", "No", " \t", "Why?\n", f"{turn}.", f"{turn}!", f"{turn}"]), "p", "s")
            for conv in range(150) for turn in range(chance.choice([1, 2, 3, 5, 8, 30]))]
    whole = defaultdict(list)
    for conv, *row, _, _ in rows:
        whole[conv].append(tuple(row))
    ids = spark.createDataFrame([(i,) for i in range(151)], "conv_id int")
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, piece_rows=piece_rows).collect()
    assert len(got) == 151
    for row in got:
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == cheapest(whole[row["conv_id"]]), row


def test_counts_of_odd_rows(spark):
    # Turns made up for this test.
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", None), (1, 2, None, "Hm."), (1, 5, "user", "So"),
            (1, 6, "user", "So"), (None, None, "user", "Hi."), (None, None, "user", "Hi."), (3, 1, "user", "x " * 300_000 + ".")]
    turns = spark.createDataFrame([(*r, "p", "s") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (None,), (3,), (4,)], "conv_id int")
    report = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(turns, ids, piece_rows=2).collect()}
    first = [(None, "system", "Be kind."), (2, "", "Hm."), (2, "user", ""), (5, "user", "So"), (6, "user", "So")]
    assert report[1] == (2, 1, 1, 1, 4, *cheapest(first)[:2])
    assert report[None] == (0, 0, 1, 0, 1, 7, "KDI")
    assert report[3] == (0, 0, 0, 0, 0, 3, "KI")
    assert report[4] == (0, 0, 0, 0, 0, 0, "")
    assert repair_turns(turns.limit(0)).count() == 0
    assert repair_report(turns.limit(0), ids).count() == 4
