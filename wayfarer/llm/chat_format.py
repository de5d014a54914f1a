"""Conversations of differing layouts as one chat format with a loss mask."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How each known layout names its turns: either a list with the fields for role and text, or
# single fields with the role that each stands for, in order.
LAYOUTS: list[dict[str, Any]] = [
    {"turns": "messages", "role": "role", "text": "content"},
    {"turns": "conversations", "role": "from", "text": "value", "roles": {"human": "user", "gpt": "assistant"}},
    {"fields": [("prompt", "user"), ("response", "assistant")]},
    {"fields": [("prompt", "user"), ("completion", "assistant")]},
    {"fields": [("question", "user"), ("answer", "assistant")]},
    {"fields": [("instruction", "user"), ("output", "assistant")]},
    {"fields": [("system", "system"), ("prompt", "user"), ("response", "assistant")]},
]
TURN, END = "<|turn|>", "<|end|>"
# Control strings of this and other common templates. A backslash after their first character
# makes them plain text; those that have one already get one more.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE, UNESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL), re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN_TEXT = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)


def field_paths(record: Any) -> set[str]:
    """The paths of all nested fields, whatever their values and order."""
    paths = set()

    def walk(value: Any, path: str) -> None:
        if isinstance(value, dict):
            for name, inner in value.items():
                walk(inner, f"{path}.{name}")
        elif isinstance(value, list):
            paths.add(f"{path}[]")
            for inner in value:
                walk(inner, f"{path}[]")
        else:
            paths.add(path)

    walk(record, "")
    return paths


def fingerprint(paths: set[str]) -> str:
    """A hash of sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def example(layout: dict[str, Any], empty: bool = False) -> dict[str, Any]:
    """A record of a layout, for its fingerprint."""
    if "turns" in layout:
        return {layout["turns"]: [] if empty else [{layout["role"]: "", layout["text"]: ""}]}
    return {name: "" for name, _ in layout["fields"]}


def mappings(layouts: list[dict[str, Any]]) -> dict[str, dict[str, Any]]:
    """The layout for each fingerprint; a list without turns has one of its own."""
    return {fingerprint(field_paths(example(x, empty))): x for x in layouts for empty in (False, True)}


def canonical_turns(record: dict[str, Any], layout: dict[str, Any]) -> list[tuple[str, str]]:
    """Role and text of each turn; what is null is empty."""
    if "turns" in layout:
        turns = [(t[layout["role"]], t[layout["text"]]) for t in record[layout["turns"]]]
    else:
        turns = [(role, record[name]) for name, role in layout["fields"]]
    return [(layout.get("roles", {}).get(role, role) or "", text or "") for role, text in turns]


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation, and begin and end of each assistant text in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{TURN}{json.dumps(role, ensure_ascii=False)[1:-1]}\n"
        body = escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, exactly as they went in."""
    return [(json.loads(f'"{role}"', strict=False), unescape(text)) for role, text in TURN_TEXT.findall(formatted)]


def turn_records(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows of single turns (turn, role, text) as one ``messages`` record per conversation.

    Rows without a turn number come last; what ties is ordered by role and text.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["content"]))
    return rows.groupBy(id_col).agg(turns.alias("messages")).select(
        id_col, F.to_json(F.struct("messages")).alias("record"))


def format_conversations(records: DataFrame, layouts: list[dict[str, Any]] | None = None,
                         id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Format JSON records of any known layout.

    The fingerprint of a record's nested field paths picks its layout; fields that no layout
    uses don't count. Returns id, layout (the
    fingerprint), ``formatted`` and ``loss_mask``: begin and end, in characters, of each
    assistant text. A record of an unknown layout, broken JSON or null gives null for these two,
    so no record is lost and its layout can be added. Null roles and texts are empty, repeated
    ids stay apart, and a record without turns is an empty text.
    """
    known = mappings(layouts or LAYOUTS)
    used = set().union(*[field_paths(example(x)) for x in layouts or LAYOUTS])

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for number, text in zip(frame["id"], frame["record"]):
                try:
                    record = json.loads(text)
                except (TypeError, ValueError):
                    record = None
                paths = field_paths(record)
                mark = fingerprint(paths & used)
                if mark not in known:
                    mark = fingerprint(paths)
                turns = format_turns(canonical_turns(record, known[mark])) if mark in known else (None, None)
                rows.append((number, mark, *turns))
            yield pd.DataFrame(rows, columns=["id", "layout", "formatted", "loss_mask"])

    kind = records.schema[id_col].dataType.simpleString()
    return records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record")).mapInPandas(
        work, f"id {kind}, layout string, formatted string, loss_mask array<int>").withColumnRenamed("id", id_col)


def formatted_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: turns, and what the loss mask covers.

    A null text has no turns.
    """
    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for number, text, mask in zip(frame["id"], frame["formatted"], frame["loss_mask"]):
                text, mask = text or "", [] if mask is None else list(mask)
                turns = read_turns(text)
                lines = hashlib.sha256("".join(f"{role}\n{words}\n" for role, words in turns).encode())
                learned = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2]))
                rows.append((number, len(turns), lines.hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(F.col(id_col).alias("id"), "formatted", "loss_mask").mapInPandas(
        work, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long").withColumnRenamed("id", id_col)
