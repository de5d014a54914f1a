"""Expressions over a per-account array of class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The destination classes in score-array order (sorted by code point).
CLASSES = ("AU", "CA", "DE", "ES", "FR", "GB", "IT", "NDF", "NL", "PT", "US", "other")


def class_at(position: Column, classes=CLASSES) -> Column:
    """Class name at a 1-based position."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), position.cast("int"))


def position_of(label: Column, classes=CLASSES) -> Column:
    """1-based position of a label; null for a label outside the classes."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), label)
    return F.when(pos > 0, pos.cast("int"))


def argmax_position(probs: Column) -> Column:
    """1-based position of the largest value, the earliest one on a tie."""
    return F.array_position(probs, F.array_max(probs)).cast("int")


def ranked(probs: Column) -> Column:
    """Array of struct(p, pos) sorted best first; equal values put the later position first."""
    pairs = F.transform(probs, lambda p, i: F.struct(p.alias("p"), (i + 1).alias("pos")))
    return F.sort_array(pairs, asc=False)


def true_probability(probs: Column, true_pos: Column) -> Column:
    return F.element_at(probs, true_pos)


def rank_of_true(probs: Column, true_pos: Column) -> Column:
    """1-based rank of the true class when sorting descending, later position first on ties."""
    pt = F.element_at(probs, true_pos)
    ahead = F.filter(probs, lambda x, i: (x > pt) | ((x == pt) & (i + 1 > true_pos)))
    return F.when(true_pos.isNotNull() & pt.isNotNull(), (F.size(ahead) + 1).cast("int"))


def top_k_hit(probs: Column, true_pos: Column, k: int) -> Column:
    """True when fewer than ``k`` values are strictly above the true class's; ties are hits."""
    pt = F.element_at(probs, true_pos)
    hit = F.size(F.filter(probs, lambda x: x > pt)) < k
    return F.when(true_pos.isNotNull() & pt.isNotNull(), hit).otherwise(F.lit(False))


def ndcg_gain(rank: Column, k: int) -> Column:
    """1 / log2(rank + 1) within the top ``k``, else 0."""
    return F.coalesce(F.when(rank <= k, 1.0 / F.log2(rank + 1.0)), F.lit(0.0))
