"""Clip rotation: a deterministic draw without replacement per category.

For the d-th win of a category (from 0) with n clips, the clips 1..n are
sorted by the lower-case hex MD5 of '<seed>:<category>:<d div n>:<i>' and
the clip at position d mod n is played. Each run of n consecutive wins
therefore plays every clip once, a refill starts a fresh permutation, and a
re-run gives the same clips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = "42"


def clip_number(category: Column, wins_before: Column, n_clips: Column,
                seed: str = DEFAULT_SEED) -> Column:
    """The clip for a win, or null when the category has no clip (n < 1)."""
    cycle = F.floor(wins_before / n_clips).cast("long")
    keyed = F.transform(
        F.sequence(F.lit(1), F.greatest(n_clips, F.lit(1))),
        lambda i: F.struct(
            F.md5(F.concat_ws(":", F.lit(seed), category, cycle.cast("string"),
                              i.cast("string"))).alias("h"),
            i.alias("i")))
    ordered = F.array_sort(keyed)
    pick = F.get(ordered, F.pmod(wins_before, n_clips).cast("int"))["i"]
    return F.when(n_clips >= 1, pick).cast("int")


def clip_path(category: Column, clip: Column) -> Column:
    """'<category>/<category><clip>.ogg'."""
    return F.format_string("%s/%s%d.ogg", category, category, clip)
