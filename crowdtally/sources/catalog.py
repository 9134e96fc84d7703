"""The category catalog, built from the clip directory listing.

Every top-level directory of the clip tree is a category. Its clip count is
the number of its direct entries (files and subdirectories of any name,
hidden ones included) minus one, and clips are numbered 1 to n_clips. The
match priority comes from the ``category_order`` table; categories without
a priority are tried after the others, by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog the jobs write into expressions or send to every task. A
# larger one stays a table, which is searched through an index of its names.
MAX_INLINE_CATEGORIES = 1_000

TOP_DIR = r"^([^/]+)/$"
DIRECT_ENTRY = r"^([^/]+)/[^/]+/?$"


def category_catalog(clip_files: DataFrame, category_order: DataFrame) -> DataFrame:
    """One row per top-level directory: category, n_clips, priority.

    A single aggregation over the listing, grouped by the first path
    element, finds the directories and counts their direct entries; the
    priorities (one row per category) are joined; Spark broadcasts them
    when its size estimate is under the broadcast threshold.
    """
    path = F.col("path")
    top = F.regexp_extract(path, r"^([^/]+)/", 1)
    listed = (clip_files.filter(top != "")
              .groupBy(top.alias("category"))
              .agg(F.max(path.rlike(TOP_DIR)).alias("is_dir"),
                   F.count_if(path.rlike(DIRECT_ENTRY)).alias("n_entries"))
              .filter(F.col("is_dir")))
    return (listed.join(category_order.select("category", "priority"),
                        "category", "left")
            .select("category", (F.col("n_entries") - 1).cast("int").alias("n_clips"),
                    F.col("priority").cast("int").alias("priority")))


@dataclass(frozen=True)
class Category:
    name: str
    n_clips: int
    priority: int | None


def match_order(categories: list[Category]) -> list[Category]:
    """Priority ascending, then categories without one by name (byte order)."""
    return sorted(categories, key=lambda c: (
        c.priority is None, c.priority if c.priority is not None else 0,
        c.name.encode("utf-8")))


def load_catalog(catalog: DataFrame) -> list[Category] | DataFrame:
    """The categories in match order, or the catalog itself if it has more than ``MAX_INLINE_CATEGORIES``."""
    rows = catalog.limit(MAX_INLINE_CATEGORIES + 1).collect()
    if len(rows) > MAX_INLINE_CATEGORIES:
        return catalog
    return match_order([Category(r["category"], r["n_clips"], r["priority"]) for r in rows])
