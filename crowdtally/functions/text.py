"""Text predicates: category matching, the tracked-word filter, keyword flags.

All of them are built-in column expressions, so they run inside whole-stage
code generation with no Python on the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtally.sources.catalog import Category

UNKNOWN = "unknow"  # the label for tweets that name no category, spelled as published

# The tracked words of the ingest connector.
DEFAULT_KEYWORDS = ["mwk"]

# The eight keyword flags of the SQL analytics, as (column, substring).
FLAG_WORDS = [
    ("IsDrum", "drum"), ("IsMelody", "melody"), ("IsHeavyBass", "heavy"),
    ("IsLeadBass", "lead"), ("IsLineBass", "line"), ("IsPad", "pad"),
    ("IsSynth", "synth"), ("IsVocal", "vocal"),
]


def spaced(name: str) -> str:
    """The category name with '-' and '_' read as spaces."""
    return name.replace("-", " ").replace("_", " ")


def classify_expr(text: Column, categories: list[Category]) -> Column:
    """The first category (in match order) whose name occurs in the text.

    The text is lower-cased and nothing else is normalised; the category
    name is used as written, or with its separators as spaces. Matches may
    sit inside words. Null text and texts naming no category give
    ``UNKNOWN``. ``categories`` must already be in match order.
    """
    lowered = F.lower(text)
    branches = []
    for c in categories:
        test = lowered.contains(F.lit(c.name))
        alt = spaced(c.name)
        if alt != c.name:
            test = test | lowered.contains(F.lit(alt))
        branches.append(F.when(test, F.lit(c.name)))
    return F.coalesce(*branches, F.lit(UNKNOWN)) if branches else F.lit(UNKNOWN)


def keyword_pattern(keywords: list[str]) -> str:
    """Java regex for any keyword as a whole word, ignoring case.

    A whole word is not preceded or followed by a letter, digit or
    underscore of any script.
    """
    body = "|".join(re.escape(k) for k in keywords)
    edge = r"[\p{L}\p{Nd}_]"
    return f"(?iu)(?<!{edge})(?:{body})(?!{edge})"


def mentions_keyword(text: Column, keywords: list[str] | None = None) -> Column:
    return text.rlike(keyword_pattern(keywords or DEFAULT_KEYWORDS))


def flag_columns(text: Column) -> list[Column]:
    """The eight case-sensitive substring flags; null text gives null flags."""
    return [text.contains(F.lit(word)).alias(name) for name, word in FLAG_WORDS]
