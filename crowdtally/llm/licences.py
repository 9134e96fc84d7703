"""Finding licence notices anywhere in documents, by their word pairs.

Passages of a document are compared with notice templates by the Dice
coefficient of their sets of adjacent word pairs. A passage can only reach the
wanted coefficient if it has most of a template's pairs, so one of any few of
them is always there. These few, the telling pairs, show where to look: a
passage has as many words as the template, and begins where a telling pair has
the same place in both. Passages whose number of pairs is too far from the
template's are ruled out before they are compared.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents

# Licence texts and usual notices: an SPDX identifier in brackets, then the wording.
NOTICES = Path(__file__).with_name("licence_notices.txt")
LEAST_DICE = 0.8
FIND = "struct<dice:double,words:int,licence:string,start:int>"


def read_notices(path: Path = NOTICES) -> list[tuple[str, str]]:
    """Pairs of SPDX identifier and wording."""
    parts = re.split(r"^\[(.+)\]$", path.read_text(encoding="utf-8"), flags=re.MULTILINE)[1:]
    return list(zip(parts[::2], parts[1::2]))


def split_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def version_pairs(licence: str, pairs: list[str]) -> list[str]:
    """The pairs that first state a licence's version, as "version 2" and "2 1" for LGPL-2.1; ``pairs`` are in order."""
    version = re.search(r"-(\d+)\.(\d+)", licence)
    if not version:
        return []
    major, minor = version.groups()
    named = [pair for pair in pairs if pair.endswith(f" {major}") and not pair[0].isdigit()][:1]
    return named + [pair for pair in pairs if pair == f"{major} {minor}"][:1]


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _adjacent(words: Column) -> Column:
    """The distinct adjacent word pairs of a list of words."""
    return F.array_distinct(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                        lambda word, at: F.concat(word, F.lit(" "), F.get(words, at + 1))))


def _best_of_overlapping(finds: Column) -> Column:
    """Of finds that begin before the middle of an earlier one, the best; ``finds`` are in order of their starts."""
    def add(seen: Column, find: Column) -> Column:
        middle = find.start + find.words / 2
        apart = seen.best.isNotNull() & (find.start >= seen.middle)
        return F.struct(F.when(apart, F.array_append(seen.done, seen.best)).otherwise(seen.done).alias("done"),
                        F.when(apart, find).otherwise(F.greatest(seen.best, find)).alias("best"),
                        F.when(apart, middle).otherwise(F.greatest(seen.middle, middle)).alias("middle"))

    none = F.expr(f"cast(named_struct('done', array(), 'best', null, 'middle', 0) "
                  f"as struct<done:array<{FIND}>,best:{FIND},middle:double>)")
    return F.aggregate(finds, none, add, lambda seen: F.when(
        seen.best.isNotNull(), F.array_append(seen.done, seen.best)).otherwise(seen.done))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``licences``, an array of (dice, words, licence, start).

    ``start`` counts the words before the notice, runs of ASCII letters and
    digits, and ``words`` those in it; line breaks, comment marks and
    punctuation don't matter. A notice that states a version is found only
    where the text states the same. Where several templates fit a passage, the
    one most like it is named; of equal ones, the longest, then the last by name.
    Null and empty texts have no licences. Every row gives one row, repeated
    ones and those without a doc_id as well. Other columns are ignored.

    ``notices`` are pairs of name and wording (two words at least), by default those of ``read_notices``.
    """
    known, places = [], {}
    for licence, wording in notices or read_notices():
        words = split_words(wording)
        in_order = [f"{a} {b}" for a, b in zip(words, words[1:])]
        pairs = sorted(set(in_order))
        # A passage that reaches the coefficient shares so many pairs at least,
        # so it has one of any (all - shared + 1). Long pairs are the rarest.
        shared = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        for pair in sorted(pairs, key=lambda p: (-len(p), p))[:len(pairs) - shared + 1]:
            places.setdefault(pair, []).extend((len(known), at) for at, p in enumerate(in_order) if p == pair)
        known.append(F.struct(F.lit(licence).alias("licence"), F.lit(len(words)).alias("words"), F.lit(pairs).alias("pairs"),
                              F.lit(version_pairs(licence, in_order)).cast("array<string>").alias("version")))
    known = F.array(*known)
    firsts = sorted({pair.split()[0] for pair in places})
    # A template's number and the start of a passage as one integer; starts may lie before the text.
    bits, zero = 40, 1 << 20
    ahead = F.create_map(*(F.lit(x) for pair, found in places.items()
                           for x in (pair, [(n + 1 << bits) + zero - at for n, at in found])))

    def passages(words: Column) -> Column:
        pairs = F.filter(F.transform(words, lambda word, at: F.when(word.isin(firsts), F.struct(
            at.alias("at"), F.concat(word, F.lit(" "), F.get(words, at + 1)).alias("pair")))),
            lambda p: p.pair.isin(list(places)))
        return F.array_distinct(F.flatten(F.transform(pairs, lambda p: F.transform(ahead[p.pair], lambda n: n + p.at))))

    def compare(words: Column, passage: Column) -> Column:
        def with_start(notice: Column, start: Column) -> Column:
            inside = F.slice(words, F.greatest(start, F.lit(0)) + 1, notice.words + F.least(start, F.lit(0)))
            return _let(_adjacent(inside), lambda pairs: F.when(
                (F.size(notice.pairs) * least <= F.size(pairs) * (2 - least))
                & (F.size(pairs) * least <= F.size(notice.pairs) * (2 - least))
                & (F.size(F.array_except(notice.version, pairs)) == 0),
                F.struct((2 * F.size(F.array_intersect(notice.pairs, pairs)) / (F.size(notice.pairs) + F.size(pairs))).alias("dice"),
                         F.least(notice.words + F.least(start, F.lit(0)), F.size(words) - F.greatest(start, F.lit(0))).alias("words"),
                         notice.licence.alias("licence"), F.greatest(start, F.lit(0)).alias("start"))))

        number, start = F.shiftright(passage, bits).cast("int") - 1, (passage % (1 << bits) - zero).cast("int")
        return _let(known[number], lambda notice: _let(start, lambda start: with_start(notice, start)))

    def find(words: Column) -> Column:
        alike = F.filter(F.transform(passages(words), lambda passage: compare(words, passage)), lambda f: f.dice >= least)
        return _best_of_overlapping(F.array_sort(alike, lambda a, b: a.start - b.start))

    words = F.filter(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), "[^a-z0-9]+"), lambda word: word != "")
    return docs.select("doc_id", _let(words, find).alias("licences"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices of all documents."""
    return find_licences(documents(spark, folder))
