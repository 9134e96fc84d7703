"""Personal data against plain pattern search. All names and numbers are made up for the tests."""

from __future__ import annotations

import itertools
import os
import re

from crowdtally.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    return sorted((m.start(), kind, m.end()) for kind, name in enumerate(pii.KINDS)
                  for m in re.finditer(PATTERNS[name], text or "") if valid(name, m[0]))


ODD = [
    None, "", "a@b.c%d@e.f-g.h x@y @z.z", "1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.255 1.2.3", "\U0001f600 é me@mail.example +1 (555) 010-9999 x",
    "4111 1111 1111 1111-2 4111-1111-1111-1111, 4111  1111 1111 1111", "+12 34 () +1234567890123456 +1.234.567.8901-", "9" * 30000,
    "a." * 20000, "1 " * 20000, "12.34.56.78@x.y +49(0)30 1234567 5500000000000004",
]


def test_fixed_kinds(spark, small_tables):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(ODD)], "doc_id long, text string, base string")
    table = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    for source in (docs, table):
        texts = {r.doc_id: r.text for r in source.collect()}
        for row in pii.find_personal_data(source).collect():
            assert [tuple(s) for s in row.base] == plain(texts[row.doc_id]), texts[row.doc_id][:200]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_identifiers_are_runs_with_a_digit_or_a_mark_between_letters(spark):
    texts = ["".join(t) for t in itertools.product("a1_.-\u00e9 ", repeat=5)] + ["", None, "a+b@c/d e+ /f", "x" * 30000 + "-y", "a." * 20000]
    rows = pii.find_entities(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "doc_id").collect()
    for row in rows:
        runs = [(m.start(), m[0].rstrip(".+@/-")) for m in re.finditer(r"[A-Za-z0-9_.+@/-]+", texts[row.doc_id] or "")]
        assert [(t.start, t.token) for t in row.tokens] == [
            (start, run) for start, run in runs if re.search(r"[0-9_]|[a-z][.+@/-]+[a-z]", run)], (texts[row.doc_id] or "")[:99]
    assert len(rows) == len(texts)


def test_context_finds_unknown_identifiers(spark):
    known = [(n, f"you can reach me under user{n}@mail.example or not") for n in range(30)]
    more = [(100, "so reach me under QX-7741-Z9 today"), (101, "the number of rows was 1234567 in all")]
    rows = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(
        [(n, t.replace("user", "user10000")) for n, t in known] + more, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in rows[100].spans] == [(18, 4, 28)] and rows[101].spans == []
    assert all(len(rows[n].spans) == len(rows[n].base) == 1 for n, _ in known)


def test_contexts_of_entities_without_digits_or_with_blanks(spark):
    # Made-up addresses, numbers and identifiers. Each context of the chain shares 18 of 20 identifiers with the one before.
    texts = [f"you can reach me under {a}{b}.doe@mail.example or not" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    texts += [f"please call me +1 (555) 010-{n} today" for n in range(1000, 1030)]
    n_seeds = len(texts)
    for step, context in enumerate(["me under", "his badge", "her locker", "our crate", "the shelf"]):
        texts += [f"so {context} K-{n} now" for n in range(2 * step, 2 * step + 20)]
    texts += ["so reach me under QX-7 today", "just call me jane_doe today", "we counted 12 rows"]
    rows = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(
        [*enumerate(texts)], "doc_id long, text string")).collect()}
    found = [[texts[n][s.start:s.end] for s in rows[n].spans] for n in range(len(texts))]
    assert found[-3:] == [["QX-7"], ["jane_doe"], []]
    assert all(len(rows[n].spans) == len(rows[n].base) == 1 for n in range(n_seeds))
    assert found[n_seeds:-3] == [[text.split()[3]] for text in texts[n_seeds:-3]]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "é a.b@c.example, 1.2.3.4!", "k"), (1, "é a.b@c.example, 1.2.3.4!", "k"), (1, "other", "k"), (2, None, "k"), (3, "1.2.3.4@c.d x", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string")
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, "é [EMAIL], [IP]!", "k")] * 2 + [(1, "other", "k"), (2, None, "k"), (3, "[EMAIL] x", "k")], key=str)


def test_counts_by_kind(spark, tmp_path):
    # Made-up addresses and numbers: three addresses, two hosts, one card and one phone number, in no kind's order.
    texts = ["+49 30 1234567 a@b.example 1.2.3.4 c@d.example", "4111 1111 1111 1111, 5.6.7.8, e@f.example", None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in pii.personal_data_job(spark, str(tmp_path)).collect()}
    for n, text in enumerate(texts):
        kinds = [kind for _, kind, _ in plain(text)]
        assert [rows[n][f"n_{kind}"] for kind in pii.KINDS] == [kinds.count(k) for k in range(len(pii.KINDS))]
