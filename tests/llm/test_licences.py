"""The licence scan against notices in made-up texts, and against all passages that line up with one."""

from __future__ import annotations

import random

from crowdtally.llm.licences import find_licences, read_notices, split_words

NOTICES = read_notices()


def longest(licence):
    return max((text for name, text in NOTICES if name == licence), key=len)


def names(spark, texts, **options):
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, licences string")
    found = {r.doc_id: [x.licence for x in r.licences] for r in find_licences(docs, **options).collect()}
    return [found[n] for n in range(len(texts))]


def test_every_notice_is_named(spark):
    texts = [f"Made-up file, number 7.\n{text}\nThe rest of it." for _, text in NOTICES]
    assert names(spark, texts) == [[name] for name, _ in NOTICES]


def test_notices_in_their_usual_places(spark):
    mit = longest("MIT")
    assert names(spark, [
        "MIT License\n\nCopyright (c) 2020 Nobody\n\n" + mit,
        "The tool is small. Released under the MIT License. Have fun with it.",
        "# This file is licensed under the Apache\n# License, Version 2.0.\nimport os",
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU General Public License, version 4.",
        " * " + longest("BSD-3-Clause").replace("\n", "\n * ").replace("the copyright holder nor", "Example Corp nor"),
        "Licensed under CC BY-NC 4.0. " * 3 + mit + "\n" + longest("GPL-3.0"),
    ]) == [["MIT"], ["MIT"], ["Apache-2.0"], ["GPL-2.0"], [], ["BSD-3-Clause"], ["CC-BY-NC-4.0"] * 3 + ["MIT", "GPL-3.0"]]


def test_odd_texts(spark):
    notice = "Released under the MIT License."
    rows = [(None, notice, 1), (1, None, 2), (2, "", 3), (3, notice, 4), (3, notice, 4), (4, "license", 5),
            (5, "MIT is a school in the software world. " * 20000 + notice, 6), (6, notice * 2000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.licences]) for r in find_licences(docs).collect()), key=str)
    one = [(1.0, 5, "MIT", 0)]
    assert got == sorted([(None, one), (1, []), (2, []), (3, one), (3, one), (4, []), (5, [(1.0, 5, "MIT", 160000)]),
                          (6, [(1.0, 5, "MIT", 5 * n) for n in range(2000)])], key=str)
    assert find_licences(docs.limit(0)).count() == 0


def test_against_all_passages_that_line_up(spark):
    """Texts of invented words with damaged notices: the scan names those that a passage is enough like,
    of all passages that have a pair in the same place as the notice."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    notices = [(f"licence {n}", " ".join(rng.choices(words, k=rng.randint(4, 40)))) for n in range(12)]
    texts = []
    for n in range(150):
        middle = notices[n % 12][1].split()
        for _ in range(rng.randint(0, 4)):
            middle[rng.randrange(len(middle))] = rng.choice(words)
        texts.append(" ".join(rng.choices(words, k=rng.randint(0, 30)) + middle + rng.choices(words, k=rng.randint(0, 30))))

    def pairs(of):
        return {*zip(of, of[1:])}

    def alike(text, wording):
        text, wording = split_words(text), split_words(wording)
        wanted = pairs(wording)
        for start in range(2 - len(wording), len(text) - 1):
            passage = text[max(start, 0):start + len(wording)]
            lined_up = any(a == b for a, b in zip(zip(passage, passage[1:]), zip(wording[max(-start, 0):], wording[max(-start, 0) + 1:])))
            if lined_up and 2 * len(wanted & pairs(passage)) >= 0.8 * (len(wanted) + len(pairs(passage))):
                return True
        return False

    expected = [[name for name, wording in notices if alike(text, wording)] for text in texts]
    assert 50 < sum(map(bool, expected)) < 150
    assert names(spark, texts, notices=notices) == expected
