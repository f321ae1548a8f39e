"""License notices against a plain Dice computation. The odd texts are made up for the test."""

import re

from nightjar.llm.licenses import TEMPLATES, find_licenses

MIT = TEMPLATES[2][1]
TEXTS = [
    None, "", "plain prose about nothing in particular", TEMPLATES[0][1],
    "intro\nreleased UNDER the mit license\noutro", MIT, "before\n\n" + MIT.replace(", ", ",\n")
    + "\n\nafter", MIT.replace("Software", "Product"), "Licensed under CC BY-NC 4.0.\n" * 3,
    "word " * 100_000 + "\nAll rights reserved.", "licensed", "MIT License MIT License",
]


def plain(text):
    def pairs(t):
        words = [w for w in re.split(r"[\W_]+", t.lower()) if w]
        return list(zip(words, words[1:], strict=False))

    found = set()
    for passage in {*(text or "").split("\n"), *re.split(r"\n\s*\n", text or "")}:
        own, best = pairs(passage), (0, "")
        for name, template in TEMPLATES:
            known = pairs(template)
            if own:
                dice = 2 * len({*own} & {*known}) / (len(own) + len(known))
                best = max(best, (dice, name))
        if best[0] >= 0.8:
            found.add((*best, passage))
    return sorted(found, reverse=True)


def test_notices_match_plain_dice(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, licenses int")
    rows = {r.doc_id: [tuple(x) for x in r.licenses] for r in find_licenses(docs).collect()}
    assert rows == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert [rows[i][0][1] for i in (3, 4, 5, 6, 8, 9)] == [
        "MIT", "MIT", "MIT", "MIT", "CC-BY-NC-4.0", "Proprietary"]
    assert not rows[0] and not rows[2]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).count() == 0
