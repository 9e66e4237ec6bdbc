"""License phrases and notices against a search of every word and every window."""

from __future__ import annotations

import math
import re

from fundlens.llm.licenses import NOTICES, PHRASES, TELLING, THRESHOLD, license_scan, window_words
from fundlens.llm.words import words_of
from tests.llm.rows import ODD, documents, prose

TEXTS = [
    *ODD,
    "cc by cc by CC-BY. All rights reserved",
    "all rights\nreserved",
    "General Public Licensed",
    "accc by xcc by",
    "Some code.\nLicensed under the Apache License, Version 2.0.\nMore text all rights reserved.",
    "licensed by the apache license version 2.0 or so",
    "Apache helicopters have version 2",
    " ".join(prose(300, 1)) + "\nReleased under the MIT License.\n" + " ".join(prose(300, 2)),
    "Released under\nthe MIT License",
]


def brute_force(text: str | None) -> tuple:
    words = words_of(text)
    places, base, labels = [], set(), set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        base |= {label} if found else set()
    span = window_words(NOTICES)
    for i in range(max(1, len(words) - span + 1)):
        for notice, label in NOTICES.items():
            wanted = set(words_of(notice))
            told = re.search(TELLING.get(label, ""), " ".join(words[i : i + span]))
            if told and len(wanted & set(words[i : i + span])) >= math.ceil(len(wanted) * THRESHOLD):
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(base | labels)


def test_equals_brute_force(spark):
    rows = license_scan(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert tuple(row)[1:7] == brute_force(TEXTS[row["doc_id"]])
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_notices_that_run_over_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    texts = [" ".join(prose(n, n)) + "\n" + bsd + " " + " ".join(prose(50, 3)) for n in range(0, 70, 9)]
    assert [r["labels"] for r in license_scan(documents(spark, texts)).collect()] == [["bsd"]] * len(texts)


def test_notices_alike_are_told_apart(spark):
    gpl = "licensed under the GNU General Public License, version"
    cases = {
        f"{gpl} 3": ["gpl-3.0"], f"{gpl} 2": ["gpl-2.0"], f"{gpl} 2 or version 3": ["gpl-2.0", "gpl-3.0"],
        "Licensed under version 3 of the GNU General Public License": ["gpl-3.0"],
        "Licensed under CC BY 4.0": ["cc-by-4.0"], "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0"],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa-4.0"], "Licensed under the Apache License, Version 1.0": [],
    }
    rows = license_scan(documents(spark, list(cases))).collect()
    found = {r["doc_id"]: sorted(set(r["labels"]) - set(r["base_labels"])) for r in rows}
    assert found == dict(enumerate(cases.values()))


def test_empty_table(spark):
    assert license_scan(documents(spark, [])).count() == 0
