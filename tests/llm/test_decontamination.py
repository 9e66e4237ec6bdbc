"""Benchmark hits against a search that tries every window at every place."""

from __future__ import annotations

import random

from fundlens.llm.decontamination import SPAN, contamination, without_contaminated
from fundlens.llm.words import words_of
from tests.llm.rows import ODD, documents, prose


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = words_of(text)
    hit, found = set(), set()
    for item_id, item in items:
        other = words_of(item)
        n = min(SPAN, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    items = [(i, " ".join(prose(n, 100 + i))) for i, n in enumerate((40, 13, 14, 12, 5, 1, 30, 0))]
    items += [(9, items[0][1]), (10, None), (11, "a a a a a a a a a a a a a a a a"), (6, items[6][1]), (12, "Zwölf, KURZE w\u00f6rter")]
    texts = [*ODD, "a " * 40, "Say: zwölf kurze wörter!"]
    for i in range(60):
        words = prose(rng.randint(0, 80), i)
        for _ in range(rng.randint(0, 3)):
            part = words_of(rng.choice(items)[1])
            start = rng.randint(0, max(0, len(part) - 1))
            at = rng.randint(0, len(words))
            words[at:at] = part[start : start + rng.randint(10, 40)]
        texts.append(" ".join(words).capitalize())
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == brute_force(texts[row["doc_id"]], items)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in contamination(documents(spark, ["a b c"]), benchmark).collect()] == [0]
    assert contamination(documents(spark, []), benchmark).count() == 0


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_own_text(spark):
    items = [(1, " ".join(prose(30, 1))), (1, " ".join(prose(15, 2)))]
    texts = [" ".join(prose(50, 3)) + " " + items[0][1], "short text", items[1][1], " ".join(prose(20, 4)), items[0][1]]
    rows = list(zip((7, 7, 7, None, None), texts, strict=True))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r["doc_id"] or 0, *tuple(r)[1:]) for r in contamination(docs, benchmark).collect())
    assert found == sorted((i or 0, *brute_force(t, items)) for i, t in rows)
    assert {r["text"] for r in without_contaminated(docs, benchmark).collect()} == {texts[1], texts[3]}
