"""Classes of near-duplicates against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fundlens.llm.near_duplicates import RUN, SIMILAR, _sharing_rare_runs, near_duplicates, similarity
from fundlens.llm.words import words_of
from tests.llm.rows import ODD, documents, prose


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choice(([], ["new"], ["other", "words"]))
    return words


def common(a: list, b: list) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_similarity_equals_alignment_in_full():
    rng = random.Random(7)
    for i in range(300):
        a = np.array(rng.sample(range(200), rng.randint(1, 60)), np.uint64)
        b = np.array(edited(list(a), 0, rng), np.uint64)
        b = np.array([x if rng.random() > 0.08 else 1000 + j for j, x in enumerate(b) if rng.random() > 0.05] or [5], np.uint64)
        if i % 3 == 0:
            a, b = b, a
        shared = common(list(a), list(b))
        want = shared / (len(a) + len(b) - shared)
        assert abs(similarity(a, b) - (want if want >= SIMILAR else 0)) < 1e-9


def test_classes_equal_links_of_all_pairs(spark):
    rng = random.Random(2)
    texts: list[str | None] = list(ODD)
    for i in range(25):
        base = prose(rng.choice((7, 9, 14, 60, 200)), 1000 + i)
        texts += [" ".join(edited(base, rng.choice((0, 1, 2, 6)), rng)) for _ in range(rng.randint(1, 5))]
    texts += ["Same, TEXT here"]
    runs = []
    for text in texts:
        words = words_of(text)
        seen, out = {}, []
        for j in range(max(1, len(words) - RUN + 1) if words else 0):
            run = tuple(words[j : j + RUN])
            seen[run] = seen.get(run, 0) + 1
            out.append((run, seen[run]))
        runs.append(out)
    label = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            shared = common(runs[i], runs[j])
            if runs[i] and runs[j] and shared >= SIMILAR * (len(runs[i]) + len(runs[j]) - shared):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(label))


def test_large_class_and_empty_table(spark):
    rng = random.Random(4)
    base = prose(150, 5)
    texts = [" ".join(edited(base, 2, rng)) for _ in range(400)] + [" ".join(prose(150, 50 + i)) for i in range(20)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["class_id"] for r in rows if r["doc_id"] < 400} == {0}
    assert all(r["class_id"] == r["doc_id"] for r in rows if r["doc_id"] >= 400)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_all_similar_texts_of_different_classes_are_paired(spark):
    rng = random.Random(6)
    base = prose(150, 8)
    texts = [" ".join(edited(base, 1, rng)) for _ in range(40)] + [" ".join(base[:60] + prose(90, i)) for i in range(12)]
    classes = documents(spark, texts).withColumn("label", F.col("doc_id"))
    pairs = {tuple(r) for r in _sharing_rare_runs(classes).collect()}
    assert pairs == {(a, b) for b in range(40) for a in range(b)}
