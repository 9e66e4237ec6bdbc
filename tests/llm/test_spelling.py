"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fundlens.llm import spelling
from tests.llm.rows import ODD, documents


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(texts: list[str | None]) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n)


def misspelled_texts(seed: int) -> list[str]:
    """Made-up words with all kinds of single edits, some in chains of ever commoner forms."""
    rng = random.Random(seed)
    words = []
    for _ in range(150):
        word = "".join(rng.choice("aabcdeéöÉ÷") for _ in range(rng.randint(6, 10)))
        for n in (400, 30, 2):
            words += [word] * rng.choice((n, n, 2))
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(("", "x", "b" + word[i : i + 1])) + word[i + 1 :]
    rng.shuffle(words)
    return [" ".join(words[i : i + 40]).replace("abc", "ABC") for i in range(0, len(words), 40)]


@pytest.mark.parametrize("cell", [600, 1 << 19])
def test_equals_all_pairs(spark, monkeypatch, cell):
    texts = misspelled_texts(cell) + ODD + ["X" * 70_000 + " " + "x" * 69_999]
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    found = spelling.spelling_variants(documents(spark, texts)).select("word", "n", "n_near", "form", "form_n", "root")
    want = all_pairs(texts)
    assert sum(w[3] is not None for w in want) > 50 and any(w[3] not in (None, w[5]) for w in want)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == want


def test_no_documents(spark):
    assert spelling.spelling_variants(documents(spark, [])).collect() == []


def test_tree_keeps_equal_counts_together():
    counts = spelling.letter_counts(spelling.codes_of(["abcdefg", "gfedcba"] * 40))
    assert isinstance(spelling.grow(counts, np.arange(80), 10), np.ndarray)
