"""Toxicity on held-out labels, and matches against edit distances.  The insults are invented words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fundlens.llm import queries
from fundlens.llm.toxicity import END, TermAutomaton, learn, toxicity, used_words, without_toxic
from tests.llm.rows import ODD, documents, prose


def distance(a: str, b: str) -> int:
    """Edits of one letter, and swaps of neighbours, that turn one word into the other."""
    d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (x != y))
            if i and j and x == b[j - 1] and a[i - 1] == y:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a) - 1, len(b) - 1]


def test_automaton_equals_edit_distance():
    rng, stems = random.Random(1), ["grumfel", "grumo" + END, "zokk", "abcab", "fimm" + END]
    automaton = TermAutomaton(stems)
    for _ in range(3000):
        word = list(rng.choice(stems).rstrip(END) + rng.choice(("", "s", "en")))
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(word))
            word[i : i + rng.randint(0, 1)] = rng.choice(("", "a", "m"))
        word = "".join(word) or "a"
        found = {}
        for stem in stems:
            whole, letters = stem.endswith(END), stem.rstrip(END)
            near = [distance(word[:n], letters) for n in range(len(word) if whole else 0, len(word) + 1)]
            edits = [d for d in near if d == 0 or d == 1 and len(letters) >= 5 and word[:1] == stem[0]]
            if edits:
                found[stem] = min(edits)
        got = automaton.find(word)
        assert (got is None) == (not found), word
        assert got is None or got[1] == min(found.values()), word


def test_use_misspelling_and_quotation(spark):
    texts = [" ".join(prose(40, i) + (["grumfel"] if i % 4 == 0 else [])) for i in range(200)]
    labelled = documents(spark, texts, extra=False).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = learn(labelled)
    cases = ["You grumfel!", "you grumfle, you grunfel", 'He said "grumfel" to her', "A quiet day", *ODD]
    scores = {r["doc_id"]: r["score"] for r in toxicity(documents(spark, cases), model).collect()}
    assert scores[0] >= 0.7 and scores[1] >= 0.7 and scores[2] < 0.7
    assert all(scores[i] == 0 for i in range(3, len(cases)))
    kept = without_toxic(documents(spark, cases), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(2, len(cases)))
    assert learn(labelled.limit(0)).exact == {}


def test_ordinary_words_are_not_flagged(spark):
    """Pieces of insults, rare words of a few toxic texts, and those of many copies of one text teach nothing."""
    rng, texts = random.Random(5), []
    for i in range(600):
        words = prose(40, i)
        if i % 4 == 0:
            words += [rng.choice(("worthless", "idiot", "pathetic", "grumfel" + rng.choice(("ig", "isch", "et"))))] + ["seltsam"] * (i < 12)
        texts.append(" ".join(words))
    texts += [" ".join(prose(40, 900) + ["merkwürdig", f"nr{i}"]) for i in range(80)]
    labelled = documents(spark, texts, extra=False).withColumn("toxic", ((F.col("doc_id") % 4 == 0) | (F.col("doc_id") >= 600)).cast("int"))
    model = learn(labelled)
    assert set(model.exact) == {"worthless$", "idiot$", "pathetic$", "grumfel"}
    clean = ["Das Wort ist gut", "El idioma es bonito", "the path is long", "seltsam und merkwürdig", "le pathos et l'idiome"]
    toxic = ["du bist worthless", "an idiot", "so grumfelhaft"]
    scores = {r["doc_id"]: r["score"] for r in toxicity(documents(spark, clean + toxic), model).collect()}
    assert [scores[i] >= 0.7 for i in range(8)] == [False] * 5 + [True] * 3


def test_apostrophes_are_not_quotation_marks():
    used = ["You're a grumfel and I don't care", "c'est un grumfel et j'en ris", "You’re a grumfel, aren’t you", "l'grumfel d'or",
            'the dogs\' grumfel isn\'t here\'', '"Hello," you grumfel, "bye"', "“Hello grumfel'"]
    quoted = ["the sign 'grumfel' here", "a “grumfel” here", "it's 'a grumfel, isn't it' here", "« un grumfel »", "„du grumfel“", '"grumfel"']
    assert not [t for t in used if not used_words(t, {"grumfel"})]
    assert not [t for t in quoted if used_words(t, {"grumfel"})]


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows) / len(rows)
    caught = [r["predicted"] for r in rows if r["toxic"]]
    assert right > 0.95 and sum(caught) / len(caught) > 0.75
