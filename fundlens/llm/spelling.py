"""Spelling variants: words one letter apart, each led to its commonest form.

One inserted, deleted or replaced letter changes a word's letter counts by at most one up
and one down.  So words are kept in k-d trees over their letter counts, one for each
length, and a word is compared only with the boxes that such a change can reach: in the
tree of its own length and in that of words a letter longer.  What the counts admit is
verified letter by letter.  The upper levels of the trees divide the words among tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import LOWER, UPPER
from fundlens.sources.storage import stored

#: Letters of words: a-z, and all from À to ÿ as they are.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
#: Characters of the words that one task searches, and words of a box in its own tree.
CELL, LEAF = 1 << 19, 24
#: Words whose letter counts place the borders between tasks; they have no other effect.
SAMPLE = 200_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000

_LOWERED = str.maketrans(UPPER, LOWER)
_PLACE = np.full(256, len(LETTERS), np.int64)
_PLACE[LETTERS] = np.arange(len(LETTERS))
_PLACE[0] = len(LETTERS)  # the end of a shorter word

# A tree is an array of row numbers, or (letter, most, low, high): words with at most that many of the letter are in `low`.
Tree = np.ndarray | tuple


def word_counts(documents: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n): runs of letters with A-Z lower-cased, at least ``shortest`` long and found ``least`` times in all."""
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(run.findall(text.as_py() or ""))
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    found = documents.select("text").mapInArrow(count, "word string, n long")
    lowered = F.translate("word", UPPER, LOWER).alias("word")
    return found.groupBy(lowered).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def codes_of(words: list[str]) -> np.ndarray:
    """One row of letter codes for each word, with zeros after the shorter ones."""
    width = max(map(len, words), default=0)
    return np.array(words, f"U{max(1, width)}").view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, 255 at most; the limit never parts words that one letter separates."""
    width = len(LETTERS) + 1
    places = _PLACE[codes] + np.arange(len(codes))[:, None] * width
    counts = np.bincount(places.ravel(), minlength=len(codes) * width).reshape(len(codes), width)
    return np.minimum(counts[:, :-1], 255).astype(np.uint8)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, letter counts) of the words of each length, so that a long word does not widen the others."""
    texts = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in texts])
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, letter_counts(codes_of(texts[at].tolist()))


def grow(counts: np.ndarray, rows: np.ndarray, most: int) -> Tree:
    """The k-d tree of some ``rows``: each split is by the letter that halves them best, down to ``most`` rows.

    Words of equal counts stay together, whatever their number.
    """
    if len(rows) <= most:
        return rows
    part = counts[rows]
    middle = part.mean(0).astype(np.uint8)
    shares = (part <= middle).mean(0)
    letter = int(np.abs(shares - 0.5).argmin())
    if shares[letter] == 1:
        return rows
    low = part[:, letter] <= middle[letter]
    return letter, int(middle[letter]), grow(counts, rows[low], most), grow(counts, rows[~low], most)


def reachable(tree: Tree, counts: np.ndarray, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(box, some of ``rows``): the words that get into a box by ``more`` added and ``fewer`` removed letters at most, each 0 or 1."""
    if not len(rows):
        return
    if isinstance(tree, np.ndarray):
        yield tree, rows
        return
    letter, most, low, high = tree
    have = counts[rows, letter].astype(np.int16)
    left = fewer - np.maximum(have - most, 0)
    yield from reachable(low, counts, rows[left >= 0], more[left >= 0], left[left >= 0])
    left = more - np.maximum(most + 1 - have, 0)
    yield from reachable(high, counts, rows[left >= 0], left[left >= 0], fewer[left >= 0])


def _reached(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n = len(counts)
    return reachable(tree, counts, np.arange(n), np.full(n, more, np.int16), np.full(n, fewer, np.int16))


def _one_apart(a: np.ndarray, b: np.ndarray, longer: bool) -> np.ndarray:
    """Whether each word of ``a`` becomes that of ``b`` by one replaced letter, or by one inserted if ``b`` is longer."""
    if not longer:
        return (a != b).sum(1) == 1
    a = a[:, :-1]
    start = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return start + end >= a.shape[1]


def near_words(words: list[str], n: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its near words in one cell: how many, and which is commonest (-1 if none).

    ``kind`` is 0 for the cell's own words, 1 for words of their length from other cells
    and 2 for words a letter shorter.  Each pair has at least one of the cell's own.
    """
    codes = codes_of(words)
    counts = letter_counts(codes)
    odd = np.where(codes > 0, np.uint64(1) << (_PLACE[codes] % 64).astype(np.uint64), np.uint64(0))
    odd = np.bitwise_xor.reduce(odd, 1)  # letters with an odd count; one edit changes two at most
    order = np.lexsort((np.array(words), -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    own = np.flatnonzero(kind == 0)
    tree = grow(counts, own, LEAF)
    for longer, rows in ((False, np.flatnonzero(kind < 2)), (True, np.flatnonzero(kind == 2))):
        more, fewer = np.ones(len(rows), np.int16), np.full(len(rows), 0 if longer else 1, np.int16)
        for box, asking in reachable(tree, counts, rows, more, fewer):
            i, j = np.nonzero(np.bitwise_count(odd[asking][:, None] ^ odd[box]) <= 2)
            a, b = asking[i], box[j]
            once = (kind[a] > 0) | (a < b)  # two words of this cell meet twice
            a, b = a[once], b[once]
            near = _one_apart(codes[a], codes[b], longer)
            a, b = a[near], b[near]
            for x, y in ((a, b), (b, a)):
                np.add.at(found, x, 1)
                np.minimum.at(best, x, rank[y])
    return found, np.where(found > 0, order[np.minimum(best, len(words) - 1)], -1)


def _borders(words: DataFrame) -> dict[int, Tree]:
    """For each length that occurs, the tree whose boxes are the cells of its words."""
    lengths = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    cells = {length: -(-n * length // CELL) for length, n in lengths.items()}
    trees: dict[int, Tree] = {length: np.zeros(1, np.int64) for length in lengths}
    many = [length for length, n in cells.items() if n > 1]
    if not many:
        return trees

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, counts in _by_length(batch.column(0)):
                raw = pa.array([c.tobytes() for c in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([length] * len(raw), pa.int32()), raw], ["length", "counts"])

    sample = words.where(F.length("word").isin(many)).orderBy(F.xxhash64("word")).limit(SAMPLE).select("word")
    rows = sample.mapInArrow(counted, "length int, counts binary").toPandas()
    for length, part in rows.groupby("length")["counts"]:
        counts = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), -1)
        trees[length] = grow(counts, np.arange(len(part)), -(-len(part) // cells[length]))
    return trees


def _visits(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """(length, cell, kind, word, n): each word in its own cell and in all others that may hold near words.

    Of two cells of one length, only the words of the first visit the second.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, counts in _by_length(batch.column(0)):
                home = np.zeros(len(at), np.int64)
                visits = []
                for box, rows in _reached(trees[length], counts, 0, 0):
                    home[rows] = box[0]
                    visits.append((length, box[0], 0, rows))
                for box, rows in _reached(trees[length], counts, 1, 1):
                    visits.append((length, box[0], 1, rows[home[rows] < box[0]]))
                if length + 1 in trees:
                    visits += [(length + 1, box[0], 2, rows) for box, rows in _reached(trees[length + 1], counts, 1, 0)]
                for to, cell, kind, rows in visits:
                    same = [pa.array(np.full(len(rows), x, np.int32)) for x in (to, cell, kind)]
                    taken = batch.take(pa.array(at[rows]))
                    yield pa.RecordBatch.from_arrays([*same, *taken.columns], ["length", "cell", "kind", "word", "n"])

    return words.select("word", "n").mapInArrow(visit, "length int, cell int, kind int, word string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of (word, form, form_n) lead in the end.

    Each form is at least twice as common as its word, which bounds the length of a
    chain; each round doubles the steps taken.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log2(most))))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        links = stored(step, "spelling")
    return links


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of the ``text`` of all documents.

    ``n_near`` counts the other words one inserted, deleted or replaced letter away.  The
    commonest of them, or the first in code-point order of several, is the word's form if it
    is at least ``ratio`` (2 or more) times as common; else the form is null.  ``root`` is
    where the forms lead in the end, the word itself if it has none.  Null and empty texts
    have no words; repeated rows count again; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as its word")
    words = stored(word_counts(documents, shortest, least), "spelling")

    def search(cell: pa.Table) -> pa.Table:
        texts, n = cell["word"].to_pylist(), cell["n"].to_numpy()
        found, best = near_words(texts, n, cell["kind"].to_numpy())
        form = pa.array(np.where(best < 0, 0, best), mask=best < 0)
        return pa.table([cell["word"], cell["n"], pa.array(found), cell["word"].take(form), cell["n"].take(form)], names=["word", "n", "n_near", "form", "form_n"])

    near = _visits(words, _borders(words)).groupBy("length", "cell").applyInArrow(
        search, "word string, n long, n_near long, form string, form_n long"
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))).alias("best")
    whole = near.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best)
    common = -F.col("best.n") >= ratio * F.col("n")
    variants = stored(
        whole.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")),
        "spelling",
    )
    roots = _roots(variants.where(F.col("form").isNotNull()))
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
