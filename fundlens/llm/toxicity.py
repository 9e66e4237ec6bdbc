"""Toxicity of documents by a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words, and beginnings shared by several words,
that occur in more toxic texts than chance explains and hardly elsewhere.  Words are
matched against it by the intersection of a Levenshtein automaton with the lexicon's trie,
so a term is found with one letter wrong, missing or added, or two letters swapped.  Each match counts by how often
matches of its kind were right in the labelled texts, and less where the words around it
quote or report.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import WORD, gram_hashes, lowered, mixed, word_hashes, words_of
from fundlens.sources.storage import stored

#: Shortest term, longest shared beginning, and the shortest term that may be misspelled.
SHORTEST, LONGEST, FUZZY = 4, 12, 5
#: Stands for the end of a word; terms that hold it are whole words, others are beginnings.
END = "$"
#: Share of toxic texts among those with a term, and the chance that any term at all is learned by accident.
PURITY, ACCIDENT = 0.9, 0.01
#: Labelled texts that the lexicon is learned from at most, toxic and other.
TOXIC_SAMPLE, OTHER_SAMPLE = 3_000, 9_000
#: A beginning is no term of its own if one longer part makes up this share of its texts.
ONE_WORD = 0.9
#: Hashes by which near copies among the labelled texts are told.
MARKS = 4
#: The chance given to a misspelling that the labelled texts do not have: two of them make a text toxic, one does not.
UNSEEN = 0.5
#: Characters around a match that are searched for signs of quotation.
WINDOW = 40
#: Signs that a term is mentioned rather than used: quotation marks, with those that close them, and words of reporting.
QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "‘": "’", "'": "'"}
#: Quotation marks and line ends; an apostrophe between two letters is neither.
MARK = re.compile(r"[\"“”„«»‘\n]|(?<![^\W_])['’]|['’](?![^\W_])")
REPORTING = re.compile(
    r"\b(?:said|says|wrote|called|quote[ds]?|quoting|the words?|the term|sagte|schrieb|nannte|das wort"
    r"|dit|écrit|appelé|le mot|dijo|escribió|llamó|la palabra)\b",
    re.IGNORECASE,
)
#: How much a quoted term counts against one that is used.
QUOTED = 0.3


class TermAutomaton:
    """Finds the term that a word is or begins with, allowing one edit in terms of ``FUZZY`` letters or more.

    A state is the set of trie nodes that can be reached by the letters read so far,
    each with the edits spent and, within a swap, the letter that must follow.  States and their transitions are made when first
    needed and kept, so most words cost a few dictionary look-ups.
    """

    def __init__(self, terms: list[str]):
        self.trie: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.fuzzy: set[int] = {0}  # nodes on the way to a term that may be misspelled
        for term in terms:
            node, long = 0, len(term.rstrip(END)) >= FUZZY
            for letter in term:
                node = self.trie[node].setdefault(letter, len(self.trie))
                if node == len(self.trie):
                    self.trie.append({})
                if long:
                    self.fuzzy.add(node)
            self.term[node] = term
        self.moves: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._closed({(0, 0, "")})

    def _edited(self, node: int) -> Iterator[int]:
        """Where one wrong or missing letter leads; the end of a word is neither."""
        return (n for letter, n in self.trie[node].items() if n in self.fuzzy and letter != END)

    def _swapped(self, node: int, letter: str) -> Iterator[tuple[int, int, str]]:
        """Where ``letter`` leads if it comes before the one that belongs there."""
        for due, n in self.trie[node].items():
            after = self.trie[n].get(letter)
            if due not in (letter, END) and after in self.fuzzy:
                yield after, 1, due

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset:
        """Adds the nodes reached by a letter missing from the word."""
        return frozenset(state | {(n, 1, "") for node, edits, _ in state if node and not edits for n in self._edited(node)})

    def _next(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits, due in state:
            if due:
                if due == letter:
                    out.add((node, edits, ""))
                continue
            if letter in self.trie[node]:
                out.add((self.trie[node][letter], edits, ""))
            if not edits and node in self.fuzzy and node and letter != END:  # the first letter must be right
                out.add((node, 1, ""))
                out.update((n, 1, "") for n in self._edited(node))
                out.update(self._swapped(node, letter))
        return self._closed(out)

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the best match: fewest edits, then the longest term."""
        state, best = self.start, None
        for letter in word + END:
            moves = self.moves.setdefault(state, {})
            if letter not in moves:
                moves[letter] = self._next(state, letter)
            state = moves[letter]
            if not state:
                break
            for node, edits, due in state:
                term = self.term.get(node)
                if term and not due and (not edits or node in self.fuzzy) and (best is None or (edits, -len(term)) < (best[1], -len(best[0]))):
                    best = term, edits
        return best


@dataclass
class ToxicityModel:
    """Terms with the chance that a text is toxic given an exact or a misspelled match."""

    exact: dict[str, float]
    misspelled: dict[str, float]

    def scorer(self):
        """A function from a text to its score; holds the automaton and the words seen before."""
        automaton = TermAutomaton(sorted(self.exact))
        seen: dict[str, float] = {}  # the chance that each word gives

        def score(text: str | None) -> float:
            found = {}
            for word in set(words_of(text)):
                chance = seen.get(word)
                if chance is None:
                    if len(seen) > 200_000:
                        seen.clear()
                    term, edits = automaton.find(word) or (None, 0)
                    chance = seen[word] = (self.misspelled if edits else self.exact).get(term, 0.0)
                if chance:
                    found[word] = chance
            if not found:
                return 0.0
            clean, used = 1.0, used_words(text, found)
            for word, chance in found.items():
                clean *= 1 - chance * (1 if word in used else QUOTED)
            return 1 - clean

        return score


def in_quotes(text: str, start: int, end: int) -> bool:
    """Whether the marks next to a place in a text, on both sides, are a pair of quotation marks around it."""
    before = [m.start() for m in MARK.finditer(text, max(0, start - WINDOW), start + 1)]
    after = MARK.search(text, end, end + WINDOW)
    if not before or not after:
        return False
    i, j = before[-1], after.start()
    opens = text[i] not in "\"'" or not (text[i + 1].isspace() or text[max(0, i - 1) : i].isalnum())
    closes = text[j] not in "\"'’" or not (text[j - 1].isspace() or text[j + 1 : j + 2].isalnum())
    return text[j] in QUOTES.get(text[i], "") and opens and closes


def used_words(text: str, words: set[str] | dict[str, float]) -> set[str]:
    """Those of ``words`` with a mention that stands neither in quotation marks nor after a word of reporting."""
    used: set[str] = set()
    for match in WORD.finditer(text):
        word = lowered(match[0])
        if word in words and word not in used:
            before = text[max(0, match.start() - WINDOW) : match.start()]
            if not (in_quotes(text, *match.span()) or REPORTING.search(before)):
                used.add(word)
                if len(used) == len(words):
                    break
    return used


def label_sample(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of at most ``TOXIC_SAMPLE`` and ``OTHER_SAMPLE`` labels, the same for the same rows: those whose id hashes lowest."""
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    kinds = [
        rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE))
    ]
    return kinds[0].unionByName(kinds[1])


def _marks(words: np.ndarray) -> list[int]:
    """The smallest hashes of a text's five-word runs under ``MARKS`` orders; near copies hardly ever differ in all."""
    grams = gram_hashes(words, min(5, len(words))) if len(words) else np.zeros(1, np.uint64)
    return [int(mixed(grams + np.uint64(i)).min().view(np.int64)) for i in range(MARKS)]


def _distinct_texts(labelled: DataFrame) -> DataFrame:
    """(text, toxic) with one text of each group of near copies: copies share their unusual words, which proves nothing."""
    names = [f"mark{i}" for i in range(MARKS)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([_marks(w) for w in word_hashes(batch.column(0))], np.int64).reshape(-1, MARKS)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, marks.T.copy())], ["text", "toxic", *names])

    texts = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    texts = texts.mapInArrow(mark, f"text string, toxic int, {' long, '.join(names)} long")
    for name in names:
        texts = texts.dropDuplicates([name, "toxic"])
    return stored(texts.select("text", "toxic"), "toxicity")


def _parts(words: set[str]) -> set[str]:
    """Whole words, with their end marked, and their beginnings."""
    long = [w for w in words if len(w) >= SHORTEST]
    return {w + END for w in long} | {w[:n] for w in long for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _counted(texts: DataFrame, parts_of) -> DataFrame:
    """(part, toxic, texts): in how many texts, toxic and all, each part occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, toxic = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(every.keys(), pa.string()), pa.array([toxic[p] for p in every], pa.int64()), pa.array(every.values(), pa.int64())],
                ["part", "toxic", "texts"],
            )

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                parts = parts_of(set(words_of(text.as_py())))
                every.update(parts)
                if label:
                    toxic.update(parts)
                if len(every) > 300_000:
                    yield rows()
                    every.clear()
                    toxic.clear()
        yield rows()

    found = texts.select("text", "toxic").mapInArrow(count, "part string, toxic long, texts long")
    return found.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))


def learn(labelled: DataFrame) -> ToxicityModel:
    """The lexicon of ``labelled`` (doc_id, text, toxic), a sample such as :func:`label_sample` picks.

    A term is learned if at least ``PURITY`` of its texts are toxic and so many of them that
    chance gives no term at all this much, whatever the number of terms tried and the share
    of toxic texts.  A beginning is a term only if several words share it.
    Null texts and labels are left out; without toxic texts the lexicon is empty and every
    score is 0.
    """
    texts = _distinct_texts(labelled)
    toxic, n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic:
        return ToxicityModel({}, {})
    share = min(toxic / n, PURITY / 2)
    counts = stored(_counted(texts, _parts).where("texts > 2"), "toxicity")
    right = F.col("toxic") / F.col("texts")
    surprise = F.col("texts") * (
        right * F.log(right / share) + F.when(right < 1, (1 - right) * F.log((1 - right) / (1 - share))).otherwise(0)
    )
    found = counts.where((right >= PURITY) & (surprise >= math.log(max(1, counts.count()) / ACCIDENT))).collect()
    terms = {r["part"]: r for r in found}
    one_word = {_beginning(t) for t, r in terms.items() if r["texts"] > ONE_WORD * terms.get(_beginning(t), r)["texts"]}
    terms = {t: r for t, r in terms.items() if t not in one_word}
    exact = {t: r["toxic"] / (r["texts"] + 1) for t, r in terms.items() if not any(t[:n] in terms for n in range(SHORTEST, len(t)))}
    return ToxicityModel(exact, _misspelled(texts, exact))


def _beginning(part: str) -> str:
    """The next shorter part of a word."""
    return part[: min(len(part) - 1, LONGEST)]


def _misspelled(texts: DataFrame, exact: dict[str, float]) -> dict[str, float]:
    """How often the terms' misspelled matches were right; ``UNSEEN`` for those that never occurred."""
    automaton = TermAutomaton(sorted(exact))

    def near(words: set[str]) -> set[str]:
        return {match[0] for match in map(automaton.find, words) if match and match[1]}

    seen = {r["part"]: (r["toxic"], r["texts"]) for r in _counted(texts, near).collect()}
    return {t: (seen.get(t, (0, 0))[0] + UNSEEN) / (seen.get(t, (0, 0))[1] + 1) for t in exact}


def toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row: the chance, 0 to 1, that its whole text is toxic.

    Null and empty texts, and texts without a lexicon term, score 0.  Repeated rows
    score alike; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.7) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores under ``least``."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([scorer(t.as_py()) < least for t in batch.column(place)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
