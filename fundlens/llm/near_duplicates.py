"""Near-duplicate documents by order MinHash and banded alignment.

Texts are read as runs of five words, each labelled with how often it came before.
For each of several hash functions the runs with the smallest hashes are kept in text
order; their combined hash is a signature that two texts share the likelier, the
closer they are in edits.  Texts that share a signature are compared by an alignment
that only looks as far off the diagonal as the least similarity allows.

Copies are reduced to one text first.  Of the texts with one signature each is
compared with a few of them, the hubs: first with the one it shares most signatures
with, then with those that are not in its class by then.  Where that leaves several
classes, all texts of different classes are compared that share one of their rarest
runs early enough to be similar.  A passage that many unlike texts hold is not among
their rarest runs, so it does not lead to comparing all of them in pairs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.words import gram_hashes, mixed, word_hashes
from fundlens.operators.graph import connected_components
from fundlens.sources.storage import stored

#: Words of a run, and the least share of runs that near-duplicates have in common.
RUN, SIMILAR = 5, 0.8
#: Signatures of a text, and the runs in each; texts of up to SMALL runs have signatures of SMALL_ROWS too.
SIGNATURES, ROWS, SMALL, SMALL_ROWS = 28, 5, 10, 2

_SEEDS = np.random.default_rng(5).integers(1, 2**63, SIGNATURES, dtype=np.uint64) | np.uint64(1)


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """A hash for each run of words and how often it came before; shorter texts are one run."""
    runs = gram_hashes(words, min(RUN, len(words))) if len(words) else words
    order = np.argsort(runs, kind="stable")
    new = np.ones(len(runs), bool)
    new[1:] = np.diff(runs[order]) != 0
    if new.all():
        return runs
    starts = np.flatnonzero(new)
    before = np.arange(len(runs)) - np.repeat(starts, np.diff(starts, append=len(runs)))
    seen = np.empty(len(runs), np.uint64)
    seen[order] = before
    return mixed(runs + seen * np.uint64(0xA24BAED4963EE407))


def signatures(runs: np.ndarray) -> np.ndarray:
    """One hash for each hash function: its ``ROWS`` smallest runs, in text order."""
    if not len(runs):
        return runs
    out = []
    for rows, used in ((ROWS, len(runs) > SMALL - 2), (SMALL_ROWS, len(runs) <= SMALL)):
        if used:
            rows = min(rows, len(runs))
            least = np.stack([_least(mixed(runs * seed), rows) for seed in _SEEDS])
            kept = runs[np.sort(least, axis=1)]
            combined = _SEEDS + np.uint64(rows)
            for i in range(rows):
                combined = mixed(combined * np.uint64(0x9E3779B97F4A7C15) + kept[:, i])
            out.append(combined)
    return np.concatenate(out)


def _least(values: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(values, n - 1)[:n]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of runs of words that an alignment of two texts has in common; 0 below ``SIMILAR``.

    ``SIMILAR`` bounds the insertions and deletions between the texts, so only runs that
    stand at most that far apart can be aligned.  As labelled runs are unique in a text,
    the best alignment in this band is the longest chain of equal runs in rising order.
    """
    total = len(a) + len(b)
    band = int(total * (1 - SIMILAR) / (1 + SIMILAR) + 1e-9)
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    shared = len(at_b)
    if 2 * shared >= total - band and (np.diff(at_b) < 0).any():
        ends: list[int] = []  # of the chains of each length, the smallest last place
        for place in at_b.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        shared = len(ends)
    return shared / (total - shared) if 2 * shared >= total - band else 0.0


def _sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, copy_key, runs, signatures) for each row; copies have one ``copy_key``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, ends, found = [], [], [0], [np.zeros(0, np.uint64)]
            for words, text in zip(word_hashes(batch.column(1)), batch.column(1), strict=True):
                told = words.tobytes() if len(words) else (text.as_py() or "").encode()
                keys.append(hashlib.blake2b(told, digest_size=16).digest() if told else None)
                runs = labelled_runs(words)
                sizes.append(len(runs))
                found.append(signatures(runs))
                ends.append(ends[-1] + len(found[-1]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()), lists],
                ["doc_id", "copy_key", "runs", "signatures"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, copy_key binary, runs int, signatures array<long>"
    )


def _similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The (a, b) pairs whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(word_hashes(batch.column(2)), word_hashes(batch.column(3)), strict=True)
            good = [similarity(labelled_runs(a), labelled_runs(b)) >= SIMILAR for a, b in texts]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    texts = documents.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "near_duplicates")


def _sharing_rare_runs(documents: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts with different ``label`` that may be similar.

    With every text's runs in one order, from rare to common, similar texts share one of
    their first runs: of n runs at most n - SIMILAR * n are not in the other text.  The
    first run that two texts share also leaves enough runs after it in both for them to
    be similar.  Pairs that no run allows cannot be similar; all others are returned.
    """

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [labelled_runs(words).view(np.int64) for words in word_hashes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "label", "runs"])

    texts = documents.select("doc_id", "label", "text").mapInArrow(runs_of, "doc_id long, label long, runs array<long>")
    runs = stored(texts.select("doc_id", "label", F.size("runs").alias("n"), F.explode("runs").alias("run")), "near_duplicates")
    common = stored(runs.groupBy("run").count(), "near_duplicates")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("count", "run"))
    first = runs.join(common, "run").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * SIMILAR - 1e-9) + 1)
    after = (F.col("n") - F.col("place")).alias("after")
    first = _in_several_classes(first.where("count > 1").select("doc_id", "label", "n", "run", after), "run")
    other = first.select("run", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "label", "n", "after")))
    least = (F.col("n") + F.col("other_n")) * (SIMILAR / (1 + SIMILAR)) - 1e-9
    apart = (F.col("doc_id") < F.col("other_doc_id")) & (F.col("label") != F.col("other_label"))
    return (
        first.join(other, "run")
        .where(apart & (F.least("after", "other_after") + 1 >= least))
        .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"))
        .distinct()
    )


def _in_several_classes(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one class."""
    rows = stored(rows, "near_duplicates")
    keys = rows.groupBy(key).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return stored(rows.join(stored(keys.select(key), "near_duplicates"), key), "near_duplicates")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after the classes that ``links`` connect have become one."""
    if links.isEmpty():
        return labels
    between = links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b").select("label_a", "label_b")
    classes = connected_components(labels.select(F.col("label").alias("v")), between.toDF("a", "b"))
    return stored(labels.join(classes.toDF("label", "merged"), "label").select("v", F.col("merged").alias("label")), "near_duplicates")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) for each row: the smallest id among the document's near-duplicates.

    Texts are near-duplicates when the runs of five words they share in order are at
    least 0.8 of all their runs; case, punctuation and white space do not count.  Classes
    follow such links.  Texts without words are alike only if equal; null and empty
    texts, and rows without an id, are in no class but their own (``class_id`` is then the row's own id).
    Rows that repeat an id get one class.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_sketched(documents), "near_duplicates")
    known = rows.where(F.col("copy_key").isNotNull() & F.col("doc_id").isNotNull())
    firsts = stored(known.groupBy("copy_key").agg(F.min("doc_id").alias("first")), "near_duplicates")

    own = rows.where(F.size("signatures") > 0).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    member = own.select(F.explode("signatures").alias("signature"), "doc_id", "runs")
    text = F.struct("doc_id", "runs")
    hashed = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id", "runs")
    hubs = stored(
        member.groupBy("signature")
        .agg(F.min(text).alias("low"), F.max(text).alias("high"), F.min(hashed).alias("any"))
        .where("low.doc_id < high.doc_id")
        .select("signature", F.array("low", "high", F.struct("any.doc_id", "any.runs")).alias("hubs")),
        "near_duplicates",
    )
    shared = stored(member.join(hubs, "signature"), "near_duplicates")
    near = shared.select("doc_id", "runs", F.inline("hubs").alias("hub", "hub_runs")).where(
        (F.col("doc_id") != F.col("hub"))
        & (F.col("runs") >= SIMILAR * F.col("hub_runs"))
        & (F.col("hub_runs") >= SIMILAR * F.col("runs"))
    )
    near = stored(near.groupBy("doc_id", "hub").count(), "near_duplicates")
    pair = F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")
    closest = near.groupBy("doc_id").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    first = stored(closest.select(*pair).distinct(), "near_duplicates")
    labels = connected_components(shared.select(F.col("doc_id").alias("v")), _similar(first, documents))

    pairs = stored(near.select(*pair).distinct(), "near_duplicates")
    apart = pairs.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b").where("label_a != label_b")
    others = _similar(stored(apart.select("a", "b").join(first, ["a", "b"], "left_anti"), "near_duplicates"), documents)
    labels = _merged(labels, others)

    found = labels.select(F.col("v").alias("doc_id"), "label")
    split = _in_several_classes(shared.select("signature", "doc_id").join(found, "doc_id"), "signature")
    open_ids = split.select("doc_id", "label").distinct()
    rest = _sharing_rare_runs(documents.join(stored(open_ids, "near_duplicates"), "doc_id"))
    more = _similar(stored(rest.join(pairs, ["a", "b"], "left_anti"), "near_duplicates"), documents)
    labels = _merged(labels, more)

    classes = stored(
        firsts.join(labels.withColumnRenamed("v", "first"), "first", "left").select(
            "copy_key", F.coalesce("label", "first").alias("class_id")
        ),
        "near_duplicates",
    )
    return rows.select("doc_id", "copy_key").join(classes, "copy_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
