"""Benchmark passages in training documents, found by winnowing.

Each text is hashed in runs of ``GRAM`` words, and of every ``SPAN - GRAM + 1``
neighbouring runs the one with the smallest hash is kept.  Two texts that share
``SPAN`` words in a row then keep at least one equal hash inside them, so joining
the kept hashes finds every such passage; each match is extended word by word to
its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import gram_hashes, word_hashes, words_of
from fundlens.sources.storage import stored

#: Words that a shared passage has at least, and words in a hashed run.
SPAN, GRAM = 13, 7
#: Bits of the filter that keeps document hashes no item has out of the join: 1 MB at any size.
FILTER_BITS = 1 << 23


def kept_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the winnowed runs: every run that is smallest in some window."""
    grams = gram_hashes(words, GRAM)
    width = SPAN - GRAM + 1
    if len(grams) < width:
        return grams[:0], np.zeros(0, np.int64)
    least = grams[: len(grams) - width + 1].copy()
    for i in range(1, width):
        np.minimum(least, grams[i : i + len(least)], out=least)
    keep = np.zeros(len(grams), bool)
    for i in range(width):
        keep[i : i + len(least)] |= grams[i : i + len(least)] == least
    places = np.flatnonzero(keep)
    return grams[places], places


def _marks(words: np.ndarray, short: list[int], whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes, and for items under ``SPAN`` words the hashes of whole items."""
    if whole and 0 < len(words) < SPAN:
        return gram_hashes(words, len(words)), np.zeros(1, np.int64)
    found = [kept_grams(words)]
    if not whole:
        for n in short:
            grams = gram_hashes(words, n)
            found.append((grams, np.arange(len(grams))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _marked(df: DataFrame, key: str, short: list[int], seen: np.ndarray | None) -> DataFrame:
    """(row, key, text, n_words, marks): each text's hashes and their places; ``seen`` filters them.

    Every row has its own number, whatever its key.  Texts without marks are left out.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, hashes, places = [], [0], [], []
            for words in word_hashes(batch.column(1)):
                h, p = _marks(words, short, seen is None)
                if seen is not None:
                    bit = h & np.uint64(FILTER_BITS - 1)
                    hit = (seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    h, p = h[hit], p[hit]
                counts.append(len(words))
                ends.append(ends[-1] + len(h))
                hashes.append(h)
                places.append(p)
            if not counts:
                continue
            marks = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))],
                ["hash", "place"],
            )
            texts = pc.if_else(pa.array(np.diff(ends) > 0), batch.column(1), pa.scalar(None, batch.column(1).type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marks)],
                [key, "text", "n_words", "marks"],
            )

    kind = df.schema[key].dataType.simpleString()
    columns = f"{key} {kind}, text string, n_words long, marks array<struct<hash: long, place: int>>"
    marked = df.select(key, "text").mapInArrow(mark, columns)
    return stored(marked.select(F.monotonically_increasing_id().alias("row"), "*"), "contamination")


def _filter_bits(items: DataFrame) -> np.ndarray:
    """Bytes with a bit set for each item hash, gathered as at most 256 bitmaps of 4 KB."""
    bit = F.explode("marks.hash").alias("hash")
    bits = items.select(bit).select((F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1).alias("bit"))
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    seen = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        at = (row["bucket"] - 1) * len(part)
        seen[at : at + len(part)] = part
    return seen


def _matched(words: list[str], items: list) -> tuple[int, list]:
    """Words inside any occurrence of an item's windows, and the items that occur."""
    hit, occurring = np.zeros(len(words), bool), set()
    for item in items:
        other = words_of(item["text"])
        least = min(SPAN, len(other))
        reach: dict[int, int] = {}  # by how far the document runs ahead of the item
        for match in sorted(item["places"], key=lambda m: m["place"]):
            a, b = match["place"], match["item_place"]
            if a < reach.get(a - b, 0):
                continue
            i = 0
            while i < min(a, b) and words[a - i - 1] == other[b - i - 1]:
                i += 1
            j = 0
            while a + j < len(words) and b + j < len(other) and words[a + j] == other[b + j]:
                j += 1
            reach[a - b] = a + j
            if i + j >= least:
                hit[a - i : a + j] = True
                occurring.add(item["item_id"])
    return int(hit.sum()), sorted(occurring)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids): how much of each document is benchmark text.

    A window is ``SPAN`` consecutive words of an item, or a shorter item as a whole.
    ``n_hit`` counts the document's words inside any occurrence of a window, and
    ``item_ids`` lists the items (as text, sorted, each once) that occur.  Null and
    empty texts have no words and match nothing, as do items without an id; an empty
    benchmark matches nothing.  Each row is judged by its own text, whether its doc_id is
    null, repeated or neither.  Other columns are ignored.
    """
    ids = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("item_id").isNotNull())
    items = _marked(ids, "item_id", [], None)
    short = [r[0] for r in items.where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct().collect()]
    marked = _marked(documents, "doc_id", sorted(short), _filter_bits(items))

    doc_marks = marked.select("row", F.explode("marks").alias("m")).select("row", "m.hash", "m.place")
    item_marks = items.select(F.col("row").alias("item"), F.explode("marks").alias("m")).select(
        "item", "m.hash", F.col("m.place").alias("item_place")
    )
    pairs = (
        doc_marks.join(item_marks, "hash")
        .groupBy("row", "item")
        .agg(F.collect_set(F.struct("place", "item_place")).alias("places"))
        .join(items.select(F.col("row").alias("item"), "item_id", "text"), "item")
        .groupBy("row")
        .agg(F.collect_list(F.struct("item_id", "text", "places")).alias("items"))
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                n, found = _matched(words_of(row.column(1)[0].as_py()), row.column(2)[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [row.column(0), pa.array([n], pa.int64()), pa.array([found], pa.list_(pa.string()))],
                    ["row", "n_hit", "item_ids"],
                )

    extended = (
        marked.select("row", "text")
        .join(stored(pairs, "contamination"), "row")
        .mapInArrow(extend, "row long, n_hit long, item_ids array<string>")
        .where("n_hit > 0")
    )
    return marked.select("row", "doc_id", "n_words").join(extended, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words, and not none, are benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, of which less than a twentieth is benchmark text."""
    document = F.struct(*documents.columns).alias("document")
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), document), "contamination")
    found = contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark).where(is_contaminated())
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")
