"""Quality of documents: simple text measures, and lines that a host repeats over its documents.

Menus, notices and other boilerplate return in many documents of a host.  Lines are
normalised and hashed, and for each host the distinct documents that hold a line are
counted.  Lines above the limits are taken out; a document that loses most of its words
by that is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import stored

#: A line is boilerplate in a host from this many distinct documents on, if they are also this share of the host's.
DOCUMENTS, SHARE = 20, 0.01
#: The share of its words that a document may lose to boilerplate.
DEPLETED = 0.5
#: Words that a document has at least, and the share of them that may stand in repeated runs of three.
WORDS, REPEATED = 50, 0.5

SYMBOLS, SPACES = "#*$%&|<>", " \t\n\v\f\r"
_DIGIT, _OTHER = re.compile(r"\d+"), re.compile(r"[^\w\n]+|_+")


def normalised_lines(text: str) -> list[str]:
    """Lines in lower case with all numbers alike, and single spaces for whatever is no letter or digit."""
    return [line.strip(" ") for line in _OTHER.sub(" ", _DIGIT.sub("0", text.lower())).split("\n")]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside runs of ``size`` words that the text has twice or more."""
    if len(words) <= size:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    runs = numbers
    for i in range(1, size):  # numbers stay under the number of words, so products fit
        _, runs, counts = np.unique(runs[:-1] * len(seen) + numbers[i:], return_inverse=True, return_counts=True)
    places = np.flatnonzero(counts[runs] > 1)
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[places + i] = True
    return int(inside.sum())


def measures(text: str) -> tuple[int, int, int, int, int, dict[int, int]]:
    """Words, their characters, symbols, repeated lines and repeated words of a text, and the words of each line by its hash."""
    words = text.encode().split()
    lines: dict[int, int] = {}
    repeated, earlier = 0, set()
    for line, plain in zip(text.split("\n"), normalised_lines(text), strict=True):
        n = len(line.encode().split())
        if n:
            repeated += line in earlier
            earlier.add(line)
        if plain:
            key = xxhash.xxh3_64_intdigest(plain) - 2**63
            lines[key] = lines.get(key, 0) + n
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated,
        repeated_words(words),
        lines,
    )


def measured(documents: DataFrame, host: str = "source") -> DataFrame:
    """One stored row for each of ``documents`` (doc_id, text, host): its measures, with ``row``, ``host`` and ``content`` as keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(t.as_py() or "") for t in batch.column("text")]
            ends = np.concatenate(([0], np.cumsum([len(f[5]) for f in found], dtype=np.int64))).astype(np.int32)
            lines = pa.StructArray.from_arrays(
                [pa.array([k for f in found for k in f[5]], pa.int64()), pa.array([n for f in found for n in f[5].values()], pa.int64())],
                ["hash", "words"],
            )
            counts = [pa.array([f[i] for f in found], pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "host", "content")), *counts, pa.ListArray.from_arrays(pa.array(ends), lines)],
                [*keys, *names, "lines"],
            )

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keys = ["row", "doc_id", "host", "content"]
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64(F.lit("host"), host).alias("host"),
        F.xxhash64("text").alias("content"),
        "text",
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, host long, content long, {' long, '.join(names)} long, lines array<struct<hash: long, words: long>>"
    return stored(rows.mapInArrow(measure, columns), "line_quality")


def frequent_lines(rows: DataFrame) -> DataFrame:
    """(host, hash): lines of :func:`measured` rows above the limits.  Copies of one text count as one document."""
    lines = rows.select("host", "content", F.explode("lines.hash").alias("hash"))
    often = lines.groupBy("host", "hash").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= DOCUMENTS)
    hosts = rows.groupBy("host").agg(F.count_distinct("content").alias("documents"))
    return stored(often.join(hosts, "host").where(F.col("n") >= SHARE * F.col("documents")).select("host", "hash"), "line_quality")


def base_failed() -> Column:
    """Whether a text is too short, or mostly repeats itself."""
    return (F.col("n_words") < WORDS) | (F.col("n_repeat_words") > REPEATED * F.col("n_words"))


def _judged(rows: DataFrame) -> DataFrame:
    lines = rows.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    lost = lines.join(frequent_lines(rows), ["host", "hash"]).groupBy("row").agg(
        F.collect_list("hash").alias("boilerplate"), F.sum("words").alias("n_lost_words")
    )
    n_lost = F.coalesce("n_lost_words", F.lit(0).cast("long"))
    return (
        rows.drop("lines", "content", "host")
        .join(lost, "row", "left")
        .withColumns({"n_lost_words": n_lost, "boilerplate": F.coalesce("boilerplate", F.array().cast("array<long>"))})
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= DEPLETED * F.col("n_words")))
    )


def line_quality(documents: DataFrame, host: str = "source") -> DataFrame:
    """The measures of each row's whole text, ``n_lost_words`` in boilerplate lines, and whether it is ``kept``.

    ``base_failed`` texts are too short or repeat themselves; others are kept unless they
    lose more than half of their words to boilerplate.  Null and empty texts have no words
    and fail.  Rows without a host share one.  Repeated rows are judged alike and count once
    towards a line; other columns are ignored.
    """
    return _judged(measured(documents, host)).drop("row", "boilerplate")


def without_boilerplate(documents: DataFrame, host: str = "source") -> DataFrame:
    """The kept rows of ``documents``, with all their columns, and their boilerplate lines taken out of ``text``."""
    document = F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("document")
    rows = stored(documents.select(F.monotonically_increasing_id().alias("key"), document), "line_quality")
    texts = rows.select(F.col("key").alias("doc_id"), "document.text", F.col(f"document.{host}").alias("host"))
    verdicts = _judged(measured(texts, "host")).where("kept").select(F.col("doc_id").alias("key"), "boilerplate")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                lines, gone = text.as_py().split("\n"), set(gone)
                plain = normalised_lines(text.as_py())
                texts.append("\n".join(a for a, b in zip(lines, plain, strict=True) if not b or xxhash.xxh3_64_intdigest(b) - 2**63 not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "left"])

    kept = rows.join(verdicts, "key")
    shorter = kept.where(F.size("boilerplate") > 0).select("key", "document.text", "boilerplate").mapInArrow(cut, "key long, left string")
    text = F.coalesce("left", "document.text").alias("text")
    return kept.join(shorter, "key", "left").select([text if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])
