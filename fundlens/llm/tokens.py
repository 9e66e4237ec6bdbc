"""Byte-level BPE: encoding and decoding of whole documents, and token counts by section.

Long documents are cut into overlapping chunks that are pre-tokenised in different
tasks.  The split pattern never looks back, so two scans of a text that share one
boundary agree from there on: neighbouring chunks are stitched at the first boundary
both found, and only then are the pieces between the stitches encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space too long for the tokenizer's scan, which steps back over them one by one.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")
#: Characters of a chunk, and how far it reaches into the next.
CHUNK, OVERLAP = 50_000, 2_000


@lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's bytes; built once in each worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


@lru_cache(2)
def _token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    enc = encoding(ranks)
    return pa.array([enc.decode_single_token_bytes(i) for i in range(enc.n_vocab)], pa.binary())


@lru_cache(2)
def _token_sizes(ranks: bytes) -> np.ndarray:
    return pc.binary_length(_token_bytes(ranks)).to_numpy().astype(np.int64)


def read_ranks(path: str) -> bytes:
    """A rank file (under a few MB), read once and sent to the tasks with their code."""
    with open(path, "rb") as f:
        return f.read()


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """The ids of a text.  Of a long run of white space, all but the last character before a word is one pre-token."""
    encoder, parts, start = encoding(ranks), [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[start : run.start()]), encoder._encode_single_piece(text[run.start() : end])]
        start = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[start:])]).astype(np.int64)


def _encoded(ranks: bytes, texts: list[str | None]) -> pa.Array:
    ids = [token_ids(ranks, t) if t else np.zeros(0, np.int64) for t in texts]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))


def _parts(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each."""
    start, total = 0, 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        total += n or 0
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(column):
        yield start, len(column)


def encode(documents: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each whole text and the bytes they decode to.

    No special tokens.  Null and empty texts have no ids and decode to no bytes.  Each
    row is encoded for itself, so repeated rows give repeated results; other columns
    are ignored.  A run without a common boundary in an overlap joins its two chunks.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in _parts(batch.column(1)):
                part = batch.slice(i, j - i)
                ids = _encoded(ranks, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, _decoded(ranks, ids)], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, ids array<int>, decoded binary"
    short = texts.where(F.length("text") <= chunk).mapInArrow(whole, out)
    return short.unionByName(_encode_long(texts.where(F.length("text") > chunk), ranks, chunk, overlap, out))


def _decoded(ranks: bytes, ids: pa.ListArray) -> pa.Array:
    """The bytes of each text's tokens, one after another."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, _token_bytes(ranks).take(ids.values)), b"")


def boundaries(text: str) -> list[int]:
    """Where each pre-token of a text ends."""
    return [m.end() for m in regex.finditer(SPLIT, text)]


def _encode_long(texts: DataFrame, ranks: bytes, chunk: int, overlap: int, out: str) -> DataFrame:
    """Chunks of one text are dealt to different tasks, pre-tokenised, stitched and encoded."""
    places = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    cut = F.transform(places, lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk + overlap)))
    chunks = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", F.posexplode(cut).alias("part", "text"))
        .repartition("row", "part")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [boundaries(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends, pa.list_(pa.int32()))], [*batch.schema.names, "ends"]
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    split_chunks = chunks.mapInArrow(split, f"row long, doc_id {kind}, part int, text string, ends array<int>")

    def stitch(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        ids = []
        for piece in stitched([(r["text"], r["ends"]) for r in rows], chunk):
            ids.extend(token_ids(ranks, piece).tolist())
        column = pa.array([ids], pa.list_(pa.int32()))
        return pa.table({"doc_id": table["doc_id"][:1], "ids": column, "decoded": _decoded(ranks, column)})

    return split_chunks.groupBy("row").applyInArrow(stitch, out)


def stitched(chunks: list[tuple[str, list[int]]], chunk: int) -> Iterator[str]:
    """Pieces of a text that may be encoded apart, from its chunks and their boundaries.

    A chunk holds ``chunk`` characters of its own and an overlap with the next.  The
    seam is the first boundary that both chunks found after white space began, where
    every scan of the text has one.  The last boundaries of a chunk may come from its
    cut end, so they count only when another follows.
    """
    carried, start = "", 0
    for i, (text, ends) in enumerate(chunks):
        if i + 1 == len(chunks):
            yield carried + text[start:]
            return
        after = {e + chunk for e in chunks[i + 1][1][:-1]}
        seam = next(
            (e for e in ends[:-1] if e > chunk and e in after and text[e].isspace() and not text[e - 1].isspace()), None
        )
        if seam is None:
            carried, start = carried + text[start:chunk], 0
        else:
            yield carried + text[start:seam]
            carried, start = "", seam - chunk


def section_tokens(documents: DataFrame, ranks: bytes, separator: str = "\n") -> DataFrame:
    """(doc_id, section, first_char, n_chars, n_tokens, n_crossing) for each section of each text.

    Sections are the parts of a text between separators; a separator belongs to the
    section it ends.  Each text is encoded once and whole, and its tokens are joined to
    the sections by their character spans.  A token that crosses a boundary counts for
    the section that holds its first character, so the counts of a text add up to its
    length in tokens; ``n_crossing`` says how many of a section's tokens reach beyond it.
    Null and empty texts have one empty section.  Repeated rows give repeated results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in _parts(batch.column(1)):
                part = batch.slice(i, j - i)
                found = [_sections(ranks, t or "", separator) for t in part.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(part)), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                number = np.concatenate([np.arange(len(f[0])) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *(pa.array(c.astype(np.int64)) for c in (number, *columns))],
                    ["doc_id", "section", "first_char", "n_chars", "n_tokens", "n_crossing"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, section long, first_char long, n_chars long, n_tokens long, n_crossing long"
    )


def _sections(ranks: bytes, text: str, separator: str) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(s) + len(separator) for s in text.split(separator)])
    lengths[-1] -= len(separator)
    if len(lengths) > 1 and not lengths[-1]:
        lengths = lengths[:-1]
    edges = np.concatenate(([0], np.cumsum(lengths)))
    if not text:
        return edges[:1], lengths, np.zeros(1), np.zeros(1)
    sizes = _token_sizes(ranks)[token_ids(ranks, text)]
    ends = np.cumsum(sizes)
    leads = (np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80
    char = np.cumsum(leads) - 1  # the character that each byte is in
    first = np.searchsorted(edges, char[ends - sizes], "right") - 1
    last = np.searchsorted(edges, char[ends - 1], "right") - 1
    n = len(lengths)
    return edges[:-1], lengths, np.bincount(first, minlength=n), np.bincount(first[last > first], minlength=n)
