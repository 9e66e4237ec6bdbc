"""Words and word hashes, shared by the text operators.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z are
lower-cased and other letters are left as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOWERED = str.maketrans(UPPER, LOWER)

#: Texts are hashed in slices of about this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 1 << 20


def lowered(word: str) -> str:
    """With A-Z in lower case."""
    return word.translate(_LOWERED)


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text; none for null."""
    return WORD.findall(text.translate(_LOWERED)) if text else []


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text column joined by single spaces; '' for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(lowered, SEPARATORS, " "))


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte, 0 for separators, equal for both cases of a letter."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[[i for i in range(128) if not chr(i).isalnum()]] = 0
    values[65:91] = values[97:123]
    return values


_BYTES = _byte_values()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the 64-bit hashes of its words; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + SLICE_BYTES, "right")) - 1)
        yield from _slice_hashes(data[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
        i = j


def _slice_hashes(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    values = _BYTES[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(ends) - 1)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weighted = values[starts[0] :] * powers(_BASE, int(lengths.max()))[place]
    hashes = mixed(np.add.reduceat(weighted, starts - starts[0]))
    return np.split(hashes, np.searchsorted(starts, ends[1:-1]))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of each run of ``k`` consecutive words; empty when there are fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    grams = words[:n].copy()
    for i in range(1, k):
        grams *= _BASE
        grams += words[i : i + n]
    return mixed(grams)
