"""Encoding against the tokenizer library on whole texts, and counts by section against its offsets."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from fundlens.llm import tokens
from tests.llm.rows import ODD, documents, prose

RANKS = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def long_texts() -> list[str]:
    rng = random.Random(1)
    gaps = (" ", "  ", "\n", " \n ", "'s ", ", ", "12 ", "''s")
    return ["".join(w + rng.choice(gaps) for w in prose(n, n)) for n in (3, 400, 900)] + [
        "a" * 900 + " b" * 300,  # no boundary in several overlaps
        " " * 700 + "end",
        "''s" * 400,
        "",
    ]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = ODD + long_texts()
    whole: tiktoken.Encoding = tokens.encoding(RANKS)
    for chunk, overlap in ((50_000, 2_000), (200, 40)):
        rows = tokens.encode(documents(spark, texts), RANKS, chunk, overlap).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        for row in rows:
            text = texts[row["doc_id"]] or ""
            assert row["ids"] == whole.encode_ordinary(text), (chunk, text[:50])
            assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize("text", ["one two\nthree\n\nfour", "\n", "é\n\U0001f600\U0001f600 x\n", "no newline", "end\n"])
def test_section_counts_follow_token_offsets(spark, text):
    rows = sorted(tokens.section_tokens(documents(spark, [text]), RANKS).collect(), key=lambda r: r["section"])
    ids = tokens.encoding(RANKS).encode_ordinary(text)
    _, starts = tokens.encoding(RANKS).decode_with_offsets(ids)
    assert "".join(text[r["first_char"] : r["first_char"] + r["n_chars"]] for r in rows) == text
    for row in rows:
        end = row["first_char"] + row["n_chars"]
        assert row["n_tokens"] == sum(row["first_char"] <= s < end for s in starts)


def test_token_that_crosses_a_boundary_counts_once(spark):
    rows = tokens.section_tokens(documents(spark, ["ab\n\n\n\ncd", None, ""]), RANKS).collect()
    total = len(tokens.encoding(RANKS).encode_ordinary("ab\n\n\n\ncd"))
    assert sum(r["n_tokens"] for r in rows) == total
    assert sum(r["n_crossing"] for r in rows) >= 1
    assert [(r["doc_id"], r["n_chars"]) for r in rows if r["doc_id"]] == [(1, 0), (2, 0)]


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
def test_long_runs_of_white_space(space):
    run = space * (150_000 // len(space))
    for text in (f"a{run}b c", f"{run}, x", f"a 1{run}", f"it's{run}é{run}'s", run):
        assert tokens.token_ids(RANKS, text).tolist() == tokens.encoding(RANKS).encode_ordinary(text)


def test_runs_beyond_the_librarys_reach(spark):
    texts = ["a" + " " * 1_200_000 + "b"]
    (row,) = tokens.encode(documents(spark, texts), RANKS).collect()
    assert bytes(row["decoded"]) == texts[0].encode()
    assert tokens.section_tokens(documents(spark, texts), RANKS).collect()[0]["n_tokens"] == len(row["ids"])


def test_empty_table(spark):
    assert tokens.encode(documents(spark, []), RANKS).count() == 0
    assert tokens.section_tokens(documents(spark, []), RANKS).count() == 0
