"""Text measures and boilerplate lines against plain recounts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from fundlens.llm import line_quality
from tests.llm.rows import ODD, prose


def recount(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i : i + 3])].append(i)
    inside = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_recount():
    rng = random.Random(4)
    texts = [t for t in ODD if t]
    for _ in range(300):
        pieces = ("a", "b", "é", " ", "\x1c", " ", "  ", "\n", "\r\n", "#", "<b>", "\v", "\U0001f600", "\x85")
        texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))))
    for text in texts:
        assert line_quality.measures(text)[:5] == recount(text)


def menu_pages() -> list[tuple]:
    """Made-up documents of two hosts: one repeats a menu, the other has each line once."""
    rows = []
    for i in range(60):
        own = " ".join(prose(70, i))
        rows.append((i, f"{own}\nHome | News | Page {i}\n", "menus"))
        rows.append((100 + i, f"{own}\nHome | News | Page {i}", "plain" if i < 15 else None))
    rows.append((200, "Home, news: page 7\n" * 60 + " ".join(prose(55, 99)), "menus"))  # mostly menu
    rows += [(201, "\n".join(" ".join(prose(60, 300 + i)) for i in range(2)), "plain")] * 40  # copies of one text
    return rows + [(300 + i, t, "menus") for i, t in enumerate(ODD)]


def test_boilerplate_of_a_host(spark):
    rows = menu_pages()
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, n_words string")
    found = {r["doc_id"]: r for r in line_quality.line_quality(table).collect()}
    count = defaultdict(set)
    for _, text, host in rows:
        for line in line_quality.normalised_lines(text or ""):
            count[host, line].add(text)
    for i, text, host in rows:
        often = {line for line in line_quality.normalised_lines(text or "") if line and len(count[host, line]) >= 20}
        lost = sum(len(a.split()) for a, b in zip((text or "").split("\n"), line_quality.normalised_lines(text or ""), strict=True) if b in often)
        assert found[i]["n_lost_words"] == lost
        assert found[i]["kept"] == (not found[i]["base_failed"] and 2 * lost <= found[i]["n_words"])
    assert found[0]["n_lost_words"] == 6 and found[0]["kept"] and found[201]["kept"] and found[201]["n_lost_words"] == 0
    assert found[300]["base_failed"] and found[300]["n_words"] == 0


def test_texts_without_boilerplate(spark):
    table = spark.createDataFrame([(*r, "x") for r in menu_pages()], "doc_id long, text string, source string, `a.key` string")
    left = line_quality.without_boilerplate(table)
    assert left.columns == table.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[0] == " ".join(prose(70, 0)) + "\n" and 200 not in texts
    assert texts[100].endswith("Page 0") and left.where("doc_id = 201").count() == 40


def test_mostly_boilerplate_is_rejected(spark):
    menu = "\n".join(" ".join(prose(20, 500 + i)) for i in range(3))
    rows = [(i, f"{menu}\n{' '.join(prose(50 if i else 70, i))}", "a") for i in range(30)]
    found = {r["doc_id"]: r["kept"] for r in line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: i == 0 for i in range(30)}


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_quality.line_quality(table).collect() == [] == line_quality.without_boilerplate(table).collect()
