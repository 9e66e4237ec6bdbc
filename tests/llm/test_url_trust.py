"""URL rules by hand, and trust against PageRank on a matrix.  All hosts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from fundlens.llm.url_trust import DAMPING, host_trust, judge, page_links


def test_rules_and_url_parts(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://a.example.com/de/?q": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://b.org/fr/http://c.net/": ("b.org", "/fr/http://c.net/", "org/fr/", "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://h.net?u=/en/": ("h.net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(cases)], "page_id long, url string, html string, rule string")
    links = page_links(pages)
    got = {r["page_id"]: tuple(r)[1:5] for r in judge(pages, links).collect()}
    wanted = list(cases.values())
    assert {i: g[:3] for i, g in got.items()} == {i: w[:3] for i, w in enumerate(wanted)}
    assert all(got[i][3] == w[3] for i, w in enumerate(wanted) if w[2])
    assert judge(pages.limit(0), links.limit(0)).count() == 0


def test_links_spread_trust_and_distrust(spark):
    urls = ["http://good.org/fr/", "http://bad.net/", "http://liked.com/", "http://shady.com/"]
    html = [f'<a class=x href="{urls[2]}">', "", "", f"<A HREF={urls[1]}>"]
    pages = spark.createDataFrame(list(zip(range(4), urls, html, strict=True)), "page_id long, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in judge(pages, page_links(pages)).collect()} == {0: "allow", 1: "block", 2: "allow", 3: "block"}


def test_trust_equals_rank_by_matrix(spark):
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 3, (12, 12)) * (rng.random((12, 12)) < 0.4)
    np.fill_diagonal(counts, 0)
    rows = [(f"http://h{i}/", f"http://h{j}/") for i in range(12) for j in range(12) for _ in range(counts[i, j])]
    seeds = spark.createDataFrame([("h0", 2, 0), ("h1", 1, 0), ("h2", 0, 3)], "host string, trust long, distrust long")
    got = {r["host"]: r for r in host_trust(seeds, spark.createDataFrame(rows, "source string, target string")).collect()}
    for kind, links, start in (("trust", counts, {0: 2 / 3, 1: 1 / 3}), ("distrust", counts.T, {2: 1.0})):
        first = np.array([start.get(i, 0.0) for i in range(12)])
        shares, rank = links / np.maximum(1, links.sum(1, keepdims=True)), first
        for _ in range(200):
            rank = DAMPING * rank @ shares + (1 - DAMPING) * first
        for i in range(12):
            assert (got[f"h{i}"][kind] if f"h{i}" in got else 0) == pytest.approx(rank[i], abs=1e-5)


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"http://h{i}/", f"http://h{i + 1}/") for i in range(15)], "source string, target string")
    seeds = spark.createDataFrame([("h0", 1, 0), ("h15", 0, 1)], "host string, trust long, distrust long")
    got = {r["host"]: r for r in host_trust(seeds, links).collect()}
    for i in range(16):
        assert got[f"h{i}"]["trust"] == pytest.approx((1 - DAMPING) * DAMPING**i)
        assert got[f"h{i}"]["distrust"] == pytest.approx((1 - DAMPING) * DAMPING ** (15 - i))
