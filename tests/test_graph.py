"""Related-fund families agree with a brute-force union-find."""

from __future__ import annotations

import re

from fundlens.operators.graph import related_fund_components
from fundlens.sources.catalog import Catalog
from tests.builders import table


def brute_force(funds: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for fund_id, text in funds:
        find(fund_id)
        for piece in (text or "").split(",") if text is not None else []:
            piece = piece.strip()
            if re.fullmatch(r"[+-]?[0-9]+", piece):
                union(fund_id, int(piece))
    groups: dict[int, list[int]] = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    smallest = {root: min(vs) for root, vs in groups.items()}
    return {f: (smallest[find(f)], len(groups[find(f)])) for f, _ in funds}


def test_components_on_built_rows(spark):
    funds = [
        (1, "1, 2 ,3"), (2, "1,2,3"), (3, None),
        (10, "11"), (11, None), (12, "11, x, 4.5, "), (13, "99"),  # 99 is not a fund
        (20, None), (30, " 31 "), (31, "32"), (32, "33"), (33, "34"), (34, None),
    ]
    df = table(spark, "funds", [{"fund_id": f, "related_funds": t, "franchise_id": 1, "plans": []} for f, t in funds])
    got = {r.fund_id: (r.component_id, r.component_size) for r in related_fund_components(df).collect()}
    assert got == brute_force(funds)


def test_components_on_sample(spark, sf001):
    funds = Catalog.parquet(spark, sf001).funds
    data = [(r.fund_id, r.related_funds) for r in funds.select("fund_id", "related_funds").collect()]
    got = {r.fund_id: (r.component_id, r.component_size) for r in related_fund_components(funds).collect()}
    assert got == brute_force(data)
