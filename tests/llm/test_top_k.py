"""Exact search against all inner products."""

from __future__ import annotations

import numpy as np

from fundlens.llm import top_k


def test_equals_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12))
    vectors[300:600] = vectors[300]  # one vector that a third of the rows repeat
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), rows[5]]
    monkeypatch.setattr(top_k, "SHARD", 200)
    monkeypatch.setattr(top_k, "QUERIES", 40)
    table = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_k.top_k(table.where("vec_id % 10 = 0"), table, 7).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in top_k.top_k(table, table.limit(0)).collect()] == []
    assert sorted(tuple(r) for r in top_k.top_k(table, table).collect()) == [(1, 1, 2, 11), (2, 1, 1, 11)]
