"""Stages of the corpus pipeline over small made-up documents with repeated rows and ids."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t)) for i, t in rows], COLUMNS)


def test_one_row_of_each_class_stays(spark):
    a, b, c = (" ".join(prose(120, i)) for i in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a + " end"), (3, c), (None, c), (4, None), (5, "")]
    kept = corpus_pipeline.remove_near_duplicates(spark, docs(spark, rows), "")
    assert kept.columns == docs(spark, []).columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 5 and {None, "", b, c} < set(texts) and sum(t in (a, a + " end") for t in texts if t) == 1


def test_run_keeps_clean_documents(spark, tiny):
    source = spark.read.parquet(f"{tiny}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny)
    assert out.columns == ["doc_id", "ids", "n_tokens"]
    ids = [r["doc_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) and 0.5 * source.count() < len(ids) < source.count()


def test_stages_keep_columns_and_odd_texts(spark, tiny):
    table = docs(spark, enumerate(ODD))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, tiny)
        assert result.columns == table.columns, name
        assert {r["text"] for r in result.collect()} >= {None, "", "word"}, name
