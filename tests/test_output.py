"""Paging, JSON export round trips and stored-table refresh."""

from __future__ import annotations

import tempfile

import pytest

from fundlens import jobs
from fundlens.plans import reports


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pages_concatenate_to_the_sorted_report(spark, sf001):
    for name in reports.REPORTS:
        page_job = getattr(jobs, f"{name}_page")
        full = [tuple(r) for r in page_job(spark, sf001, limit=100_000).collect()]
        size = max(1, len(full) // 3 + 1)
        pages = []
        for offset in range(0, len(full) + size, size):
            pages += [tuple(r) for r in page_job(spark, sf001, limit=size, offset=offset).collect()]
        assert pages == full, name
        assert len(full) == getattr(jobs, name)(spark, sf001).count()
