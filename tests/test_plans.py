"""Physical-plan properties of the jobs over stored tables.

No job evaluates Python row by row or builds a cartesian product; report filters
reach the Parquet scans; results do not depend on how the inputs are partitioned.
"""

from __future__ import annotations

import inspect

import pytest

from fundlens import jobs
from fundlens.plans import reports
from fundlens.schemas import TABLE_NAMES
from fundlens.sources.catalog import Catalog

LAZY_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "fundlens.jobs"
    and not name.startswith("_")
    and name
    not in {
        # these run Spark jobs while they are built (they store data or iterate)
        "table_ingest", "transfer_feed_ingest", "transfer_balance_stream", "daily_transfer_totals_stream",
        "report_json_export", "report_tables_refresh", "related_fund_components",
        "rescission_risk_model", "late_settlement_model",
    }
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_report_filters_reach_the_scan(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "PushedFilters: [" in plan
    assert "EqualTo(category,2)" in plan


def test_repartitioned_inputs_give_the_same_reports(spark, tiny):
    base = Catalog.parquet(spark, tiny)
    shuffled = Catalog.from_frames(spark, {n: base.table(n).repartition(7) for n in TABLE_NAMES})
    for name, build in reports.REPORTS.items():
        a, b = build(base), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
