"""Hand-computed cases for the NULL logic, priorities and exact matches of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens.functions import expressions as X
from fundlens.functions.predicates import fee_service_match
from fundlens.operators import fees, funds as fundops, ledger, members, payments
from fundlens.plans import reports
from tests.builders import catalog, money, table, ts


def _key(row):
    return tuple((v is None, v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_key)


def test_member_eligibility_truth_table(spark):
    combos = [(a, s) for a in (True, False, None) for s in (None, 1, 8, 13)]
    data = [{"member_id": i, "fund_id": 1, "is_active": a, "status": s, "joined_at": ts("2024-01-01")}
            for i, (a, s) in enumerate(combos)]
    out = {r.member_id: (r.lenient, r.strict) for r in members.eligible_members(table(spark, "members", data)).collect()}
    for i, (a, s) in enumerate(combos):
        lenient = (a is None or a) and (s is None or s not in (8, 13))
        strict = a is True and s is not None and s not in (8, 13)
        assert out[i] == (lenient, strict), (a, s)


def test_current_fee_goes_by_entry_existence(spark):
    data = [
        # fund 1: a replanned entry with no amount beats an initial amount
        {"fee_id": 1, "fund_id": 1, "fee_type": 6, "amount": money(100)},
        {"fee_id": 2, "fund_id": 1, "fee_type": 4, "amount": None},
        # fund 2: the largest replanned amount wins
        {"fee_id": 3, "fund_id": 2, "fee_type": 4, "amount": money(10)},
        {"fee_id": 4, "fund_id": 2, "fee_type": 4, "amount": money(30)},
        {"fee_id": 5, "fund_id": 2, "fee_type": 6, "amount": money(99)},
        # fund 3: only initial entries
        {"fee_id": 6, "fund_id": 3, "fee_type": 6, "amount": money(7)},
        {"fee_id": 7, "fund_id": 3, "fee_type": 6, "amount": money(8)},
        # fund 4: other types only, no row
        {"fee_id": 8, "fund_id": 4, "fee_type": 5, "amount": money(1)},
    ]
    df = table(spark, "fund_fees", [dict(r, created_at=ts("2024-01-01")) for r in data])
    assert rows(fees.current_fee(df), "fund_id", "current_fee") == [(1, None), (2, money(30)), (3, money(8))]
    assert rows(fees.fee_pivot(df), "fund_id", "initial_fee", "replanned_fee") == [
        (1, money(100), None), (2, money(99), money(30)), (3, money(8), None)]


def _projection_catalog(spark, fee_rows):
    fr = [{"franchise_id": 1, "franchise_name": "Unidade A", "category": "2"}]
    fund = {"fund_id": 10, "fund_name": "F", "franchise_id": 1, "budget": money(1000), "client_type": 15,
            "is_test": False, "is_advisory_only": False, "is_active": True, "status": 1,
            "contract_at": ts("2024-05-01"), "registered_at": ts("2024-03-01"),
            "plans": [(1, money(100)), (2, money(50))]}
    mem = [
        {"member_id": 1, "fund_id": 10, "plan_id": 1, "is_active": True, "status": 1, "joined_at": ts("2024-01-01")},
        {"member_id": 2, "fund_id": 10, "plan_id": 2, "is_active": None, "status": None, "joined_at": ts("2024-01-01")},
        {"member_id": 3, "fund_id": 10, "plan_id": 2, "is_active": False, "status": 1, "joined_at": ts("2024-01-01")},
        {"member_id": 4, "fund_id": 10, "plan_id": 9, "is_active": True, "status": 1, "joined_at": ts("2024-01-01")},
    ]
    ff = [dict(r, created_at=ts("2024-01-01")) for r in fee_rows]
    return catalog(spark, franchises=fr, funds=[fund], members=mem, fund_fees=ff)


def test_projection_repeats_equal_initial_fees(spark):
    cat = _projection_catalog(spark, [
        {"fee_id": 1, "fund_id": 10, "fee_type": 6, "amount": money(20)},
        {"fee_id": 2, "fund_id": 10, "fee_type": 6, "amount": money(20)},
        {"fee_id": 3, "fund_id": 10, "fee_type": 6, "amount": money(30)},
    ])
    out = rows(reports.portfolio_projection(cat), "initial_fee", "plan_value_total", "fee_ratio", "effective_contract_at")
    # eligible members 1 and 2 add 100 + 50; member 3 adds 0, member 4 has no plan row
    assert out == [(money(20), money(300), 0.02, ts("2024-03-01")), (money(30), money(150), 0.03, ts("2024-03-01"))]


def test_projection_without_fee_has_one_null_row(spark):
    cat = _projection_catalog(spark, [])
    assert rows(reports.portfolio_projection(cat), "initial_fee", "plan_value_total") == [(None, money(150))]


def test_transfer_directions_are_case_sensitive(spark):
    base = {"fund_id": 1, "account_type": "SPDX", "moved_at": ts("2024-01-01"), "loaded_at": ts("2024-01-01")}
    data = [dict(base, transfer_id=1, direction="CRED", amount=money(10)),
            dict(base, transfer_id=2, direction="cred", amount=money(3)),
            dict(base, transfer_id=3, direction="DEB", amount=money(2)),
            dict(base, transfer_id=4, direction=None, amount=money(100)),
            dict(base, transfer_id=5, direction="CRED", amount=money(1), account_type="spdx")]
    out = rows(ledger.transfer_totals(table(spark, "transfers", data)), "fund_id", "transfer_in", "transfer_out")
    assert out == [(1, money(10), money(5))]


def test_request_outflows_split_by_milestone(spark):
    base = {"fund_id": 1, "is_enabled": True, "account_type": "SPDX", "receivable_amount": money(10), "bank_fee": None}
    data = [dict(base, request_id=1, third_approved_at=ts("2024-01-01")),
            dict(base, request_id=2, cleared_at=ts("2024-01-02")),
            dict(base, request_id=3),
            dict(base, request_id=4, cleared_at=ts("2024-01-02"), is_enabled=None),
            dict(base, request_id=5, fund_id=None, cleared_at=ts("2024-01-02"), bank_fee=money(1))]
    out = rows(ledger.request_outflows(table(spark, "payment_requests", data)), "fund_id", "pending_outflow", "cleared_outflow")
    assert out == [(1, money(10), money(10)), (None, money(0), money(11))]


def test_fee_service_names_match_exactly(spark):
    names = ["FEE/CERIMONIAL - MC FRANQUIA %", "%%CERIMONIAL VIVA%%", "FEE/CERIMONIAL - MC FRANQUIA % ",
             "fee/cerimonial - mc franquia %", "CERIMONIAL VIVA", "FEE/CERIMONIAL - MC FRANQUIA X", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.m for r in df.select(fee_service_match(F.col("name"), F.lit(None).cast("string")).alias("m")).collect()]
    assert got == [True, True, False, False, False, False, False]
    parent = [r.m for r in df.select(fee_service_match(F.lit(None).cast("string"), F.col("name")).alias("m")).collect()]
    assert parent == [True, False, False, False, False, False, False]


def test_days_before_ball_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(ts("2024-04-01 12:00"), ts("2024-01-02 00:00")), (ts("2024-01-01 00:00"), ts("2024-01-02 12:00")),
         (None, ts("2024-01-01 00:00")), (ts("2024-06-01 00:00"), ts("2024-03-03 00:00"))],
        "ball_at timestamp_ntz, cleared_at timestamp_ntz")
    out = df.select(X.days_before_ball().alias("d")).withColumn("t", X.revenue_type("d")).collect()
    assert [(r.d, r.t) for r in out] == [(90, "ANTECIPAÇÃO"), (-1, "ULTIMA PARCELA"), (None, "ANTECIPAÇÃO"),
                                         (90, "ANTECIPAÇÃO")]


def test_fee_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(money(29), money(200)), (money(1), money(0)), (money(1), None), (money(1), money(8))],
                               "fee decimal(18,2), budget decimal(18,2)")
    got = [r.r for r in df.select(X.fee_ratio("fee", "budget", rounded=True).alias("r")).collect()]
    assert got == [money(0.15), None, None, money(0.13)]


def test_mirror_fund_is_recognised_by_exact_marker(spark):
    fr = [{"franchise_id": 1, "franchise_name": "U", "category": "2"},
          {"franchise_id": 2, "franchise_name": "V", "category": " 2"}]
    base = {"franchise_id": 1, "is_active": True, "is_advisory_only": False, "collection_portfolio": 2428,
            "is_test": False, "client_type": 15}
    data = [dict(base, fund_id=1, fund_name="Medicina - FUNDO ESPELHO", client_type=16, is_test=True),
            dict(base, fund_id=2, fund_name="Fundo Espélho", client_type=16),
            dict(base, fund_id=3, fund_name=None, is_test=None),
            dict(base, fund_id=4, fund_name="x"),
            dict(base, fund_id=5, fund_name="x", franchise_id=2),
            dict(base, fund_id=6, fund_name="x", collection_portfolio=1)]
    cat = catalog(spark, franchises=fr, funds=data)
    out = rows(fundops.actuals_scope_rows(cat.funds, cat.franchises), "fund_id", "is_mirror")
    assert out == [(1, True), (4, False)]


def test_request_lines_use_a_null_for_empty_lists(spark):
    reqs = [{"request_id": 1, "service_ids": [], "item_ids": [5, 5, 6]},
            {"request_id": 2, "service_ids": None, "item_ids": None},
            {"request_id": 3, "service_ids": [1, 2], "item_ids": [7]}]
    cat = [{"entry_id": 1, "kind": "service", "entry_name": "S1"},
           {"entry_id": 5, "kind": "item", "entry_name": "I5", "parent_service_id": 1}]
    out = rows(payments.request_lines(table(spark, "payment_requests", reqs), table(spark, "op_catalog", cat)),
               "request_id", "service_id", "item_id", "service_name", "item_name", "parent_service_name")
    assert out == sorted([
        (1, None, 5, None, "I5", "S1"), (1, None, 6, None, None, None), (2, None, None, None, None, None),
        (3, 1, 7, "S1", None, None), (3, 2, 7, None, None, None)], key=_key)


def test_fee_service_requests_counts_matching_pairs(spark):
    reqs = [{"request_id": 1, "service_ids": [1, 2], "item_ids": [5, 6, 7]},
            {"request_id": 2, "service_ids": [2], "item_ids": [6]}]
    cat = [{"entry_id": 1, "kind": "service", "entry_name": "FEE/CERIMONIAL - MC FRANQUIA %"},
           {"entry_id": 2, "kind": "service", "entry_name": "Outro"},
           {"entry_id": 5, "kind": "item", "entry_name": "I5", "parent_service_id": 1},
           {"entry_id": 6, "kind": "item", "entry_name": "I6", "parent_service_id": 2}]
    out = rows(payments.fee_service_requests(table(spark, "payment_requests", reqs), table(spark, "op_catalog", cat)),
               "request_id", "matching_pairs")
    # request 1: service 1 with 3 items, plus service 2 with item 5 whose parent matches
    assert out == [(1, 4)]


def test_labels_of_own_unit_and_own_account(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    unit = [r.x for r in df.select(X.flag_label("f", "Sim", "Não", null_is="Sim").alias("x")).collect()]
    account = [r.x for r in df.select(X.flag_label("f", "SIM", "NÃO", null_is="NÃO").alias("x")).collect()]
    assert unit == ["Sim", "Não", "Sim"] and account == ["SIM", "NÃO", "NÃO"]


def test_member_target_and_status_label(spark):
    df = spark.createDataFrame([(0, 30, 1), (None, 30, 14), (12, 30, 15), (5, None, None)],
                               "replanned_members int, planned_members int, status int")
    out = df.select(X.member_target().alias("t"), X.status_label().alias("s")).collect()
    assert [(r.t, r.s) for r in out] == [(30, "Não mapeado"), (30, "Pendente"), (12, None), (5, None)]


def test_profile_metrics_only_for_metric_scope(spark):
    fr = [{"franchise_id": 1, "franchise_name": "U", "category": "2"}]
    base = {"franchise_id": 1, "is_active": True, "plans": [(1, money(10))], "planned_members": 3}
    funds_rows = [dict(base, fund_id=1, client_type=15, is_test=None),
                  dict(base, fund_id=2, client_type=17, is_test=False),
                  dict(base, fund_id=3, client_type=15, is_test=False)]
    mem = [{"member_id": 1, "fund_id": 1, "plan_id": 1, "is_active": True, "status": 1, "joined_at": ts("2024-01-01")},
           {"member_id": 2, "fund_id": 2, "plan_id": 1, "is_active": True, "status": 1, "joined_at": ts("2024-01-01")}]
    ev = [{"event_id": 1, "fund_id": 1, "is_main": True, "event_name": "Baile", "event_at": ts("2025-01-01"),
           "member_ids": [1, 1, 2]},
          {"event_id": 2, "fund_id": 2, "is_main": True, "event_name": "Baile", "event_at": ts("2025-01-01"),
           "member_ids": [2]}]
    fee = [{"fee_id": 1, "fund_id": 2, "fee_type": 6, "amount": money(5), "created_at": ts("2024-01-01")}]
    cat = catalog(spark, franchises=fr, funds=funds_rows, members=mem, contracted_events=ev, fund_fees=fee)
    out = rows(reports.fund_profile(cat), "fund_id", "main_event_members", "plan_value_total", "initial_fee")
    # fund 3 has no members: one empty member, value NULL, shown as 0
    assert out == [(1, 1, money(10), money(0)), (2, 0, money(0), money(5)), (3, 0, money(0), money(0))]
    active = members.plan_value_active(cat.members, cat.funds, fundops.metric_scope_funds(cat.funds, cat.franchises))
    assert rows(active, "fund_id", "plan_value_total") == [(1, money(10)), (3, None)]


def test_page_arguments_are_checked(spark, tiny):
    from fundlens import jobs
    with pytest.raises(ValueError):
        jobs.fund_profile_page(spark, tiny, limit=-1)
    with pytest.raises(ValueError):
        jobs.fund_profile_page(spark, tiny, offset=-5)
    assert jobs.fund_profile_page(spark, tiny, limit=0).count() == 0


def test_member_plan_join_inner_and_left(spark):
    fund_rows = [{"fund_id": 1, "franchise_id": 1, "plans": [(1, money(10)), (2, None)]}]
    mem = [{"member_id": i, "fund_id": 1, "plan_id": p, "joined_at": ts("2024-01-01")} for i, p in ((1, 1), (2, 2), (3, 9))]
    funds_df, members_df = table(spark, "funds", fund_rows), table(spark, "members", mem)
    inner = rows(members.member_plan_join(members_df, funds_df), "member_id", "plan_value")
    left = rows(members.member_plan_join(members_df, funds_df, "left"), "member_id", "plan_value")
    assert inner == [(1, money(10)), (2, None)]
    assert left == [(1, money(10)), (2, None), (3, None)]


def test_money_sum_is_exact_for_large_totals(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(1, money(0.1)), (1, money(0.2)), (1, money(-0.3)), (1, money(1234567.89)), (2, None), (3, money(0.01))],
        "k int, v decimal(18,2)",
    )
    out = {r.k: r.s for r in df.groupBy("k").agg(X.money_sum("v").alias("s")).collect()}
    assert out == {1: Decimal("1234567.89"), 2: None, 3: Decimal("0.01")}
    assert df.groupBy("k").agg(X.money_sum("v").alias("s")).schema["s"].dataType.simpleString() == "decimal(28,2)"
    big = spark.createDataFrame([(Decimal("9999999999999999.99"),)] * 1000, "v decimal(18,2)")
    assert big.agg(X.money_sum("v")).first()[0] == Decimal("9999999999999999990.00")
