"""The actuals and fee payment reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from fundlens.plans import reports
from tests.builders import catalog, money, ts

FRANCHISES = [{"franchise_id": 1, "franchise_name": "Unidade A", "category": "2"}]


def _fund(number, **more):
    return {"fund_id": number, "fund_name": f"F{number}", "franchise_id": 1, "budget": money(1000), "client_type": 15,
            "is_test": False, "is_advisory_only": False, "is_active": True, "status": 5, "collection_portfolio": 2428,
            "ball_at": ts("2026-05-01"), "plans": [], **more}


def test_actuals_ledgers(spark):
    def bill(number, paid, **more):
        return {"bill_id": number, "fund_id": 10, "is_active": True, "account_type": "SPDX", "paid_amount": money(paid),
                "original_due_at": ts("2025-01-10"), "settled_at": ts("2025-01-09"), "charge_types": [], **more}

    def request(number, amount, **more):
        return {"request_id": number, "fund_id": 10, "is_enabled": True, "account_type": "SPDX",
                "receivable_amount": money(amount), **more}

    def fee(bill_id, fund, amount):
        return {"bill_id": bill_id, "fund_id": fund, "amount": money(amount), "charged_at": ts("2025-01-09")}

    def transfer(number, direction, amount):
        return {"transfer_id": number, "fund_id": 10, "direction": direction, "amount": money(amount), "account_type": "SPDX",
                "moved_at": ts("2025-02-01"), "loaded_at": ts("2025-02-01")}

    cat = catalog(
        spark,
        franchises=FRANCHISES,
        funds=[_fund(10), _fund(11), _fund(12), _fund(13, client_type=16)],
        fund_fees=[{"fee_id": f, "fund_id": f, "fee_type": kind, "amount": money(100), "created_at": ts("2024-01-01")}
                   for f, kind in ((10, 6), (11, 4), (12, 5), (13, 6))],  # fund 12 has no fee of the types that count
        bills=[
            bill(1, 500),
            bill(2, 70, charge_types=[3, 12]),  # an excluded charge: no receipt, but its bank fee counts
            bill(3, 30, charge_types=[3]),
            bill(4, 999, account_type="OTHER"),
            bill(5, 999, settled_at=None),
            bill(6, 999, is_active=None),
        ],
        bank_fees=[
            fee(1, 10, 1), fee(1, 10, 1),  # repeated rows count twice
            fee(1, 11, 3),  # booked to another fund than its bill's
            fee(2, 10, 2),
            fee(4, 10, 50),
        ],
        transfers=[transfer(1, "CRED", 40), transfer(1, "CRED", 40), transfer(2, "cred", 5), transfer(3, None, 999)],
        payment_requests=[
            request(1, 20, bank_fee=money(1), third_approved_at=ts("2025-03-01")),
            request(2, 10, cleared_at=ts("2025-03-01")),
            request(3, 999),
            request(4, 999, is_enabled=False, cleared_at=ts("2025-03-01")),
        ],
    )
    out = reports.portfolio_actuals(cat).collect()
    got = {r.fund_id: (r.fee_ratio, r.total_credit, r.total_debit, r.projected_balance) for r in out}
    # fund 10: 500 + 30 + 2 * 40 in; 21 + 10 + (1 + 1 + 2) + 5 out
    assert got == {10: (money("0.1"), 610, 40, 570), 11: (money("0.1"), 0, 3, -3)}


def test_fee_payment_rows(spark):
    def request(number, **more):
        return {"request_id": number, "fund_id": 10, "supplier_id": 5, "payee_ref": 9, "payable_amount": money(80),
                "second_approved_at": ts("2026-03-15T00:00:01"), "is_new_registration": True, "description": "baile",
                "cleared_at": ts("2026-04-01"), "service_ids": [100, 100], "item_ids": [201], **more}

    def entry(number, kind, name, parent=None):
        return {"entry_id": number, "kind": kind, "entry_name": name, "parent_service_id": parent}

    cat = catalog(
        spark,
        franchises=FRANCHISES,
        funds=[_fund(10)],
        suppliers=[{"supplier_id": s, "supplier_name": f"S{s}", "person_tax_id": "P", "franchise_id": 1, "is_enabled": s == 5}
                   for s in (5, 6)],
        payees=[{"payee_id": p, "supplier_id": 9, "payee_name": f"P{p}"} for p in (1, 2)],
        op_catalog=[
            entry(100, "service", "%%CERIMONIAL VIVA%%"),
            entry(101, "service", "FEE/CERIMONIAL - MC FRANQUIA %"),
            entry(102, "service", "FEE/CERIMONIAL - MC FRANQUIA 10%"),
            entry(200, "item", "Assessoria", 101),
            entry(201, "item", "Festa", 102),
        ],
        payment_requests=[
            request(1), request(1),  # repeated rows are listed once, with both payees
            request(2, second_approved_at=ts("2026-03-15")),  # midnight at the cutoff is too early
            request(3, description=None),
            request(4, description="com MARGEM"),
            request(5, description="", service_ids=[102], item_ids=[200], payee_ref=None, cleared_at=None),
            request(6, service_ids=[102]),  # the percent sign is not a wildcard
            request(7, supplier_id=6),
        ],
    )
    out = reports.fee_payments(cat).collect()
    got = sorted((r.request_id, r.payee_name or "", r.service_name, r.item_name, r.revenue_type) for r in out)
    assert got == [
        (1, "P1", "%%CERIMONIAL VIVA%%", "Festa", "ULTIMA PARCELA"),
        (1, "P2", "%%CERIMONIAL VIVA%%", "Festa", "ULTIMA PARCELA"),
        (5, "", "FEE/CERIMONIAL - MC FRANQUIA 10%", "Assessoria", "ANTECIPAÇÃO"),
    ]
    assert {(r.supplier_document, r.own_unit_label, r.payable_amount) for r in out} == {("P", "Sim", money(80))}
