"""Small random operational tables with the awkward cases the reports must handle.

Made-up rows for tests: NULL flags and codes, repeated fee amounts, replayed
transfers, look-alike fee service names, dangling ids and empty lists.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from fundlens.schemas import SCHEMAS

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<struct<plan_id:bigint,plan_value:decimal(18,2)>>": pa.list_(
        pa.struct([("plan_id", pa.int64()), ("plan_value", pa.decimal128(18, 2))])
    ),
}

SERVICE_NAMES = [
    "FEE/CERIMONIAL - MC FRANQUIA %",
    "%%CERIMONIAL VIVA%%",
    "FEE/CERIMONIAL - MC FRANQUIA % ",
    "fee/cerimonial - mc franquia %",
    "CERIMONIAL VIVA",
    "Buffet",
]


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in SCHEMAS[name].fields])


class Maker:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def maybe(self, value, p_null: float = 0.15):
        return None if self.r.random() < p_null else value

    def flag(self, p_true: float = 0.6):
        return self.maybe(self.r.random() < p_true)

    def money(self, hi: int = 1000, p_null: float = 0.1):
        return self.maybe(Decimal(self.r.randint(0, hi * 100)) / 100, p_null)

    def time(self, p_null: float = 0.0):
        base = dt.datetime(2025, 6, 1)
        return self.maybe(base + dt.timedelta(seconds=self.r.randint(-40_000_000, 40_000_000)), p_null)

    def pick(self, values, p_null: float = 0.1):
        return self.maybe(self.r.choice(values), p_null)


def make_tables(seed: int) -> dict[str, list[dict]]:
    m = Maker(seed)
    r = m.r
    franchises = [
        {"franchise_id": i, "franchise_name": f"Unidade {i}", "category": "2" if i == 1 else r.choice(["2", " 2", "1", None]),
         "franchise_tax_id": m.maybe(f"FR-{i}")}
        for i in range(1, 5)
    ]
    fund_ids = list(range(1, 13))
    funds = []
    for f in fund_ids:
        clean = f <= 6
        plans = [(p, m.money(500, 0.2)) for p in r.sample(range(1, 6), r.randint(2 if clean else 0, 3))]
        group = r.choice([None, 1, 2])
        row = {
            "fund_id": f, "fund_name": r.choice(["Fundo A", "Medicina fundo espelho", "FUNDO ESPELHO x", "Fundo Espélho", None]),
            "franchise_id": r.choice([1, 2, 3, 4, 9]), "budget": r.choice([Decimal("0.00"), None, Decimal("1000.00"), Decimal("333.33")]),
            "contract_at": m.time(0.3), "registered_at": m.time(0.2), "ball_at": m.time(0.2),
            "client_type": m.pick([14, 15, 16, 17]), "is_test": m.flag(0.2), "is_advisory_only": m.flag(0.2),
            "is_active": m.flag(0.8), "status": m.pick(list(range(1, 15))),
            "collection_portfolio": m.pick([2428, 2574, 2248, 2485, 1]), "replanned_members": m.pick([0, 5, 12]),
            "planned_members": m.pick([0, 10, 20]), "wants_own_account": m.flag(), "group_id": group,
            "related_funds": None if group is None else ",".join(str(x) for x in r.sample(fund_ids + [99], 3)),
            "plans": plans,
        }
        if clean:
            # a fund that passes the report scopes, apart from an occasional NULL
            row.update(franchise_id=1, client_type=r.choice([15, 15, 17]), is_test=m.maybe(False, 0.1),
                       is_advisory_only=False, is_active=True, status=r.randint(1, 9),
                       collection_portfolio=r.choice([2428, 2574]), ball_at=m.time(0.1))
        funds.append(row)
    members = [
        {"member_id": i, "fund_id": m.pick(fund_ids[:6] * 2 + fund_ids, 0.05), "plan_id": m.pick([1, 2, 3, 4, 5, 7], 0.1),
         "is_active": m.flag(0.7), "status": m.pick([1, 2, 2, 3, 8, 9, 11, 13, 15], 0.15), "joined_at": m.time()}
        for i in range(1, 80)
    ]
    fees = []
    for i in range(1, 40):
        fees.append({"fee_id": i, "fund_id": r.choice(fund_ids), "fee_type": r.choice([4, 6, 6, 5, 7]),
                     "amount": r.choice([Decimal("50.00"), Decimal("75.50"), None, m.money(100, 0)]), "created_at": m.time()})
    bills = []
    for i in range(1, 120):
        due = m.time()
        # fund 6 never gets a bill, so some in-scope fund lacks a first due date
        bills.append({"bill_id": i, "fund_id": r.choice([f for f in fund_ids if f != 6] + [50]), "member_id": m.pick(list(range(1, 90)), 0.1),
                      "is_active": m.flag(0.8), "original_due_at": due,
                      "account_type": m.pick(["SPDX", "SPDX", "OTHER", "CP", "spdx", "SPDX "], 0.1),
                      "paid_amount": m.money(300), "settled_at": m.maybe(due + dt.timedelta(days=r.randint(-10, 40)), 0.4),
                      "charge_types": r.sample([1, 3, 12, 5], r.randint(0, 2))})
    bank_fees = [{"bill_id": r.randint(1, 130), "fund_id": r.choice(fund_ids), "amount": m.money(10, 0), "charged_at": m.time()}
                 for _ in range(60)]
    bank_fees += bank_fees[:8]
    transfers = []
    for i in range(1, 150):
        moved = m.time()
        transfers.append({"transfer_id": i, "fund_id": r.choice([1, 1, 1] + fund_ids), "direction": m.pick(["CRED", "DEB", "ESTORNO", "cred"]),
                          "amount": m.money(500, 0.05), "account_type": r.choice(["SPDX", "SPDX", "OTHER", "CP"]),
                          "moved_at": moved, "loaded_at": moved + dt.timedelta(hours=r.choice([1, 5, 30, 70, 200, 1000]))})
    transfers += [dict(t) for t in r.sample(transfers, 12)]
    catalog = [{"entry_id": i, "kind": "service", "entry_name": name, "parent_service_id": None} for i, name in enumerate(SERVICE_NAMES, 1)]
    catalog += [{"entry_id": 100 + i, "kind": "item", "entry_name": f"Item {i}", "parent_service_id": m.pick([1, 2, 3, 6, 77], 0.2)}
                for i in range(10)]
    suppliers = [{"supplier_id": i, "supplier_name": f"Fornecedor {i}", "supplier_type": m.pick(["PJ", "PF"]),
                  "company_tax_id": m.pick(["", "CO-1"], 0.5), "person_tax_id": m.maybe("PE-1"), "is_own_unit": m.flag(),
                  "classification": "OUTROS", "franchise_id": 1 if i <= 3 else m.pick([1, 2, 3, 4]), "category_id": 1,
                  "category_name": r.choice(["Cerimonial", ""]), "is_enabled": True if i <= 3 else m.flag(0.8)}
                 for i in range(1, 8)]
    payees = [{"payee_id": 200 + i, "supplier_id": r.randint(1, 8), "payee_name": f"Conta {i}"} for i in range(10)]
    requests = []
    for i in range(1, 70):
        requests.append({
            "request_id": i, "fund_id": m.pick(fund_ids + [60], 0.1), "supplier_id": m.pick(list(range(1, 9)), 0.05),
            "payee_ref": m.pick(list(range(1, 9)) + [205], 0.2), "is_enabled": m.flag(0.8),
            "account_type": m.pick(["SPDX", "OTHER", "spdx"], 0.1), "receivable_amount": m.money(), "bank_fee": m.money(5, 0.3),
            "payable_amount": m.money(),
            "second_approved_at": r.choice([dt.datetime(2026, 3, 15), dt.datetime(2026, 3, 15, 0, 0, 1), dt.datetime(2026, 1, 1),
                                            None, dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)]),
            "third_approved_at": m.time(0.4), "cleared_at": m.time(0.4), "is_new_registration": m.flag(0.8),
            "description": r.choice(["Pagamento", "MARGEM extra", "sem margem", "", "  Fee", None]),
            "service_ids": r.choice([None, [], r.sample([1, 2, 3, 4, 5, 6, 40], 2), [1], [2, 6]]),
            "item_ids": r.choice([None, [], r.sample(list(range(100, 110)) + [-1], 2)]),
        })
    events = []
    for i in range(1, 20):
        fund = r.choice(fund_ids)
        own = [row["member_id"] for row in members if row["fund_id"] == fund]
        ids = r.choices(own, k=min(len(own), r.randint(0, 6))) + r.choices(range(1, 90), k=r.randint(0, 3))
        events.append({"event_id": i, "fund_id": fund, "event_name": "Baile", "is_main": m.flag(0.7), "event_at": m.time(),
                       "member_ids": None if r.random() < 0.1 else ids})
    amounts = [{"bill_id": b["bill_id"], "billed_amount": m.money(300)} for b in bills if r.random() < 0.9]
    changes = {"member_id": range(1, 90), "fund_id": range(1, 16)}
    histories = {
        key: [{"change_id": i, key: r.choice(ids), "status": m.pick(list(range(1, 16))),
               # few distinct times, some at the very start of a month, so that entries tie
               "changed_at": r.choice([m.time(), dt.datetime(2025, r.randint(1, 12), 1)])} for i in range(200)]
        for key, ids in changes.items()
    }
    return {
        "bill_amounts": amounts, "member_status_changes": histories["member_id"], "fund_status_changes": histories["fund_id"],
        "franchises": franchises, "funds": funds, "fund_fees": fees, "members": members, "bills": bills,
        "bank_fees": bank_fees, "transfers": transfers, "suppliers": suppliers, "payees": payees,
        "payment_requests": requests, "op_catalog": catalog, "contracted_events": events,
    }


def write_tables(folder: str, seed: int) -> None:
    for name, rows in make_tables(seed).items():
        schema = arrow_schema(name)
        cols = {f.name: [row.get(f.name) for row in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")
