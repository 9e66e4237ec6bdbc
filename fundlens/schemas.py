"""Declared schemas of the operational tables.

Money is ``decimal(18,2)`` so that sums are exact and independent of row order;
times are ``timestamp_ntz`` so that results never depend on the session time zone;
identifiers are ``bigint``.  The first column of each table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
ID = LongType()
TIME = TimestampNTZType()
TEXT = StringType()
INT = IntegerType()
FLAG = BooleanType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLAN = StructType([StructField("plan_id", ID, True), StructField("plan_value", MONEY, True)])

SCHEMAS: dict[str, StructType] = {
    "franchises": _schema(
        ("franchise_id", ID),
        ("franchise_name", TEXT),
        ("category", TEXT),
        ("franchise_tax_id", TEXT),
    ),
    "funds": _schema(
        ("fund_id", ID),
        ("fund_name", TEXT),
        ("franchise_id", ID),
        ("budget", MONEY),
        ("contract_at", TIME),
        ("registered_at", TIME),
        ("ball_at", TIME),
        ("client_type", INT),
        ("is_test", FLAG),
        ("is_advisory_only", FLAG),
        ("is_active", FLAG),
        ("status", INT),
        ("collection_portfolio", INT),
        ("replanned_members", INT),
        ("planned_members", INT),
        ("wants_own_account", FLAG),
        ("group_id", ID),
        ("related_funds", TEXT),
        ("plans", ArrayType(PLAN, True)),
    ),
    "fund_fees": _schema(
        ("fee_id", ID),
        ("fund_id", ID),
        ("fee_type", INT),
        ("amount", MONEY),
        ("created_at", TIME),
    ),
    "members": _schema(
        ("member_id", ID),
        ("fund_id", ID),
        ("plan_id", ID),
        ("is_active", FLAG),
        ("status", INT),
        ("joined_at", TIME),
    ),
    "bills": _schema(
        ("bill_id", ID),
        ("fund_id", ID),
        ("member_id", ID),
        ("is_active", FLAG),
        ("original_due_at", TIME),
        ("account_type", TEXT),
        ("paid_amount", MONEY),
        ("settled_at", TIME),
        ("charge_types", ArrayType(INT, True)),
    ),
    "bank_fees": _schema(
        ("bill_id", ID),
        ("fund_id", ID),
        ("amount", MONEY),
        ("charged_at", TIME),
    ),
    "transfers": _schema(
        ("transfer_id", ID),
        ("fund_id", ID),
        ("direction", TEXT),
        ("amount", MONEY),
        ("account_type", TEXT),
        ("moved_at", TIME),
        ("loaded_at", TIME),
    ),
    "suppliers": _schema(
        ("supplier_id", ID),
        ("supplier_name", TEXT),
        ("supplier_type", TEXT),
        ("company_tax_id", TEXT),
        ("person_tax_id", TEXT),
        ("is_own_unit", FLAG),
        ("classification", TEXT),
        ("franchise_id", ID),
        ("category_id", ID),
        ("category_name", TEXT),
        ("is_enabled", FLAG),
    ),
    "payees": _schema(
        ("payee_id", ID),
        ("supplier_id", ID),
        ("payee_name", TEXT),
    ),
    "payment_requests": _schema(
        ("request_id", ID),
        ("fund_id", ID),
        ("supplier_id", ID),
        ("payee_ref", ID),
        ("is_enabled", FLAG),
        ("account_type", TEXT),
        ("receivable_amount", MONEY),
        ("bank_fee", MONEY),
        ("payable_amount", MONEY),
        ("second_approved_at", TIME),
        ("third_approved_at", TIME),
        ("cleared_at", TIME),
        ("is_new_registration", FLAG),
        ("description", TEXT),
        ("service_ids", ArrayType(ID, True)),
        ("item_ids", ArrayType(ID, True)),
    ),
    "op_catalog": _schema(
        ("entry_id", ID),
        ("kind", TEXT),
        ("entry_name", TEXT),
        ("parent_service_id", ID),
    ),
    "contracted_events": _schema(
        ("event_id", ID),
        ("fund_id", ID),
        ("event_name", TEXT),
        ("is_main", FLAG),
        ("event_at", TIME),
        ("member_ids", ArrayType(ID, True)),
    ),
    "bill_amounts": _schema(("bill_id", ID), ("billed_amount", MONEY)),
    "member_status_changes": _schema(("change_id", ID), ("member_id", ID), ("status", INT), ("changed_at", TIME)),
    "fund_status_changes": _schema(("change_id", ID), ("fund_id", ID), ("status", INT), ("changed_at", TIME)),
}

#: Billed amounts and status histories, which analyses read but the operational snapshot lacks.
HISTORY_TABLES: tuple[str, ...] = ("bill_amounts", "member_status_changes", "fund_status_changes")

#: Tables of the operational snapshot.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in HISTORY_TABLES)


def key_column(table: str) -> str:
    """The key (first) column of a table."""
    return SCHEMAS[table].fields[0].name
