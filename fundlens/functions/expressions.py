"""Scalar expressions of the reports: ratios, rounding, labels and date math."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from fundlens.rules import (
    ADVANCE_LABEL,
    DEFAULT_RULES,
    FUND_STATUS_LABELS,
    LAST_INSTALMENT_LABEL,
    Rules,
)


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def fee_ratio(fee: str | Column, budget: str | Column, rounded: bool = False) -> Column:
    """Fee divided by budget; NULL when the budget is 0 or NULL.

    Unrounded, it is a double.  Rounded, it is the exact decimal quotient rounded
    to 2 places half away from zero, as ``decimal(18,2)``.
    """
    f, b = _c(fee), _c(budget)
    if rounded:
        return round_money(F.try_divide(f, F.when(b != 0, b)), DecimalType(18, 2))
    return F.when(b != 0, f.cast("double") / b.cast("double"))


def round_money(value: str | Column, as_type: DataType = DecimalType(28, 2)) -> Column:
    """Round to 2 places, ties away from zero (not banker's rounding)."""
    return F.round(_c(value), 2).cast(as_type)


def effective_contract_date(contract_at="contract_at", registered_at="registered_at") -> Column:
    """The earlier of contract and registration date, or whichever exists."""
    c, r = _c(contract_at), _c(registered_at)
    return F.when(c.isNull() | (c > r), r).otherwise(c)


def money_sum(value: str | Column, as_type: str = "decimal(28,2)") -> Column:
    """Exact sum of two-decimal money, returned as ``as_type``; NULL if all are NULL."""
    return F.sum(_c(value)).cast(as_type)


def zero_fill(value: str | Column) -> Column:
    """A missing amount or count becomes 0."""
    return F.coalesce(_c(value), F.lit(0))


def supplier_document(company_tax_id="company_tax_id", person_tax_id="person_tax_id") -> Column:
    """Company tax id if present (an empty string is present), else the personal one."""
    return F.coalesce(_c(company_tax_id), _c(person_tax_id))


def flag_label(flag: str | Column, yes: str, no: str, null_is: str) -> Column:
    """Boolean to display text, with NULL reading as ``null_is``."""
    c = _c(flag)
    return F.when(c.isNull(), F.lit(null_is)).when(c, F.lit(yes)).otherwise(F.lit(no))


def days_before_ball(ball_at="ball_at", cleared_at="cleared_at") -> Column:
    """Whole days from clearing to the ball, truncated toward zero; may be negative."""
    return F.timestamp_diff("DAY", _c(cleared_at), _c(ball_at)).cast("int")


def revenue_type(days: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Last instalment below the threshold; an advance otherwise, NULL included."""
    return F.when(_c(days) < rules.last_instalment_days, F.lit(LAST_INSTALMENT_LABEL)).otherwise(
        F.lit(ADVANCE_LABEL)
    )


def member_target(replanned="replanned_members", planned="planned_members") -> Column:
    """Replanned headcount unless it is 0 or NULL, else the contracted one."""
    r = _c(replanned)
    return F.when(r.isNull() | (r == 0), _c(planned)).otherwise(r).cast("int")


def status_label(status: str | Column = "status") -> Column:
    """Display text of fund status codes 1..14; NULL for anything else."""
    pairs = []
    for code, text in FUND_STATUS_LABELS.items():
        pairs += [F.lit(code), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), _c(status))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    n, d = _c(numerator), _c(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")
