"""Predicates with explicit three-valued (NULL) semantics.

SQL comparisons yield NULL when an operand is NULL and a filter drops such rows.
The reports depend on exactly which side a NULL falls on, so every helper here
states it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.rules import DEFAULT_RULES, Rules


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def code_filter(column: str | Column, value) -> Column:
    """Equality on a code with a literal of the column's own type; NULL fails."""
    return _c(column) == F.lit(value)


def flag_filter(flag: str | Column, wanted: bool, null_matches: bool = False) -> Column:
    """Test a nullable flag: ``IS wanted``, or ``IS wanted OR IS NULL``.

    The result is never NULL, so it can be pushed to the Parquet scan as is.
    """
    c = _c(flag)
    if null_matches:
        return ~c.eqNullSafe(not wanted)
    return c.eqNullSafe(wanted)


def list_filter(column: str | Column, values: Iterable, negate: bool = False) -> Column:
    """``IN`` / ``NOT IN`` over literals; a NULL value fails both."""
    c = _c(column)
    test = c.isin(list(values))
    return (c.isNotNull() & ~test) if negate else test


def milestone_filter(column: str | Column, reached: bool = True) -> Column:
    """Read a timestamp's presence as a state (settled, cleared, approved)."""
    c = _c(column)
    return c.isNotNull() if reached else c.isNull()


def text_filter(column: str | Column, text: str, negate: bool = False) -> Column:
    """Case-insensitive containment of literal text; a NULL column fails both ways."""
    c = _c(column)
    found = F.contains(F.lower(c), F.lit(text.lower()))
    return (c.isNotNull() & ~found) if negate else (c.isNotNull() & found)


def after(column: str | Column, moment: _dt.datetime) -> Column:
    """Strictly after a zone-less moment."""
    return _c(column) > F.lit(moment).cast("timestamp_ntz")


def lenient_member(rules: Rules = DEFAULT_RULES, is_active="is_active", status="status") -> Column:
    """Plan-value eligibility: active or unknown, and status unknown or not gone."""
    return flag_filter(is_active, True, null_matches=True) & (
        _c(status).isNull() | ~_c(status).isin(list(rules.excluded_member_statuses))
    )


def strict_member(rules: Rules = DEFAULT_RULES, is_active="is_active", status="status") -> Column:
    """Headcount eligibility: active, with a known status that is not gone."""
    return flag_filter(is_active, True) & list_filter(
        status, rules.excluded_member_statuses, negate=True
    )


def fee_service_match(
    service_name: str | Column, parent_service_name: str | Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Exact-name match of a (service, item) pair against the fee services.

    Names are compared with ``=``: percent signs are characters, case and spaces
    matter.  A NULL name does not match.
    """
    s = _c(service_name)
    p = _c(parent_service_name)
    return F.coalesce(
        s.isin(list(rules.fee_service_names)) | (p == F.lit(rules.fee_parent_service_name)),
        F.lit(False),
    )


def excludes_charge(charge_types: str | Column, charge_type: int) -> Column:
    """True when the charge list does not hold ``charge_type``.

    NULL elements and a NULL list count as holding nothing.
    """
    return ~F.coalesce(F.array_contains(_c(charge_types), charge_type), F.lit(False))
