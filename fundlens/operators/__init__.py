"""Relational operators of the event-fund domain: scopes, joins and aggregates.

Each function maps DataFrames to a DataFrame and is lazy; nothing here runs a
Spark job.  Per-fund aggregates are computed before they are joined to funds, so
that large fact tables are reduced to fund grain before any join.
"""
