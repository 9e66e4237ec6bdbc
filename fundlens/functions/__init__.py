"""Column-level building blocks: predicates and scalar expressions.

All of them are native Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""
