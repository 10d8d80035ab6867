"""Runnable jobs: each reads a folder of tables, applies the operators and
returns (and where needed writes) its result."""
