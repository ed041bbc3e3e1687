"""Exact and approximate column profiling for tables of any schema, with HTML reports."""
