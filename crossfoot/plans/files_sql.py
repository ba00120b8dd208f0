"""Equivalent DuckDB queries for the jobs in :mod:`crossfoot.plans.files` that need no file parsing."""

LEDGER_CSV_EXPORT = """
SELECT * REPLACE (
    nullif(origin, '') AS origin, nullif(currency_label, '') AS currency_label, nullif(memo, '') AS memo)
FROM ledger_entries
"""
