"""Filter the unioned feed rows to exports and apply the sign convention for sales and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from crossfoot.functions.jalali import is_since_year
from crossfoot.sources.feeds import AFFILIATE, DASHBOARD, DIRECT, LEDGER

# Source system codes: the sale type for exports, the invoice types for sales and returns,
# and the origin of the ledger's own exports. Its other origins duplicate rows from other feeds.
EXPORT = 2
SALE = 2
RETURN = 3
LEDGER_ORIGIN = "JameMali"

_HAS_INVOICE_TYPES = f"feed IN ('{DIRECT}', '{AFFILIATE}', '{DASHBOARD}')"
# Tables without invoice types store returns as negative amounts, so all their rows are treated as sales.
_IS_SALE = f"NOT {_HAS_INVOICE_TYPES} OR invoice_type = {SALE}"
_IS_RETURN = f"invoice_type = {RETURN}"


def is_export() -> Column:
    """Return whether a row is an export, regardless of its invoice type."""
    return expr(
        f"if(feed = '{LEDGER}', origin = '{LEDGER_ORIGIN}', sale_type = {EXPORT})"
    )


def signed_amount(amount: Column) -> Column:
    """Return ``amount`` unchanged for a sale, negated for a return, and null for any other invoice type."""
    return when(expr(_IS_SALE), amount).when(expr(_IS_RETURN), -amount)


def export_rows(rows: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to export rows, optionally from ``year`` onwards."""
    return rows.filter(
        is_export() if year is None else is_export() & is_since_year("main_date", year)
    )


def export_lines(rows: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to export sales and returns with signed amounts, optionally from ``year`` onwards."""
    signed_amounts = {
        name: signed_amount(col(name)) for name in ("net_amount", "real_amount")
    }
    return (
        export_rows(rows, year)
        .filter(f"{_IS_SALE} OR {_IS_RETURN}")
        .withColumns(signed_amounts)
    )


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``feed``, ``line_id`` and the given columns, dropping duplicates caused by non-locking reads."""
    return lines.select("feed", "line_id", *columns).distinct()
