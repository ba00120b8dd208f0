"""Schema definitions and validation for all inputs."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from crossfoot.functions.amounts import MONEY_TYPE, RATE_TYPE

Schema = Mapping[str, str]

INVOICE_SCHEMA = {
    "line_id": "bigint",
    "company_code": "bigint",
    "main_date": "int",
    "sale_type": "int",
    "invoice_type": "int",
    "currency_label": "string",
    "net_amount": MONEY_TYPE,
    "real_amount": MONEY_TYPE,
    "application_code": "int",
    "loaded_at": "timestamp_ntz",
}

COMPANY_MONTH_SCHEMA = {"company_code": "bigint", "year_month": "int"}

ANOMALY_HISTORY_SCHEMA = {
    **COMPANY_MONTH_SCHEMA,
    "manual_total": MONEY_TYPE,
    "ledger_total": MONEY_TYPE,
    "direct_total": MONEY_TYPE,
    "affiliate_total": MONEY_TYPE,
    "source_total": MONEY_TYPE,
    "target_total": MONEY_TYPE,
    "difference": MONEY_TYPE,
    "run_date": "int",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "direct_invoices": INVOICE_SCHEMA,
    "affiliate_invoices": INVOICE_SCHEMA,
    "ledger_entries": {
        "line_id": "bigint",
        "company_code": "bigint",
        "main_date": "int",
        "origin": "string",
        "currency_label": "string",
        "net_amount": MONEY_TYPE,
        "real_amount": MONEY_TYPE,
        "account_code": "int",
        "memo": "string",
        "loaded_at": "timestamp_ntz",
    },
    "manual_entries": {
        "line_id": "bigint",
        "company_code": "bigint",
        "main_date": "int",
        "sale_type": "int",
        "currency_label": "string",
        "net_amount": MONEY_TYPE,
        "real_amount": MONEY_TYPE,
        "memo": "string",
        "loaded_at": "timestamp_ntz",
    },
    "dashboard_facts": {
        "line_id": "bigint",
        "company_code": "bigint",
        "main_date": "int",
        "sale_type": "int",
        "invoice_type": "int",
        "net_amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    "export_report": {
        "line_id": "bigint",
        "company_code": "bigint",
        "year_month": "int",
        "real_amount": MONEY_TYPE,
        "usd_rate": RATE_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    "companies": {
        "company_code": "bigint",
        "company_name": "string",
        "parent_code": "bigint",
        "application_codes": "array<int>",
        "account_codes": "array<int>",
    },
    "currency_aliases": {
        "currency_label": "string",
        "currency_code": "string",
        "currency_name": "string",
        "is_core": "boolean",
    },
    "currency_rates": {
        "rate_id": "bigint",
        "year_month": "int",
        "currency_code": "string",
        "usd_rate": RATE_TYPE,
    },
    "anomaly_history": ANOMALY_HISTORY_SCHEMA,
    "refresh_log": {"last_run": "timestamp_ntz"},
    "share_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}

LEDGER_FILE_SCHEMA = {
    "company_code": "bigint",
    "main_date": "int",
    "origin": "string",
    "currency_label": "string",
    "net_amount": MONEY_TYPE,
    "real_amount": MONEY_TYPE,
    "memo": "string",
}

MANUAL_WORKBOOK_SCHEMA = {
    "company_code": "bigint",
    "main_date": "int",
    "sale_type": "int",
    "currency_label": "string",
    "net_amount": MONEY_TYPE,
    "real_amount": MONEY_TYPE,
    "memo": "string",
}

RATE_SHEET_SCHEMA = {
    "year_month": "int",
    "currency_code": "string",
    "currency_name": "string",
    "usd_rate": RATE_TYPE,
}


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def check_schema(name: str, actual: StructType, expected: Schema) -> None:
    """Raise :class:`SchemaMismatchError` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    # Spark infers timestamp or timestamp_ntz depending on the session config; both can be read as timestamp_ntz.
    actual_types |= {
        column: "timestamp_ntz"
        for column, data_type in actual_types.items()
        if data_type == "timestamp"
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
        for column, data_type in expected.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
