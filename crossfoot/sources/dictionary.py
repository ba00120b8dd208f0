"""Currency alias seed data for a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.schemas import TABLE_SCHEMAS, to_ddl

# Aliases used by the source systems: label, currency code, currency name, and whether the label counts
# toward the USD sales total. Unicode variants matter: only the dinar is spelled with the Persian yeh.
KNOWN_ALIASES = [
    ("USD", "101", "USD", False),
    ("dolar", "101", "USD", False),
    ("دلار", "101", "USD", False),
    ("دلار امريكا", "101", "USD", True),
    ("Euro", "102", "Euro", False),
    ("يورو", "102", "Euro", True),
    ("Afghani", "103", "Afghani", False),
    ("افغاني", "103", "Afghani", True),
    ("TL", "104", "TL", False),
    ("CAD", "105", "CAD", False),
    ("RUB", "106", "RUB", False),
    ("روبل", "106", "RUB", True),
    ("IraqiDinar", "107", "IraqiDinar", False),
    ("دینار", "107", "IraqiDinar", True),
    ("Rial", "108", "Rial", False),
    ("ريال", "108", "Rial", True),
    ("Dirham", "109", "Dirham", False),
]


def build_known_aliases(spark: SparkSession) -> DataFrame:
    """Return the known aliases as a DataFrame with the ``currency_aliases`` schema."""
    return spark.createDataFrame(
        KNOWN_ALIASES, to_ddl(TABLE_SCHEMAS["currency_aliases"])
    )
