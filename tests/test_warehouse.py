import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from crossfoot.plans.files import scan_ledger_files
from crossfoot.sinks.warehouse import conform_to_schema, load_table
from crossfoot.sources.dictionary import build_known_aliases
from crossfoot.sources.share import read_share_folder
from crossfoot.sources.tables import Tables
from tests.support import assert_rows_equal


def test_load_table_conforms_to_declared_schema(spark, tmp_path):
    rows = [(1, "140401", 101, 0.5, "x"), (2, None, 102, math.nan, "y")]
    source_df = spark.createDataFrame(
        rows, "rate_id int, Period string, Currency int, usd_rate double, note string"
    )
    load_table(
        source_df,
        str(tmp_path),
        "currency_rates",
        {"Period": "year_month", "Currency": "currency_code"},
    )
    assert_rows_equal(
        Tables(spark, str(tmp_path)).rates,
        [(1, 140401, "101", Decimal("0.5")), (2, None, "102", None)],
    )


def test_share_folder_can_be_loaded_and_reloaded(spark, tmp_path):
    site_dir = tmp_path / "share" / "ledger" / "north"
    data_dir = f"{tmp_path}/warehouse"
    site_dir.mkdir(parents=True)
    for count in (1, 2):
        (site_dir / f"{count}.txt").write_text("company_code\n7\n")
        load_table(
            read_share_folder(spark, f"{tmp_path}/share"), data_dir, "share_files"
        )
        assert_rows_equal(
            scan_ledger_files(spark, data_dir).select("company_code"), [(7,)] * count
        )


def test_conform_to_schema_raises_on_invalid_cast(spark):
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        conform_to_schema(
            spark.sql("SELECT '1404/01' AS month"), {"month": "int"}
        ).collect()


def test_known_aliases_match_warehouse_aliases(spark, small_dir):
    assert_rows_equal(build_known_aliases(spark), Tables(spark, small_dir).aliases)
