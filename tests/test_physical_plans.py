"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from crossfoot.catalog import JOBS
from crossfoot.operators.joins import lookup
from crossfoot.plans import checks, files, gaps, history
from crossfoot.session import default_settings


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scan(df, table_name: str) -> str:
    (scan,) = (
        node
        for node in get_physical_plan(df).splitlines()
        if "FileScan" in node and f"{table_name}.parquet" in node
    )
    return scan


def test_tables_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    result_df = checks.reconcile_net(spark, small_dir)
    ledger_scan = get_table_scan(result_df, "ledger_entries")
    direct_scan = get_table_scan(result_df, "direct_invoices")
    assert (
        "EqualTo(origin,JameMali)" in ledger_scan
        and "GreaterThanOrEqual(main_date,14040000)" in ledger_scan
    )
    assert (
        "EqualTo(sale_type,2)" in direct_scan
        and "GreaterThanOrEqual(main_date,14040000)" in direct_scan
    )
    assert ledger_scan.endswith(
        "struct<company_code:bigint,main_date:int,origin:string,net_amount:decimal(22,4)>"
    )


def test_monthly_check_uses_two_shuffles_and_no_join(spark, small_dir):
    result_df = checks.reconcile_native(spark, small_dir)
    assert get_physical_plan(result_df).count(
        "Exchange"
    ) == 2 and "Join" not in get_physical_plan(result_df)
    assert "GreaterThan(year_month,140400)" in get_table_scan(
        result_df, "export_report"
    )


def test_largest_gaps_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_physical_plan(gaps.largest_gaps(spark, small_dir)),
    )


def test_rates_are_joined_to_aggregates_not_to_report(spark, small_dir):
    plan = get_physical_plan(checks.reconcile_usd(spark, small_dir))
    assert (
        plan.index("export_report.parquet")
        < plan.index("Join")
        < plan.rindex("partial_sum")
    )
    assert plan.count("FileScan") == 6


def test_filter_for_two_latest_snapshots_is_pushed_down(spark, small_dir):
    scan = get_table_scan(
        history.scan_latest_snapshots(spark, small_dir), "share_files"
    )
    assert len(re.findall(r"StringEndsWith\(file_path,_\d{8}\.csv\)", scan)) == 2


def test_delivery_audit_does_not_rehash_files(spark, small_dir):
    assert "sha2" not in get_physical_plan(files.file_delivery_audit(spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_net",
        "reconcile_usd",
        "reconcile_native_company_join",
        "usd_with_carried_rates",
        "report_rate_audit",
        "alias_suggestions",
        "threshold_sweep",
        "implied_rate_outliers",
        "multi_pass_matching",
        "audit_sample",
        "refresh_staleness",
        "scrub_amount_text",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(spark, small_dir, name):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|Python|InArrow",
            get_physical_plan(JOBS[name](spark, small_dir)),
        )


def test_lookup_against_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    facts_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", least("id", lit(5_000))
    )
    with default_settings(spark, skew_join_conf):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"]).agg(
            F.sum("id"), F.max("count")
        )
        assert joined_df.collect()[0][1] == 195_000
        assert "skew=true" in get_physical_plan(joined_df)
