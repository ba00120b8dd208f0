"""Jobs that produce the conformed feed lines and totals used by the reconciliation checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, greatest, lit, sort_array

from crossfoot.folders import resolve_job_folder, materialise
from crossfoot.operators import monthly, net, totals
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import export_lines
from crossfoot.plans.defaults import YEAR
from crossfoot.sinks.files import overwrite_csv, overwrite_table
from crossfoot.sinks.intake import IncrementalFileLoader
from crossfoot.sinks.releases import Release
from crossfoot.sinks.tables import KeyedTable
from crossfoot.sources.feeds import AFFILIATE, DIRECT, FEEDS
from crossfoot.sources.tables import Tables

_TOTALS_KEY = {"feed": "string", "company_code": "bigint", "year_month": "int"}
_MONTHLY_TOTALS = _TOTALS_KEY | totals.MEASURES | {"last_loaded_at": "timestamp_ntz"}
# Larger than any possible day offset, so batch IDs increase monotonically across deliveries.
_BATCHES_PER_DELIVERY = 10**9


def conform_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the signed export lines of all feeds to ``export_lines``, partitioned by month."""
    tables = Tables(spark, data_dir)
    lines = totals.conform_lines(tables.rows(*FEEDS), tables.aliases).hint(
        "rebalance", "year_month"
    )
    return overwrite_table(
        lines, resolve_job_folder(spark, output_dir), "export_lines", ["year_month"]
    )


def upsert_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    merge_from: date = date(2025, 12, 19)
) -> DataFrame:
    """Incrementally update ``monthly_totals`` by merging each day's newly loaded lines into their respective months.

    Each run reads only files that have not been merged yet. Lines loaded before ``merge_from`` form one batch, and each
    later load date forms its own. If a merged file was modified or deleted, all totals are recomputed.
    """
    folder = resolve_job_folder(spark, output_dir) / "monthly_totals"
    key_columns = list(_TOTALS_KEY)
    table = KeyedTable(folder / "totals", _MONTHLY_TOTALS, key_columns, "year_month")

    def aggregate_totals(rows: DataFrame, *extra_keys: Column) -> DataFrame:
        return totals.merge_totals(
            rows,
            [*key_columns, *extra_keys],
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    def write_daily_totals(rows: DataFrame, release: Release) -> None:
        lines = totals.with_line_measures(export_lines(rows)).withColumn(
            "last_loaded_at", col("loaded_at")
        )
        day = greatest(datediff("loaded_at", lit(merge_from)) + 1, lit(0)).alias("day")
        release.write("sums", aggregate_totals(lines, day))

    for delivery in IncrementalFileLoader(
        folder / "intake", Tables(spark, data_dir), FEEDS
    ).deliveries(write_daily_totals):
        daily_totals = delivery.release.read("sums", _MONTHLY_TOTALS | {"day": "int"})
        base_batch_id = delivery.number * _BATCHES_PER_DELIVERY
        last_batch_id = table.last_batch() or 0
        if not delivery.afresh:
            pending_days = (
                daily_totals.filter(col("day") > last_batch_id - base_batch_id)
                .agg(sort_array(collect_set("day")))
                .first()[0]
            )
            for day in pending_days:
                batch = daily_totals.filter(col("day") == day).drop("day")
                table.upsert(
                    aggregate_totals(table.read_matching(batch).unionByName(batch)),
                    base_batch_id + day,
                )
        elif base_batch_id > last_batch_id:
            recomputed = aggregate_totals(daily_totals)
            tombstones = lookup(
                table.read(), recomputed.select(key_columns), key_columns, "left_anti"
            ).withColumn("line_count", lit(0))
            table.upsert(
                recomputed.unionByName(tombstones),
                base_batch_id,
                delete=col("line_count") == 0,
            )
    return table.read()


def direct_net_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR
) -> DataFrame:
    """Write each company's direct exports net of returns, in millions, to ``direct_net_totals.csv``."""
    company_totals = net.compute_company_totals(
        Tables(spark, data_dir).rows(DIRECT), year
    )
    net_totals = company_totals.selectExpr(
        "company_code", "direct_millions AS net_millions"
    )
    return overwrite_csv(
        net_totals, resolve_job_folder(spark, output_dir), "direct_net_totals.csv"
    )


def direct_currency_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR
) -> DataFrame:
    """Write direct feed totals by company, month, label and invoice type to ``direct_currency_totals.csv``."""
    tables = Tables(spark, data_dir)
    # CSV cannot distinguish an empty label from null, so materialise the result instead of reading the file back.
    currency_totals = materialise(
        monthly.direct_currency_totals(
            monthly.aggregate_native_parts(tables.rows(DIRECT), year), tables.aliases
        )
    )
    overwrite_csv(
        currency_totals,
        resolve_job_folder(spark, output_dir),
        "direct_currency_totals.csv",
    )
    return currency_totals


def invoice_type_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR
) -> DataFrame:
    """Pivot the direct feed into sales and returns per company month, and write it to ``invoice_types.csv``."""
    pivot = monthly.pivot_native_totals(
        monthly.aggregate_native_parts(Tables(spark, data_dir).rows(DIRECT), year)
    )
    return overwrite_csv(
        pivot, resolve_job_folder(spark, output_dir), "invoice_types.csv"
    )


def affiliate_daily_net(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute affiliate sales net of returns per company, day and currency label, with their dollar value."""
    tables = Tables(spark, data_dir)
    return monthly.compute_affiliate_daily_totals(
        monthly.aggregate_native_parts(tables.rows(AFFILIATE), year),
        tables.aliases,
        tables.rates,
    )
