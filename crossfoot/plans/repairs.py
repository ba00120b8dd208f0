"""Jobs that replace an incorrect reporting table with one that reconciles with the feeds.

Both use write-audit-publish: write a draft, audit the written data, then publish it as a release. A failed audit raises
:class:`~crossfoot.operators.audits.AuditFailure`. A failed or interrupted run leaves the previous release unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crossfoot.folders import resolve_job_folder, materialise
from crossfoot.operators import rebuild, repair
from crossfoot.operators.audits import reconcile_totals, require_reconciled
from crossfoot.operators.lines import deduplicate_lines, export_lines
from crossfoot.plans.defaults import AS_OF, YEAR
from crossfoot.plans.inputs import build_merged_rate_table, union_file_records
from crossfoot.sinks.releases import ReleaseStore
from crossfoot.sources.feeds import FEEDS
from crossfoot.sources.tables import Tables

_LINE = ["file_path", "record_no", "company_code", "main_date", "net_amount"]


def rebuild_export_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share_dir: str | None = None,
) -> DataFrame:
    """Rebuild the export report from all feeds, files and rate sheets, skipping duplicate deliveries.

    A release in ``rebuilt_report`` contains the ``report`` partitioned by month, the ``quarantine`` of invalid lines
    with their reasons, and the ``audit``, which shows that the two account for every source line in each month.
    """
    tables = Tables(spark, data_dir, share_dir)
    output = resolve_job_folder(spark, output_dir)
    source_lines = export_lines(
        union_file_records(tables.rows(*FEEDS), tables.share, output.path, once=True)
    )
    unique_lines = deduplicate_lines(
        source_lines, *_LINE, "year_month", "currency_label", "real_amount"
    )
    rates = build_merged_rate_table(tables, output.path)
    report, quarantine = rebuild.build_report_and_quarantine(
        unique_lines, tables.aliases, rates
    )

    releases = ReleaseStore(output / "rebuilt_report")
    with releases.draft() as draft:
        audit_inputs = {
            "delivered": rebuild.compute_control_counts(source_lines),
            "reported": draft.write("report", report, ["year_month"]),
            "quarantined": draft.write("quarantine", quarantine),
        }
        require_reconciled(
            draft.write(
                "audit", reconcile_totals(["year_month"], "line_count", audit_inputs)
            ),
            "the rebuilt report",
        )
    releases.retire_old()
    return releases.current().read("report", rebuild.REBUILT_REPORT_SCHEMA)


def repair_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    as_of: date = AS_OF,
    share_dir: str | None = None,
) -> DataFrame:
    """Delete extra dashboard lines and insert missing ones from ``year`` onwards, and return the journal.

    The sources are all feeds and files, excluding duplicate deliveries. A release in ``repaired_dashboard`` contains
    the ``journal`` and ``dashboard_facts.parquet``, a full copy of the table with the journal applied.
    """
    tables = Tables(spark, data_dir, share_dir)
    output = resolve_job_folder(spark, output_dir)
    dashboard = tables.read("dashboard_facts")
    source_lines = export_lines(
        union_file_records(tables.rows(*FEEDS), tables.share, output.path, once=True),
        year,
    )
    expected_sales = repair.sales(deduplicate_lines(source_lines, *_LINE)).groupBy(
        repair.SALE_KEY
    )
    expected_sales = materialise(expected_sales.agg(count("*").alias("row_count")))

    releases = ReleaseStore(output / "repaired_dashboard")
    with releases.draft() as draft:
        journal = draft.write(
            "journal",
            repair.journal(
                expected_sales, repair.select_dashboard_sales(dashboard, year)
            ),
        )
        repaired = draft.write(
            "dashboard_facts.parquet", repair.apply_journal(dashboard, journal, as_of)
        )
        audit_inputs = {
            "sources": expected_sales,
            "dashboard": repair.select_dashboard_sales(repaired, year),
        }
        require_reconciled(
            reconcile_totals(repair.SALE_KEY, "row_count", audit_inputs),
            "the repaired dashboard",
        )
    releases.retire_old()
    return releases.current().read("journal", repair.JOURNAL)
