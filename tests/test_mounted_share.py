"""Tests for jobs that read a file share from a mounted directory. All test files are synthetic."""

import os
import random
from datetime import timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crossfoot.folders import Folder
from crossfoot.plans import currencies, files, history, repairs, runs, streams
from crossfoot.session import default_settings
from crossfoot.sources.delimited import BYTE_ORDER_MARK
from crossfoot.sources.share import MountedShare, manual_records
from tests.files import make_sheet_xml, workbook
from tests.support import LOADED_AT, alias, assert_rows_equal, file, stored_rows

SMALL_PARTITION_CONFIG = {"spark.sql.files.maxPartitionBytes": "8k"}
# Make Spark fail if a file larger than this limit is read in full.
BINARY_FILE_LIMIT_CONFIG = {"spark.sql.sources.binaryFile.maxLength": "4000"}


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Provide a function that writes ``share_files`` rows as files in one temporary directory and returns its path."""
    share_dir = tmp_path_factory.mktemp("share")
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))

    def write_files(*rows: dict) -> str:
        for row in rows:
            path = share_dir / row["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(row["file_bytes"])
            os.utime(
                path, (row["modified_at"].replace(tzinfo=session_tz).timestamp(),) * 2
            )
        return str(share_dir)

    return write_files


def make_ledger_csv(*amounts: int) -> str:
    records = (f"1,14040105,JameMali,USD,{amount},{amount}\n" for amount in amounts)
    return (
        "company_code,main_date,origin,currency_label,net_amount,real_amount\n"
        + "".join(records)
    )


@pytest.mark.parametrize(
    "job",
    [
        files.scan_ledger_files,
        files.file_delivery_audit,
        currencies.upsert_rates,
        history.snapshot_changes,
        runs.backfill_from_share,
    ],
)
def test_mounted_share_results_match_share_files_table(
    spark, medium_dir, deliver, tmp_path, job
):
    for table_path in Path(medium_dir).glob("*.parquet"):
        if table_path.stem != "share_files":
            (tmp_path / table_path.name).symlink_to(table_path)
    share_dir = deliver(*stored_rows(medium_dir, "share_files"))
    expected = job(spark, medium_dir).collect()
    assert expected
    assert_rows_equal(job(spark, str(tmp_path), share_dir=share_dir), expected)


def test_large_file_digests_match_only_for_identical_content(spark, deliver):
    lines = [f"{i:09d}\n".encode() for i in range(3_000)]
    text = b"".join(lines)
    random_bytes = random.Random(1).randbytes(20_000)
    contents = [
        text,
        text[:-1],
        text + b"\n",
        BYTE_ORDER_MARK.encode() + text,
        text.replace(b"\n", b"\r"),
        text[:-2] + b"\xfe\n",
        text[:-2] + b"\xff\n",
        b"".join([*lines[:1_500], lines[1_501], lines[1_500], *lines[1_502:]]),
        random_bytes,
        b"small",
        b"",
    ]
    path_pairs = [
        [f"ledger/a/{i} +%.txt", f"manual/b c/{i}.tmp"] for i in range(len(contents))
    ]
    share_dir = deliver(
        *(
            file(path, content)
            for paths, content in zip(path_pairs, contents)
            for path in paths
        )
    )
    small_batch_config = {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    with default_settings(
        spark, SMALL_PARTITION_CONFIG | BINARY_FILE_LIMIT_CONFIG | small_batch_config
    ):
        result_df = MountedShare(
            Folder(spark, share_dir), whole_file_bytes=4_000
        ).deliveries(lit(True))
        assert_rows_equal(
            result_df.groupBy("digest")
            .agg(F.min("file_path"), F.max("file_path"))
            .drop("digest"),
            path_pairs,
        )


def test_large_ledger_file_is_read_in_splits(spark, deliver):
    xlsx_bytes = workbook({"Entries": make_sheet_xml([["company_code"], [7]])})
    share_dir = deliver(
        file("ledger/a/year.txt", make_ledger_csv(*range(1, 2_001))),
        file("manual/a/1.xlsx", xlsx_bytes),
    )
    with default_settings(spark, SMALL_PARTITION_CONFIG | BINARY_FILE_LIMIT_CONFIG):
        share = MountedShare(Folder(spark, share_dir))
        assert_rows_equal(
            share.ledger_records().select("record_no", "net_amount"),
            [(i, i) for i in range(1, 2_001)],
        )
        assert_rows_equal(manual_records(share.files).select("company_code"), [(7,)])


def test_file_arriving_mid_run_is_excluded_from_current_run(spark, deliver):
    share = MountedShare(
        Folder(spark, deliver(file("ledger/a/1.txt", make_ledger_csv(5))))
    )
    deliver(file("ledger/a/2.txt", make_ledger_csv(5)))
    assert_rows_equal(share.ledger_records().select("file_path"), [("ledger/a/1.txt",)])


def test_rebuild_export_report_deduplicates_files(spark, warehouse, deliver):
    contents = {
        "a/1.txt": make_ledger_csv(5, 5),
        "b/1 (2).txt": make_ledger_csv(5, 5),
        "b/2.txt": make_ledger_csv(5),
        "b/3.txt": "",
    }
    share_dir = deliver(
        *(file(f"ledger/{path}", text) for path, text in contents.items())
    )
    data_dir = warehouse(currency_aliases=[alias("USD", "101")])
    report_df = repairs.rebuild_export_report(spark, data_dir, share_dir=share_dir)
    assert_rows_equal(report_df, [(1, 140401, "101", 3, 15, None, None)])


def test_share_without_ledger_files_has_no_records(spark, deliver):
    assert files.scan_ledger_files(
        spark, "unused", share_dir=deliver(file("manual/a/1.xlsx", ""))
    ).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        runs.net_alert_from_share,
        runs.daily_reconciliation_run,
        repairs.repair_dashboard,
    ],
)
def test_unmounted_share_fails_job_before_writing(
    spark, empty_dir, deliver, tmp_path, job
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, empty_dir, str(tmp_path), share_dir=deliver())
    assert not list(tmp_path.iterdir())


def test_stream_ingests_each_file_exactly_once(spark, deliver, tmp_path):
    def run_stream(*new_files: dict):
        return streams.stream_ledger_files(
            spark, "unused", str(tmp_path), share_dir=deliver(*new_files)
        )

    first_run_df = run_stream(
        file("ledger/a/1.txt", make_ledger_csv(1, 2)),
        file("ledger/a/2.txt.tmp", make_ledger_csv(40)),
    )
    assert_rows_equal(first_run_df, [(1, 140401, 2, 3, 3)])
    late_file = file(
        "ledger/new site/old.txt", make_ledger_csv(500), LOADED_AT - timedelta(days=400)
    )
    assert_rows_equal(
        run_stream(file("ledger/a/1 (2).txt", make_ledger_csv(1, 2)), late_file),
        [(1, 140401, 3, 503, 503)],
    )
