"""Tests for the scheduled jobs: outputs, recovery from interruption and idempotency."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossfoot.operators import alerts
from crossfoot.plans import (
    feeds,
    feeds_sql,
    history,
    history_sql,
    quality,
    runs,
    runs_sql,
    schedule,
)
from crossfoot.session import default_settings
from crossfoot.sinks.runs import History
from crossfoot.sources.feeds import FEEDS
from crossfoot.sources.tables import Tables
from tests.support import (
    anomaly,
    to_arrow_table,
    assert_rows_equal,
    file,
    line,
    run_duckdb_query,
    stored_rows,
    to_tuples,
)


def read_messages(outbox_dir) -> list[dict]:
    paths = sorted(outbox_dir.glob("message_*/part-*"))
    return [
        json.loads(json_line)
        for path in paths
        for json_line in path.read_text().splitlines()
    ]


def read_payload(outbox_dir) -> dict:
    (message,) = read_messages(outbox_dir)
    return json.loads(message["payload"])


def extract_first_column(table_html: str) -> list[str]:
    return [row.partition("<")[0] for row in table_html.split("<tr><td>")[1:]]


def read_output_history(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/history").drop("batch")


def read_input_history(data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in stored_rows(data_dir, "anomaly_history")]


def test_daily_run_recovers_from_interruption_at_every_step(
    spark, small_dir, tmp_path, run_with_stops
):
    result_df, interruptions = run_with_stops(
        lambda: runs.daily_reconciliation_run(spark, small_dir, str(tmp_path))
    )
    expected = to_tuples(run_duckdb_query(small_dir, runs_sql.DAILY_RECONCILIATION_RUN))
    assert interruptions == 5
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        read_output_history(spark, tmp_path),
        read_input_history(small_dir) + [row[:-1] for row in expected],
    )
    assert spark.read.csv(
        f"{tmp_path}/snapshots/anomalies_14041001.csv", header=True
    ).count() == len(expected)

    (message,) = read_messages(tmp_path / "outbox")
    assert (message["status"], message["anomaly_count"], message["staleness_days"]) == (
        "alert",
        len(expected),
        -3,
    )


def test_same_day_rerun_overwrites_snapshot_but_not_history(spark, warehouse, tmp_path):
    for amount in (500, 700):
        data_dir = warehouse(
            ledger_entries=[line(real_amount=0)],
            export_report=[line(real_amount=amount)],
        )
        result_df = runs.daily_reconciliation_run(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            result_df.select("difference", "staleness_days"), [(500, None)]
        )
        snapshot_df = spark.read.csv(
            f"{tmp_path}/snapshots/anomalies_14041001.csv", header=True
        )
        assert_rows_equal(snapshot_df.select("difference"), [(f"{amount}.0000",)])
        attachment_df = spark.read.csv(
            read_payload(tmp_path / "outbox")["attachment"], header=True
        )
        assert_rows_equal(attachment_df.select("difference"), [("500.0000",)])


def test_run_without_anomalies_writes_empty_snapshot_and_all_clear(
    spark, empty_dir, tmp_path
):
    assert runs.daily_reconciliation_run(
        spark, empty_dir, str(tmp_path), as_of=date(2025, 3, 21)
    ).isEmpty()
    assert len(list(tmp_path.glob("snapshots/anomalies_14040101.csv/part-*"))) == 1
    (message,) = read_messages(tmp_path / "outbox")
    assert (message["run_date"], message["status"], message["staleness_days"]) == (
        14040101,
        "clear",
        None,
    )
    assert "<table" not in message["payload"]


def test_failed_history_read_does_not_write_all_clear(
    spark, empty_dir, tmp_path, monkeypatch
):
    def raise_read_error(_, since=None):
        raise OSError("history is unreachable")

    monkeypatch.setattr(History, "read", raise_read_error)
    with pytest.raises(OSError, match="unreachable"):
        runs.daily_reconciliation_run(spark, empty_dir, str(tmp_path))
    assert not (tmp_path / "outbox").exists()


def test_digest_alerts_only_on_latest_run_date(spark, warehouse, tmp_path):
    rows = [
        anomaly(14040930),
        anomaly(14040930),
        anomaly(14040930, None, None),
        anomaly(14040929),
    ]
    data_dir = warehouse(
        anomaly_history=[*rows, anomaly(14041001, year_month=140312)],
        refresh_log=[
            {"last_run": timestamp}
            for timestamp in (datetime(2025, 12, 19, 23), None, datetime(2025, 1, 1))
        ],
    )
    for _ in range(2):
        digest_df = runs.alert_digest(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            digest_df.drop("payload"),
            [(14040930, "alert", 3, -2), (14041001, "clear", 0, -3)],
        )
    alert, all_clear = (
        json.loads(message["payload"])
        for message in read_messages(tmp_path / "digest_outbox")
    )
    assert set(alert) == set(all_clear) == {"subject", "body"}
    assert "months: 3." in alert["body"] and "today: -2." in alert["body"]
    assert alert["body"].count("<tr><td>") == 3


def test_digest_sorts_by_difference_descending(spark, warehouse):
    tables = Tables(
        spark,
        warehouse(
            anomaly_history=[
                anomaly(1, value, value) for value in (200, None, 900, 1_000)
            ]
        ),
    )
    message = alerts.build_monthly_message(
        tables.history, tables.refresh_log, date(2025, 12, 21)
    )
    assert (message.anomaly_count, extract_first_column(message.body)) == (
        4,
        ["1000", "900", "200", ""],
    )


def test_large_alert_writes_all_table_rows_across_part_files(
    spark, warehouse, tmp_path
):
    companies = range(20_500, 0, -1)
    data_dir = warehouse(
        dashboard_facts=[
            line(company_code=code, net_amount=(1_000 + code) * 10**6)
            for code in companies
        ]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        runs.net_alert_run(
            spark,
            data_dir,
            str(tmp_path),
            to=["books@example.com"],
            cc=["audit@example.com"],
        )
    (message,), payload = read_messages(tmp_path / "net_outbox"), read_payload(
        tmp_path / "net_outbox"
    )
    part_files = sorted(
        tmp_path.glob(f"net_outbox/message_*/{message['table']}/part-*")
    )
    table_html = "".join(path.read_text() for path in part_files)
    assert (
        len(part_files) > 1
        and table_html.startswith("<table")
        and table_html.endswith("</table>\n")
    )
    assert extract_first_column(table_html.replace("<td>Null</td>", "")) == list(
        map(str, companies)
    )
    assert "companies: 20500." in payload["body"]
    assert (payload["to"], payload["cc"]) == (
        ["books@example.com"],
        ["audit@example.com"],
    )


def test_net_alert_and_backfill_optionally_include_share_files(spark, warehouse):
    ledger = "company_code,main_date,origin,net_amount,real_amount\n1,14040105,JameMali,500000000,200\n"
    data_dir = warehouse(
        share_files=[file("ledger/site/april.txt", ledger, datetime(2025, 12, 21, 9))],
        dashboard_facts=[line(net_amount=2_000_000_000)],
        manual_entries=[line(real_amount=0)],
        export_report=[line(real_amount=900)],
    )
    for with_files, net_gap, last_gap in [(False, 2_000, 900), (True, 1_500, 700)]:
        assert_rows_equal(
            runs.net_alert_run(spark, data_dir, with_files=with_files).select(
                "difference"
            ),
            [(net_gap,)],
        )
        backfilled_df = runs.backfill_history(
            spark, data_dir, days=2, with_files=with_files
        )
        assert_rows_equal(
            backfilled_df.select("run_date", "difference"),
            [(14040929, 900), (14040930, last_gap)],
        )


def test_net_alert_from_share_returns_contents_of_single_outbox_message(
    spark, warehouse, tmp_path
):
    ledger = "company_code,main_date,origin,net_amount\n1,14040105,JameMali,300400000\n"
    data_dir = warehouse(
        share_files=[
            file("ledger/a/april.txt", ledger),
            file("ledger/a/again.txt", ledger),
        ],
        ledger_entries=[line(net_amount=400_000)],
        dashboard_facts=[
            line(net_amount=2 * 10**9),
            line(company_code=None, net_amount=1_001 * 10**6),
        ],
    )
    recipients = "controller@example.org", "audit@example.org,exports@example.org"
    for _ in range(2):
        alert_df = schedule.net_alert_for_controller(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            alert_df,
            [
                (1, "Null", 1_399, "alert", *recipients),
                (None, "Null", 1_001, "alert", *recipients),
            ],
        )
    assert read_payload(tmp_path / "net_outbox")["cc"] == recipients[1].split(",")

    all_clear_df = runs.net_alert_from_share(
        spark, data_dir, str(tmp_path), threshold=1_399
    )
    assert_rows_equal(all_clear_df, [(None, None, None, "clear", "", "")])
    assert (
        all_clear_df.dtypes == alert_df.dtypes
        and len(read_messages(tmp_path / "net_outbox")) == 1
    )


def test_backfill_from_share_counts_each_duplicate_file_from_its_arrival_date(
    spark, warehouse, tmp_path
):
    ledger = "company_code,main_date,origin,real_amount\n1,14040105,JameMali,200\n"
    data_dir = warehouse(
        share_files=[
            file(f"ledger/a/{day}.txt", ledger, datetime(2025, 12, day, 23, 59))
            for day in (13, 15, 16)
        ],
        manual_entries=[line(real_amount=0)],
        export_report=[line(real_amount=900)],
        anomaly_history=[anomaly(14040923)],
    )
    for _ in range(2):
        backfilled_df = runs.backfill_from_share(
            spark, data_dir, str(tmp_path), last=date(2025, 12, 15)
        )
        assert_rows_equal(
            backfilled_df.select("run_date", "difference"),
            [(14040921, 900), (14040922, 700), (14040924, 500)],
        )
    assert read_output_history(spark, tmp_path).count() == 4


def test_net_alert_escapes_html_in_names_and_uses_persian_headings(
    spark, warehouse, tmp_path
):
    data_dir = warehouse(
        dashboard_facts=[line(net_amount=1_001_000_000)],
        companies=[{"company_code": 1, "company_name": '<b>"A" & B'}],
    )
    runs.net_alert_run(spark, data_dir, str(tmp_path))
    (payload,) = (
        json.loads(message["payload"])
        for message in read_messages(tmp_path / "net_outbox")
    )
    assert all(
        f"<th>{heading}</th>" in payload["body"]
        for heading in alerts.NET_HEADINGS.values()
    )
    assert (
        "<td>&lt;b&gt;&quot;A&quot; &amp; B</td><td>1</td><td>1001</td>"
        in payload["body"]
    )
    assert spark.read.csv(payload["attachment"], header=True).count() == 1

    runs.net_alert_run(spark, data_dir, str(tmp_path), threshold=1_001)
    assert [
        message["status"] for message in read_messages(tmp_path / "net_outbox")
    ] == ["clear"]


def test_backfill_recovers_from_interruption_at_every_step(
    spark, small_dir, tmp_path, run_with_stops
):
    result_df, _ = run_with_stops(
        lambda: runs.backfill_history(spark, small_dir, str(tmp_path))
    )
    expected = to_tuples(run_duckdb_query(small_dir, runs_sql.BACKFILL_HISTORY))
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        read_output_history(spark, tmp_path), read_input_history(small_dir) + expected
    )
    snapshots = {path.name for path in tmp_path.glob("snapshots/anomalies_*")}
    assert snapshots == {f"anomalies_{row[-1]}.csv" for row in expected}


def test_appending_snapshots_to_history_is_idempotent(spark, small_dir, tmp_path):
    first_run_rows = history.append_history_once(
        spark, small_dir, str(tmp_path)
    ).collect()
    second_run_df = history.append_history_once(spark, small_dir, str(tmp_path))
    assert_rows_equal(
        second_run_df,
        [(row.run_date, int(row.stored_rows == 0), *row[2:]) for row in first_run_rows],
    )
    appended_count = sum(row.snapshot_rows for row in first_run_rows if row.status == 1)
    assert appended_count > 0
    assert (
        read_output_history(spark, tmp_path).count()
        == len(read_input_history(small_dir)) + appended_count
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            history.upsert_anomaly_cases, history_sql.UPSERT_ANOMALY_CASES, id="cases"
        ),
        pytest.param(
            feeds.upsert_monthly_totals, feeds_sql.UPSERT_MONTHLY_TOTALS, id="totals"
        ),
    ],
)
def test_upsert_resumes_after_last_completed_batch(
    spark, small_dir, tmp_path, run_with_stops, job, sql
):
    result_df, interruptions = run_with_stops(
        lambda: job(spark, small_dir, str(tmp_path))
    )
    assert interruptions >= 3
    assert_rows_equal(result_df, run_duckdb_query(small_dir, sql))


def test_upsert_merges_late_arriving_lines_for_processed_day(
    spark, warehouse, tmp_path
):
    timestamps = [
        datetime(2025, 12, 18, 23),
        datetime(2025, 12, 19),
        datetime(2025, 12, 19, 0, 0, 0, 1),
    ]
    entries = [
        line(net_amount=10**i, loaded_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    for input_rows, expected in [(entries[:2], 11), (entries, 111)]:
        result_df = feeds.upsert_monthly_totals(
            spark, warehouse(manual_entries=input_rows), str(tmp_path)
        )
        assert_rows_equal(
            result_df.select("net_total", "last_loaded_at"),
            [(expected, input_rows[-1]["loaded_at"])],
        )


def test_upsert_counts_duplicates_and_timestamp_ties_for_processed_days(
    spark, warehouse, tmp_path
):
    old, recent = (
        line(net_amount=10**i, loaded_at=datetime(2025, 12, day))
        for i, day in enumerate([1, 20])
    )
    tie, later = (
        line(net_amount=10**i, loaded_at=datetime(2025, 12, day))
        for i, day in [(2, 20), (3, 21)]
    )
    for input_rows, expected in [
        ([old, recent], (2, 11)),
        *[([old, recent, old, tie, later], (5, 1_112))] * 2,
    ]:
        result_df = feeds.upsert_monthly_totals(
            spark, warehouse(manual_entries=input_rows), str(tmp_path)
        )
        assert_rows_equal(result_df.select("line_count", "net_total"), [expected])


def test_upsert_reads_only_new_files_and_recomputes_after_file_deletion(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("crossfoot.sinks.intake.FILES_PER_DELIVERY", 3)
    data_dir = warehouse()
    (table_path := Path(data_dir) / "manual_entries.parquet").unlink()
    table_path.mkdir()

    def write_and_upsert(file_name: str | None, **values) -> list[tuple]:
        if file_name:
            pq.write_table(
                to_arrow_table("manual_entries", [line(**values)]),
                table_path / file_name,
            )
        return to_tuples(
            feeds.upsert_monthly_totals(spark, data_dir, str(tmp_path)).select(
                "company_code", "net_total"
            )
        )

    assert write_and_upsert("a.parquet", net_amount=1, company_code=2) == [(2, 1)]
    # Corrupt the already merged file, preserving its size and mtime, so any attempt to reread it fails.
    file_stat = (table_path / "a.parquet").stat()
    (table_path / "a.parquet").write_bytes(bytes(file_stat.st_size))
    os.utime(
        table_path / "a.parquet", ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns)
    )
    assert_rows_equal(
        write_and_upsert("b [1].parquet", net_amount=10), [(2, 1), (1, 10)]
    )

    (table_path / "a.parquet").unlink()
    assert write_and_upsert(None) == write_and_upsert(None) == [(1, 10)]


def test_conformed_month_partition_is_readable_after_rerun(spark, warehouse, tmp_path):
    for days in ([14040101, 14040301], [14040101, 14040102, 14040201, None]):
        feeds.conform_feeds(
            spark,
            warehouse(manual_entries=[line(main_date=day) for day in days]),
            str(tmp_path),
        )
    month_df = spark.read.parquet(f"{tmp_path}/export_lines/year_month=140401")
    assert_rows_equal(month_df.select("main_date"), [(14040101,), (14040102,)])
    assert spark.read.parquet(f"{tmp_path}/export_lines").count() == 4


def test_every_feed_row_is_clean_or_quarantined(spark, odd_dir, tmp_path):
    quality.validate_feeds(spark, odd_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/feed_rows/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    input_df = Tables(spark, odd_dir).rows(*FEEDS).drop("reported_rate")
    assert_rows_equal(clean_df.union(quarantine_df).select(*input_df.columns), input_df)
    assert (
        clean_df.filter("reasons != ''").isEmpty()
        and quarantine_df.filter("reasons = ''").isEmpty()
    )
