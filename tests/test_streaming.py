from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossfoot.folders import Folder
from crossfoot.plans import streams, streams_sql
from crossfoot.sinks.tables import BatchTable
from crossfoot.sources.feeds import (
    AFFILIATE,
    DASHBOARD,
    DIRECT,
    REPORT,
    TABLE_NAMES,
    union_feeds,
)
from crossfoot.sources.schemas import TABLE_SCHEMAS, to_ddl
from crossfoot.streaming.checks import MonthlyCheck, NetCheck, OverdueLines
from crossfoot.streaming.monitors import UploadSessions
from tests.support import (
    anomaly,
    to_arrow_table,
    assert_rows_equal,
    line,
    run_duckdb_query,
)

NOON = datetime(2025, 12, 1, 12)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, f"{tmp_path}/job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds one file per feed, runs a job on the available data and returns its result."""

    def write_and_process(job, **rows_by_feed):
        feed_streams = {}
        for feed, rows in rows_by_feed.items():
            table_name = TABLE_NAMES[feed]
            landing_dir = tmp_path / feed
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(table_name, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
            feed_streams[feed] = spark.readStream.schema(
                to_ddl(TABLE_SCHEMAS[table_name])
            ).parquet(str(landing_dir))
        return job.catch_up(union_feeds(feed_streams))

    return write_and_process


@pytest.mark.parametrize(
    "name",
    [
        "stream_reconcile_net",
        "stream_reconcile_native",
        "stream_overdue_lines",
        "stream_usd_totals",
        "stream_dedup_invoices",
        "stream_feed_health",
        "stream_load_sessions",
        "stream_anomaly_notices",
    ],
)
def test_output_is_exactly_once_with_restart_after_every_write(
    spark, odd_dir, tmp_path, run_with_stops, name
):
    result_df, stop_count = run_with_stops(
        lambda: getattr(streams, name)(spark, odd_dir, str(tmp_path), batches=2)
    )
    assert stop_count >= 3
    assert_rows_equal(
        result_df, run_duckdb_query(odd_dir, getattr(streams_sql, name.upper()))
    )


def test_ledger_ingestion_is_exactly_once_across_restarts(
    spark, small_dir, tmp_path, run_with_stops
):
    baseline_dir = f"{tmp_path}/calm"
    restarted_dir = f"{tmp_path}/stopped"
    totals_df, _ = run_with_stops(
        lambda: streams.stream_ledger_files(spark, small_dir, restarted_dir, batches=2)
    )
    assert_rows_equal(
        totals_df,
        streams.stream_ledger_files(spark, small_dir, baseline_dir, batches=2),
    )
    for table in ("records", "quarantine"):
        actual, expected = (
            spark.read.parquet(f"{output_dir}/ledger_landing/{table}")
            for output_dir in (restarted_dir, baseline_dir)
        )
        assert not expected.isEmpty()
        assert_rows_equal(
            actual.drop("batch", "file_path"), expected.drop("batch", "file_path")
        )


def test_net_check_rounds_cumulative_sums_not_batch_sums(folder, deliver):
    job = NetCheck(folder, year=1404, threshold=10)
    first_batch = {
        DIRECT: [line(net_amount=400_000)],
        DASHBOARD: [line(net_amount=11_000_000)],
    }
    assert_rows_equal(deliver(job, **first_batch), [(1, 0, 11, 11, True)])
    assert_rows_equal(
        deliver(job, **first_batch | {DASHBOARD: []}), [(1, 1, 11, 10, False)]
    )


def test_running_query_updates_result_after_each_batch(spark, folder, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    stream_df = spark.readStream.schema(
        to_ddl(TABLE_SCHEMAS["dashboard_facts"])
    ).parquet(str(landing_dir))
    job = NetCheck(folder, year=1404, threshold=10)
    query = job.start(
        union_feeds({DASHBOARD: stream_df}), processingTime="100 milliseconds"
    )
    try:
        for count in (1, 2):
            pq.write_table(
                to_arrow_table("dashboard_facts", [line(net_amount=6_000_000)]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(landing_dir / f"{count}.parquet")
            while not any(
                progress.batchId == count - 1 and progress.numInputRows
                for progress in query.recentProgress
            ):
                query.processAllAvailable()
            assert_rows_equal(
                job.result().select("difference", "flagged"), [(6 * count, count == 2)]
            )
    finally:
        query.stop()


def test_monthly_anomaly_is_inserted_updated_and_deleted(folder, deliver):
    job = MonthlyCheck(folder, year=1404, threshold=100)
    late_batch = {
        DIRECT: [line(real_amount="0.6")],
        AFFILIATE: [line(real_amount="0.2")],
        REPORT: [],
    }
    assert_rows_equal(
        deliver(job, **late_batch | {REPORT: [line(real_amount=102)]}).select(
            "difference"
        ),
        [(102,)],
    )
    assert_rows_equal(deliver(job, **late_batch).select("difference"), [(101,)])
    assert deliver(job, **late_batch).isEmpty()


def test_confirmation_matches_regardless_of_arrival_order(folder, deliver):
    job = OverdueLines(folder, hours=48, as_of=date(2025, 12, 22))
    epsilon = timedelta(microseconds=1)
    delays = [
        -epsilon,
        timedelta(0),
        timedelta(hours=48),
        timedelta(hours=48) + epsilon,
    ]
    invoices = [line(line_id=i, net_amount=i, loaded_at=NOON) for i in range(8)]
    confirmations = [
        line(net_amount=i, loaded_at=NOON + delay) for i, delay in enumerate(delays * 2)
    ]
    unmatched_df = deliver(job, **{DIRECT: invoices[:4], DASHBOARD: confirmations[4:]})
    assert_rows_equal(unmatched_df.select("line_id"), [(0,), (1,), (2,), (3,)])
    overdue_df = deliver(job, **{DIRECT: invoices, DASHBOARD: confirmations[:4]})
    assert_rows_equal(overdue_df.select("line_id"), [(0,), (3,), (4,), (7,)])


def test_confirmations_still_match_after_compaction(folder, deliver, tmp_path):
    job = OverdueLines(folder, hours=48, as_of=date(2025, 12, 22), compact_after=2)
    for amount, hours in [(0, 1), (0, 2), (1, 1)]:
        deliver(
            job,
            **{
                DIRECT: [],
                DASHBOARD: [
                    line(net_amount=amount, loaded_at=NOON + timedelta(hours=hours))
                ],
            },
        )
    assert len(list(tmp_path.glob("job/confirmations/batch=*"))) == 1
    invoices = [line(line_id=i, net_amount=i, loaded_at=NOON) for i in range(3)]
    assert_rows_equal(
        deliver(job, **{DIRECT: invoices, DASHBOARD: []}).select("line_id"), [(2,)]
    )


def test_late_row_merges_two_upload_sessions(folder, deliver):
    job = UploadSessions(folder, minutes=30)

    def deliver_and_get_sessions(*minute_offsets):
        sessions_df = deliver(
            job,
            **{
                DIRECT: [
                    line(loaded_at=NOON + timedelta(minutes=offset))
                    for offset in minute_offsets
                ]
            },
        )
        return sorted(
            ((row.started_at - NOON) / timedelta(minutes=1), row.row_count)
            for row in sessions_df.collect()
        )

    assert deliver_and_get_sessions(0, 30, 90, 120.5) == [(0, 2), (90, 1), (120.5, 1)]
    assert deliver_and_get_sessions(60, 120.5) == [(0, 4), (120.5, 2)]
    assert deliver_and_get_sessions(-30) == [(-30, 5), (120.5, 2)]


def test_upload_session_can_span_multiple_periods(folder, deliver):
    job = UploadSessions(folder, minutes=30)
    minute_offsets = range(0, 60 * 24 * 60, 30)
    for batch_offsets in (minute_offsets[::2], minute_offsets[1::2]):
        sessions_df = deliver(
            job,
            **{
                DIRECT: [
                    line(loaded_at=NOON + timedelta(minutes=offset))
                    for offset in batch_offsets
                ]
            },
        )
    assert_rows_equal(
        sessions_df.select("started_at", "row_count"), [(NOON, len(minute_offsets))]
    )


@pytest.mark.parametrize(
    "name", ["stream_reconcile_native", "stream_overdue_lines", "stream_load_sessions"]
)
def test_batch_does_not_read_state_for_other_months(
    spark, warehouse, tmp_path, monkeypatch, name
):
    data_dir = Path(
        warehouse(dashboard_facts=[line(net_amount=5, loaded_at=datetime(2025, 4, 1))])
    )
    (table_dir := data_dir / "direct_invoices.parquet").unlink()
    table_dir.mkdir()
    april_row = line(net_amount=1, real_amount=1, loaded_at=datetime(2025, 4, 1))
    pq.write_table(
        to_arrow_table("direct_invoices", [april_row]), table_dir / "april.parquet"
    )
    getattr(streams, name)(spark, str(data_dir), str(tmp_path))
    existing_files = {path.name for path in tmp_path.rglob("*.parquet")}

    files_read = set()
    original_read = BatchTable._read

    def spy_on_read(table, paths):
        df = original_read(table, paths)
        files_read.update(path.rpartition("/")[2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(BatchTable, "_read", spy_on_read)
    for job_class in (MonthlyCheck, OverdueLines, UploadSessions):
        monkeypatch.setattr(job_class, "result", lambda _: None)
    december_row = line(main_date=14040910, net_amount=1, real_amount=1, loaded_at=NOON)
    pq.write_table(
        to_arrow_table("direct_invoices", [december_row]),
        table_dir / "december.parquet",
    )
    getattr(streams, name)(spark, str(data_dir), str(tmp_path))
    assert not files_read & existing_files
    assert {path.name for path in tmp_path.rglob("*.parquet")} > existing_files


def test_anomaly_notices_keep_state_across_restarts(spark, warehouse, tmp_path):
    anomalies = [
        anomaly(1, difference=200),
        anomaly(2, difference=200),
        anomaly(3, difference=300),
    ]
    for history in (anomalies[:1], anomalies):
        notices_df = streams.stream_anomaly_notices(
            spark, warehouse(anomaly_history=history), str(tmp_path)
        )
    assert_rows_equal(
        notices_df,
        [(1, 140401, 1, "opened", 200, None), (1, 140401, 3, "changed", 300, 200)],
    )


def test_multi_file_table_is_streamed_in_place_and_allows_appends(spark, tmp_path):
    table_dir = tmp_path / "direct_invoices.parquet"
    table_dir.mkdir()
    for line_ids in ([1, 2, 2], [1, 3]):
        for line_id in line_ids:
            arrow_table = to_arrow_table("direct_invoices", [line(line_id=line_id)])
            pq.write_table(
                arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        deduplicated_df = streams.stream_dedup_invoices(
            spark, str(tmp_path), f"{tmp_path}/out", batches=2
        )
    assert_rows_equal(deduplicated_df.select("line_id"), [(1,), (2,), (3,)])
    assert not list(tmp_path.glob("out/*/landing"))


def test_single_file_table_modified_after_streaming_raises(spark, warehouse, tmp_path):
    data_dir = warehouse(direct_invoices=[line()])
    streams.stream_dedup_invoices(spark, data_dir, str(tmp_path))
    pq.write_table(
        to_arrow_table("direct_invoices", [line()]),
        f"{data_dir}/direct_invoices.parquet",
    )
    with pytest.raises(ValueError, match="folder of files"):
        streams.stream_dedup_invoices(spark, data_dir, str(tmp_path))
