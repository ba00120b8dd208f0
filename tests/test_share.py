"""Tests for file share ingestion. All files built by these tests, including corrupt ones, are synthetic."""

import csv
import html
import io
import json
import random
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from crossfoot.operators.joins import require_unique
from crossfoot.plans import (
    checks,
    checks_sql,
    currencies,
    files,
    repairs,
    repairs_sql,
    runs,
    runs_sql,
    streams,
)
from crossfoot.session import default_settings
from crossfoot.sources import ranges, share, workbooks, xlsx
from crossfoot.sources.delimited import BYTE_ORDER_MARK, parse_csv_records
from crossfoot.sources.schemas import (
    LEDGER_FILE_SCHEMA,
    MANUAL_WORKBOOK_SCHEMA,
    TABLE_SCHEMAS,
)
from tests.files import make_sheet_xml, workbook
from tests.support import (
    assert_rows_equal,
    file,
    run_duckdb_query,
    rate,
    stored_rows,
    write_warehouse,
)

HEADER = [
    "company_code",
    "main_date",
    "sale_type",
    "currency_label",
    "net_amount",
    "real_amount",
    "memo",
]
RATE_HEADER = ["year_month", "currency_code", "currency_name", "usd_rate"]


def read_ledger_fields(data_dir: str):
    """Yield each ledger record parsed by the csv module, with fields set to None if the field count is wrong."""
    for source_file in stored_rows(data_dir, "share_files"):
        if re.fullmatch(r"ledger/.*\.txt", source_file["file_path"]):
            text = io.StringIO(
                source_file["file_bytes"].decode("utf-8-sig"), newline=""
            )
            header, *records = [record for record in csv.reader(text) if record] or [[]]
            for record_no, record in enumerate(records, 1):
                fields = {name: value for name, value in zip(header, record) if value}
                yield source_file, record_no, (
                    fields if len(record) == len(header) else None
                )


def valid_records(records, schema):
    def parse_field(name: str, text: str | None):
        if text is None or schema[name] == "string":
            return text
        if name.endswith("amount") and re.fullmatch(
            r"-?[0-9]{1,18}(\.[0-9]{1,4})?", text
        ):
            return Decimal(text)
        bits = {"bigint": 63, "int": 31}.get(schema[name])
        if bits and text.isascii() and text.isdigit() and int(text) < 2**bits:
            return int(text)
        raise ValueError(text)

    for source_file, record_no, fields in records:
        try:
            if fields is not None:
                yield source_file, record_no, {
                    name: parse_field(name, fields.get(name)) for name in schema
                }
        except ValueError:
            continue


def valid_ledger_records(data_dir: str):
    return valid_records(read_ledger_fields(data_dir), LEDGER_FILE_SCHEMA)


def read_sheet_fields(data_dir: str, folder: str, sheet_pattern: str = '[^"]*'):
    """Yield the non-empty rows of simply structured workbooks, using regexes instead of an XML parser."""

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    for source_file in stored_rows(data_dir, "share_files"):
        content = io.BytesIO(source_file["file_bytes"])
        if not (
            source_file["file_path"].startswith(folder) and zipfile.is_zipfile(content)
        ):
            continue
        archive = zipfile.ZipFile(content)
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
        for rel_id in re.findall(
            rf'<sheet name="{sheet_pattern}"[^>]*r:id="(\w+)"', parts["workbook.xml"]
        )[:1]:
            sheet = parts[
                re.search(
                    rf'Id="{rel_id}"[^>]*Target="([^"]*)"',
                    parts["_rels/workbook.xml.rels"],
                )[1]
            ]
            shared_strings = [
                extract_text(item)
                for item in parts.get("sharedStrings.xml", "").split("<si>")[1:]
            ]
            rows = defaultdict(dict)
            for column, row, attrs, xml in re.findall(
                r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet, re.DOTALL
            ):
                if value := (
                    shared_strings[int(extract_text(xml))]
                    if 't="s"' in attrs
                    else extract_text(xml)
                ):
                    rows[int(row)][column] = value
            header = rows.pop(1, {})
            yield from (
                (source_file, row_no, {header[column]: row[column] for column in row})
                for row_no, row in rows.items()
            )


def read_rate_sheet_rows(data_dir: str):
    for source_file, row_no, row in read_sheet_fields(
        data_dir, "rates/", share.RATE_SHEET_NAME
    ):
        month = row.get("year_month", "")
        usd_rate = row.get("usd_rate", "")
        is_number = re.fullmatch(r"-?[0-9.]+([eE][-+]?[0-9]+)?", usd_rate)
        numeric_fields = {
            "year_month": int(month) if month.isdigit() else None,
            "usd_rate": (
                Decimal(usd_rate).quantize(Decimal("1E-12"), ROUND_HALF_UP)
                if is_number
                else None
            ),
        }
        yield source_file, row_no, {
            name: row.get(name) for name in RATE_HEADER
        } | numeric_fields


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Build a warehouse of ledger files with edge-case fields, column orders and line endings."""
    rng = random.Random(11)
    texts = [
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "\r\n",
        "\r",
        "\n\n",
        " x ",
        "JameMali",
        '"q",' * 9_000,
    ]
    numbers = [
        "",
        "7",
        "7",
        "14040101",
        "14040101",
        "007",
        "-1.5",
        "3000000000",
        "1,000",
        "7\n",
    ]

    def generate_csv() -> str:
        header = rng.sample([*LEDGER_FILE_SCHEMA, "extra"], rng.randint(2, 8))
        out = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            out,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows([[]] * rng.randint(0, 1) + [header])
        for _ in range(rng.randint(0, 25)):
            record = [
                rng.choice(
                    texts if LEDGER_FILE_SCHEMA.get(name) == "string" else numbers
                )
                for name in header
            ]
            writer.writerow(
                rng.choice([record] * 8 + [record[1:], [*record, ""], header, []])
            )
        return rng.choice(["", BYTE_ORDER_MARK]) + out.getvalue().removesuffix(
            rng.choice(["", line_ending])
        )

    contents = ["", BYTE_ORDER_MARK, "\n\n", *(generate_csv() for _ in range(40))]
    share_files = [
        file(f"ledger/site a/{i}.txt", text)
        for i, text in enumerate(contents + contents[:20])
    ]
    share_files.append(file("ledger/site a/left.txt.tmp", generate_csv()))
    return write_warehouse(tmp_path_factory.mktemp("awkward"), share_files=share_files)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def ledger_dir(request):
    return request.getfixturevalue(request.param)


def test_ledger_scan_matches_csv_module(spark, ledger_dir, tmp_path):
    expected = [
        (source_file["file_path"], record_no, *row.values())
        for source_file, record_no, row in valid_ledger_records(ledger_dir)
    ]
    assert_rows_equal(
        files.scan_ledger_files(spark, ledger_dir, str(tmp_path)), expected
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/ledger_records/verdict=quarantine")
    all_keys = {
        (source_file["file_path"], record_no)
        for source_file, record_no, _ in read_ledger_fields(ledger_dir)
    }
    assert_rows_equal(
        quarantine_df.select("file_path", "record_no"),
        all_keys - {row[:2] for row in expected},
    )


def test_amount_cleaning_covers_every_complete_record(spark, ledger_dir):
    def clean_amount(text: str | None) -> tuple:
        numeric_text = re.sub(r"[^\d.-]", "", text or "")
        if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", numeric_text):
            return (
                text,
                int(Decimal(numeric_text).to_integral_value(ROUND_HALF_EVEN)),
                False,
            )
        return text, 0, True

    expected = [
        (source_file["file_path"], record_no, *clean_amount(fields.get("net_amount")))
        for source_file, record_no, fields in read_ledger_fields(ledger_dir)
        if fields is not None
    ]
    assert_rows_equal(files.scrub_amount_text(spark, ledger_dir), expected)


def test_ledger_stream_deduplicates_files_by_content(spark, ledger_dir):
    deduplicated = {
        (source_file["file_bytes"], record_no): row
        for source_file, record_no, row in valid_ledger_records(ledger_dir)
    }
    line_counts = Counter()
    net_totals = Counter()
    real_totals = Counter()
    for row in deduplicated.values():
        if row["origin"] == "JameMali":
            key = row["company_code"], row["main_date"] and int(
                str(row["main_date"])[:6]
            )
            line_counts[key] += 1
            net_totals[key] += row["net_amount"] or 0
            real_totals[key] += row["real_amount"] or 0
    expected = [
        (*key, line_counts[key], net_totals[key], real_totals[key])
        for key in line_counts
    ]
    assert expected
    assert_rows_equal(streams.stream_ledger_files(spark, ledger_dir), expected)


def test_quarantine_records_reason_and_raw_text(spark, warehouse, tmp_path):
    text = "main_date,net_amount\n1404/01/01,n/a\n14040101,(100)\n14040101\n"
    files.scan_ledger_files(
        spark, warehouse(share_files=[file("ledger/a/1.txt", text)]), str(tmp_path)
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/ledger_records").orderBy("record_no").collect()
    )
    assert [row.problem for row in rows] == [
        "bad_main_date",
        "bad_net_amount",
        "field_count",
    ]
    assert json.loads(rows[1].as_typed) == {
        "main_date": "14040101",
        "net_amount": "(100)",
    }


def test_reads_share_from_local_folder(spark, tmp_path):
    site_dir = tmp_path / "ledger" / "site one"
    site_dir.mkdir(parents=True)
    (site_dir / "march (2).txt").write_text("net_amount,company_code\n12.5,3\n")
    records_df = share.Share(
        share.read_share_folder(spark, str(tmp_path))
    ).ledger_records()
    expected = [("ledger/site one/march (2).txt", 3, Decimal("12.5"))]
    assert_rows_equal(
        records_df.select("file_path", "company_code", "net_amount"), expected
    )


@pytest.mark.parametrize("chunk_lines", [1, 3])
def test_range_reads_match_whole_file_reads(spark, awkward_dir, tmp_path, chunk_lines):
    rng = random.Random(chunk_lines)
    # The stray and unclosed quotes are synthetic corruption.
    fuzzed_csvs = [
        "memo,origin\n" + "".join(rng.choices('aé,""\n\n\r', k=rng.randint(1, 80)))
        for _ in range(80)
    ]
    contents = [
        source_file["file_bytes"]
        for source_file in stored_rows(awkward_dir, "share_files")[:25]
    ]
    content_by_path = {
        tmp_path / f"{i} +%.txt": content
        for i, content in enumerate([*contents, *map(str.encode, fuzzed_csvs)])
    }
    for path, content in content_by_path.items():
        path.write_bytes(content)
    file_rows = [(f"file:{path}", content) for path, content in content_by_path.items()]
    expected = parse_csv_records(
        spark.createDataFrame(file_rows, "file_path string, file_bytes binary"),
        list(LEDGER_FILE_SCHEMA),
    )
    assert_rows_equal(
        ranges.split_records(
            ranges.read_lines(spark, str(tmp_path)),
            list(LEDGER_FILE_SCHEMA),
            chunk_lines,
        ),
        expected,
    )


def test_quoted_multiline_file_is_split_across_tasks(spark, tmp_path):
    memos = [
        ["plain", 'two\n"quoted",\nlines', "7,a\n" * 9_000][i % 2 + (i == 501)]
        for i in range(3_000)
    ]
    with (tmp_path / "large.txt").open("w", newline="") as out:
        csv.writer(out).writerows(
            [["company_code", "memo"], *enumerate(memos, start=1)]
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        chunks_df = ranges._chunks(
            ranges.read_lines(spark, f"{tmp_path}/*.txt"), ranges.CHUNK_LINES
        )
        assert chunks_df.select("range").distinct().count() > 10
        loaded_df = files.scan_ledger_files(spark, "unused", paths=f"{tmp_path}/*.txt")
    expected = [(i, i, memo) for i, memo in enumerate(memos, start=1)]
    assert_rows_equal(loaded_df.select("record_no", "company_code", "memo"), expected)


def test_repartition_by_size_balances_skewed_files(spark):
    sizes = [10_000] * 5 + [3_000] * 4 + [50] * 400
    file_rows = [
        (f"{i}.xlsx", bytes(size))
        for i, size in enumerate(random.Random(1).sample(sizes, len(sizes)))
    ]
    repartitioned_df = workbooks.repartition_by_size(
        spark.createDataFrame(
            file_rows, "file_path string, file_bytes binary"
        ).coalesce(1)
    )
    partition_sizes = (
        repartitioned_df.groupBy(spark_partition_id().alias("task"))
        .agg(F.sum(length("file_bytes")))
        .collect()
    )
    assert dict(partition_sizes) == pytest.approx(
        dict.fromkeys(range(8), sum(sizes) / 8), rel=0.02
    )


def test_read_sheet_parses_each_cell_type():
    shared_strings = [
        "<t>memo</t>",
        "<r><t>ri</t></r><r><t xml:space='preserve'>ch </t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    rows_xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>amount</t></is></c><c r="AB1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3"><f>2*3</f><v>6</v></c><c r="AB3" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4" s="1"/><c r="AB4" t="s"><v>2</v></c></row>'
        '<row><c><v>1.50E3</v></c><c r="AB5" t="str"><f>B1</f><v>a_x000D_b</v></c></row>'
        '<row r="9"><c r="C9"><v>1</v></c></row>'
    )
    assert xlsx.read_sheet(
        workbook({"Data": rows_xml}, shared_strings), None, ["amount", "memo", "absent"]
    ) == [
        {"row_no": 3, "amount": "6", "memo": "rich "},
        {"row_no": 5, "amount": "1500", "memo": "a\rb"},
        {"row_no": 9, "amount": None, "memo": None},
    ]


def test_corrupt_workbook_is_never_partially_read():
    # Simulate corruption by truncating the file and flipping a byte at every offset.
    content = workbook({"Data": make_sheet_xml([["memo"], ["first"], ["second"]])})
    rows = xlsx.read_sheet(content, None, ["memo"])
    unreadable = [{"problem": xlsx.UNREADABLE}]
    for offset in range(len(content)):
        assert xlsx.read_sheet(content[:offset], None, ["memo"]) == unreadable
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )
        assert xlsx.read_sheet(corrupted, None, ["memo"]) in (rows, unreadable)
    assert (
        xlsx.read_sheet(
            workbook({"Data": make_sheet_xml([["memo"], ["a"]]) + "<row>"}),
            None,
            ["memo"],
        )
        == unreadable
    )


def test_manual_workbook_scan_reads_first_sheet(spark, warehouse, tmp_path):
    entries = [
        HEADER[::-1],
        [" <a & b> ", 1.25, "-300.5", "\tUSD", "2", 14040101, 7],
        [None, None, "1,000", None, 2, 14040101, 7],
        [],
        ["", None, None, None, None, 140402],
    ]
    content = workbook(
        {"Entries": make_sheet_xml(entries), "Notes": make_sheet_xml([HEADER, [9]])}
    )
    data_dir = warehouse(
        share_files=[
            file("manual/a/1.xlsx", content),
            file("manual/a/2.xlsx", content[:200]),
        ]
    )
    assert_rows_equal(
        files.scan_manual_workbooks(spark, data_dir, str(tmp_path)),
        [
            (
                "manual/a/1.xlsx",
                2,
                7,
                14040101,
                2,
                "\tUSD",
                Decimal("-300.5"),
                Decimal("1.25"),
                " <a & b> ",
            ),
            ("manual/a/1.xlsx", 5, None, 140402, None, None, None, None, None),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/manual_records/verdict=quarantine")
    assert_rows_equal(
        quarantine_df.select("file_path", "row_no", "problem"),
        [
            ("manual/a/1.xlsx", 3, "bad_net_amount"),
            ("manual/a/2.xlsx", None, "unreadable"),
        ],
    )


def test_manual_workbook_scan_matches_reference_parser(spark, medium_dir):
    records = valid_records(
        read_sheet_fields(medium_dir, "manual/"), MANUAL_WORKBOOK_SCHEMA
    )
    expected = [
        (source_file["file_path"], row_no, *row.values())
        for source_file, row_no, row in records
    ]
    assert_rows_equal(files.scan_manual_workbooks(spark, medium_dir), expected)


def test_rate_sheet_scan_matches_reference_parser(spark, medium_dir):
    expected = [
        (source_file["file_path"], row_no, *row.values())
        for source_file, row_no, row in read_rate_sheet_rows(medium_dir)
    ]
    assert_rows_equal(files.scan_rate_sheets(spark, medium_dir), expected)


def test_rejected_records_are_exactly_those_not_loaded(spark, medium_dir):
    def get_record_keys(records) -> set[tuple]:
        return {
            (source_file["file_path"], record_no)
            for source_file, record_no, _ in records
        }

    manual_records = list(read_sheet_fields(medium_dir, "manual/"))
    loaded_keys = get_record_keys(valid_ledger_records(medium_dir)) | get_record_keys(
        valid_records(manual_records, MANUAL_WORKBOOK_SCHEMA)
    )
    rejected_df = files.rejected_file_records(spark, medium_dir).filter(
        "problem != 'unreadable'"
    )
    assert_rows_equal(
        rejected_df.select("file_path", "record_no"),
        get_record_keys([*read_ledger_fields(medium_dir), *manual_records])
        - loaded_keys,
    )


def load_tables_with_file_records(
    data_dir: str, once: bool = False
) -> dict[str, list[dict]]:
    """Return the warehouse tables with file records appended. Set ``once`` to deduplicate entry files by content."""
    tables = {name: stored_rows(data_dir, name) for name in TABLE_SCHEMAS}
    records_by_table = {
        "ledger_entries": valid_ledger_records(data_dir),
        "manual_entries": valid_records(
            read_sheet_fields(data_dir, "manual/"), MANUAL_WORKBOOK_SCHEMA
        ),
    }
    for name, records in records_by_table.items():
        dedup_key = "file_bytes" if once else "file_path"
        rows_by_key = {
            (source_file[dedup_key], record_no): row
            | {"loaded_at": source_file["modified_at"]}
            for source_file, record_no, row in records
        }
        tables[name] += [
            row | {"line_id": -i} for i, row in enumerate(rows_by_key.values(), start=1)
        ]
    rate_rows = sorted(
        (source_file["modified_at"], source_file["file_path"], *rest)
        for source_file, *rest in read_rate_sheet_rows(data_dir)
    )
    updates = [row for *_, row in rate_rows if (row["usd_rate"] or 0) > 0]
    tables["currency_rates"] += [
        row | {"rate_id": rate_id} for rate_id, row in enumerate(updates, start=10**9)
    ]
    return tables


def test_runs_from_share_match_sql_on_merged_tables(spark, medium_dir, warehouse):
    merged_dir = warehouse(**load_tables_with_file_records(medium_dir))
    expected_alerts = run_duckdb_query(merged_dir, runs_sql.NET_ALERT_RUN)
    assert_rows_equal(
        runs.net_alert_from_share(spark, medium_dir).select(
            expected_alerts.column_names
        ),
        expected_alerts,
    )
    assert_rows_equal(
        runs.backfill_from_share(spark, medium_dir),
        run_duckdb_query(merged_dir, runs_sql.BACKFILL_HISTORY),
    )


def test_repairs_match_sql_on_tables_merged_with_deduplicated_files(
    spark, medium_dir, warehouse
):
    tables = load_tables_with_file_records(medium_dir, once=True)
    assert len(tables["ledger_entries"]) < len(
        load_tables_with_file_records(medium_dir)["ledger_entries"]
    )
    merged_dir = warehouse(**tables)
    assert_rows_equal(
        repairs.rebuild_export_report(spark, medium_dir),
        run_duckdb_query(merged_dir, repairs_sql.REPORT_FROM_TABLES),
    )
    assert_rows_equal(
        repairs.repair_dashboard(spark, medium_dir),
        run_duckdb_query(merged_dir, repairs_sql.JOURNAL_FROM_TABLES),
    )


def test_checks_with_files_match_sql_on_merged_tables(spark, medium_dir, warehouse):
    merged_dir = warehouse(**load_tables_with_file_records(medium_dir))
    expected_native = run_duckdb_query(merged_dir, checks_sql.RECONCILE_NATIVE)
    assert_rows_equal(
        checks.reconcile_native_with_files(spark, medium_dir), expected_native
    )
    assert_rows_equal(
        runs.daily_reconciliation_run(spark, medium_dir, with_files=True).select(
            expected_native.column_names
        ),
        expected_native,
    )
    assert_rows_equal(
        checks.reconcile_usd_with_files(spark, medium_dir),
        run_duckdb_query(merged_dir, checks_sql.RECONCILE_USD),
    )


def make_rate_workbook(*rows) -> bytes:
    return workbook(
        {
            "Notes": make_sheet_xml([["x"], ["y"]]),
            share.RATE_SHEET_NAME: make_sheet_xml([RATE_HEADER, *rows]),
        }
    )


def test_rate_sheet_scan_keeps_rows_with_invalid_cells(spark, warehouse, tmp_path):
    content = make_rate_workbook(
        [140401, 101.0, " Dollar", 2.5e-6],
        ["140402", "102", None, "1.1"],
        [1.5, None, None, "n/a"],
    )
    share_files = [
        file("rates/a/1.xlsx", content),
        file("rates/a/2.xlsx", workbook({"Old": ""})),
        file("rates/a/3.xlsx", ""),
    ]
    assert_rows_equal(
        files.scan_rate_sheets(
            spark, warehouse(share_files=share_files), str(tmp_path)
        ).drop("file_path"),
        [
            (2, 140401, "101", " Dollar", Decimal("0.0000025")),
            (3, 140402, "102", None, Decimal("1.1")),
            (4, None, None, None, None),
        ],
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/rate_records/verdict=quarantine"
    ).select("file_path", "problem")
    assert_rows_equal(
        quarantine_df,
        [("rates/a/2.xlsx", "no_sheet"), ("rates/a/3.xlsx", "unreadable")],
    )


def test_upsert_rates_uses_latest_positive_rate_and_is_idempotent(
    spark, warehouse, tmp_path
):
    older = datetime(2025, 1, 1)
    newer = datetime(2025, 1, 2)
    data_dir = warehouse(
        currency_rates=[
            rate(month, "101", value)
            for month, value in [(1, 5), (1, None), (2, 2), (3, 3), (None, 1)]
        ],
        share_files=[
            file(
                "rates/z/old.xlsx",
                make_rate_workbook([1, 101, "", 9], [2, 101, "", 2], [4, 101, "", 4]),
                older,
            ),
            file(
                "rates/a/new.xlsx",
                make_rate_workbook(
                    [1, 101, "", 8], [2, 101, "", 0], [None, 101, "", 1]
                ),
                newer,
            ),
            file(
                "rates/b/new.xlsx",
                make_rate_workbook([1, 101, "", 7], [1, 101, "", 6]),
                newer,
            ),
        ],
    )
    expected = [
        (1, "101", 6, None, "updated", "rates/b/new.xlsx"),
        (2, "101", 2, 2, "kept", "rates/z/old.xlsx"),
        (3, "101", 3, 3, "kept", None),
        (4, "101", 4, None, "inserted", "rates/z/old.xlsx"),
    ]
    for _ in range(2):
        assert_rows_equal(
            currencies.upsert_rates(spark, data_dir, str(tmp_path)), expected
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rates"), expected)


def test_duplicate_key_fails_uniqueness_check(spark):
    with pytest.raises(PySparkException, match="not unique by id"):
        require_unique(spark.range(3).union(spark.range(1)), ["id"]).collect()


def test_delivery_audit_reports_status_per_file(spark, warehouse):
    valid_csv = "company_code,memo\n1,a\n2,b\n"
    earlier_mtime = datetime(2020, 1, 1)
    data_dir = warehouse(
        share_files=[
            file("ledger/a/1.txt", valid_csv),
            file("ledger/a/2.txt.tmp", valid_csv, earlier_mtime),
            file("ledger/a/3.txt", valid_csv, earlier_mtime),
            file("ledger/a/4.txt", valid_csv + "x,c\n"),
            file("ledger/a/5.txt", ""),
            file("manual/a/1.xlsx", ""),
            file("manual/a/2.xlsx", workbook({"A": make_sheet_xml([HEADER])})),
            file("manual/a/3.xlsx", workbook({"A": make_sheet_xml([HEADER, ["x"]])})),
            file("rates/a/1.xlsx", valid_csv, datetime(2010, 1, 1)),
        ]
    )
    assert_rows_equal(
        files.file_delivery_audit(spark, data_dir),
        [
            ("ledger/a/1.txt", "ok", 2, 0, "ledger/a/2.txt.tmp"),
            ("ledger/a/2.txt.tmp", "ignored", 0, 0, None),
            ("ledger/a/3.txt", "ok", 2, 0, "ledger/a/2.txt.tmp"),
            ("ledger/a/4.txt", "partial", 2, 1, None),
            ("ledger/a/5.txt", "empty", 0, 0, None),
            ("manual/a/1.xlsx", "unreadable", 0, 0, None),
            ("manual/a/2.xlsx", "empty", 0, 0, None),
            ("manual/a/3.xlsx", "partial", 0, 1, None),
        ],
    )
