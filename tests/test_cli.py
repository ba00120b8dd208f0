from datetime import date

from crossfoot import cli
from crossfoot.catalog import JOBS
from crossfoot.plans import checks
from tests.support import assert_rows_equal


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    args = parse(
        [
            "daily_reconciliation_run",
            "in",
            "--as-of",
            "2025-03-21",
            "--year",
            "1403",
            "--output-dir",
            "out",
        ]
    )
    assert (args.as_of, args.year, args.threshold, args.output_dir) == (
        date(2025, 3, 21),
        1403,
        100,
        "out",
    )
    assert parse(["threshold_sweep", "in", "--thresholds", "5", "50"]).thresholds == [
        5,
        50,
    ]


def test_result_is_saved_or_printed(spark, small_dir, tmp_path, capsys):
    cli.main(["reconcile_net", small_dir, "--two-sided", "--save", f"{tmp_path}/net"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/net"),
        checks.reconcile_net(spark, small_dir, two_sided=True),
    )
    cli.main(["usd_sales_total", small_dir])
    assert "total_usd" in capsys.readouterr().out
