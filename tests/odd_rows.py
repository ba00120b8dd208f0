"""Synthetic warehouse data sampled from small value sets to produce frequent key collisions, ties and nulls."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from crossfoot.operators.monthly import RIAL_LABEL
from tests.files import make_snapshot_csv
from tests.support import alias, anomaly, file, line, rate

_COMPANIES = [1] * 8 + [2, 2, 2, 3, 4, 5, 0, 99, -70, 2**62, None]
_DATES = (
    [14040629, 14040630, 14040631, 14040701, 14040702, 14040703] * 4
    + [
        14040101,
        14040231,
        14040505,
        14040930,
        14041229,
        14050101,
        14030101,
        14030631,
        14030701,
        14031230,
        14020303,
    ]
    + [
        None,
        0,
        -14040101,
        140406,
        1404061,
        140406011,
        14040000,
        14040001,
        14040600,
        14040731,
        14041230,
        14041301,
    ]
)
_CURRENCY_LABELS = ["USD"] * 6 + [
    "Euro",
    "Euro",
    RIAL_LABEL,
    f"({RIAL_LABEL})",
    "Rial",
    "\tUSD\xa0",
    "usd",
    "",
    "  ",
    None,
]
_NET_AMOUNTS = [2_500_000] * 4 + [
    1_500_000,
    "2499999.5",
    "2499999.9",
    40_000_000,
    900_500_000,
    -3_500_000,
    0,
    None,
]
_REAL_AMOUNTS = ["100.5"] * 3 + ["0.5", "-2.7", "10.0001", 400, 1_005, 0, None]
_RATES = [1, 1, "1.1", "0.000002285657", 0, None]
_MONTHS = [
    140301,
    140306,
    140307,
    140312,
    140401,
    140402,
    140406,
    140407,
    140412,
    140501,
    140400,
    140413,
    None,
]
_RUN_DATES = [
    14040830,
    14040901,
    14040921,
    14040925,
    14040927,
    14040928,
    14040930,
    None,
]
_MINUTE_OFFSETS = [
    0,
    30,
    60,
    61,
    91,
    48 * 60,
    48 * 60 + 30,
    -1,
    9 * 24 * 60,
    10 * 24 * 60,
    -100 * 24 * 60,
    -280 * 24 * 60,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the ledger files and workbooks."""
    choice = random.Random(seed).choice

    def generate_timestamp() -> datetime:
        return datetime(2025, 12, 11, 23, 30) + timedelta(
            minutes=choice(_MINUTE_OFFSETS), microseconds=choice([0, 0, 0, 1])
        )

    def generate_lines(count: int, num_duplicates: int = 0) -> list[dict]:
        rows = [
            line(
                line_id=(i - 5) * 10**15,
                company_code=choice(_COMPANIES),
                main_date=choice(_DATES),
                year_month=choice(_MONTHS),
                sale_type=choice([2] * 9 + [1, 0, None]),
                invoice_type=choice([2] * 6 + [3, 3, 1, None]),
                origin=choice(["JameMali"] * 6 + ["JameMali ", "Workbook", "", None]),
                currency_label=choice(_CURRENCY_LABELS),
                net_amount=choice(_NET_AMOUNTS),
                real_amount=choice(_REAL_AMOUNTS),
                usd_rate=choice([*_RATES, 7]),
                application_code=choice([1, 2, 3, None]),
                account_code=choice([1, 2, 3, None]),
                memo=choice(
                    [
                        None,
                        "",
                        " padded ",
                        'a "b", c\\',
                        "one\r\ntwo\nthree\rfour",
                        "#5",
                    ]
                ),
                loaded_at=generate_timestamp(),
            )
            for i in range(count)
        ]
        return rows + [choice(rows) for _ in range(num_duplicates)]

    def generate_anomalies(count: int) -> list[dict]:
        return [
            anomaly(
                choice(_RUN_DATES),
                choice([1, 1, 2, 3, 4, None]),
                choice([100, 500, 500, Decimal("100.0001"), None]),
                year_month=choice([140401, 140401, 140402, 140312, None]),
                ledger_total=choice([0, 0, 0, 1, None]),
                source_total=choice([0, 0, 0, 1]),
            )
            for _ in range(count)
        ]

    registered_codes = [[1, 2], [3, None], [], None]
    company_names = {
        1: "Alpha & <Sons>",
        2: "",
        3: None,
        4: 'The "Delta", Ltd',
        5: "Echo",
        0: "Zero",
        6: "Idle",
        -70: "Own",
    }
    parent_codes = {1: None, 2: 3, 3: 4, 4: 2, 5: 2, 0: 1, 6: 404, -70: -70}
    manual_entries = generate_lines(150)
    return {
        "direct_invoices": generate_lines(600, num_duplicates=60),
        "affiliate_invoices": generate_lines(200, num_duplicates=20),
        "ledger_entries": generate_lines(150)
        + [row | {"line_id": i} for i, row in enumerate(manual_entries[:30], 1)],
        "manual_entries": manual_entries,
        "dashboard_facts": generate_lines(1_300, num_duplicates=100),
        "export_report": generate_lines(700, num_duplicates=40),
        "companies": [
            {
                "company_code": code,
                "company_name": name,
                "parent_code": parent_codes[code],
                "application_codes": registered_codes[code % 4],
                "account_codes": choice(registered_codes),
            }
            for code, name in company_names.items()
        ],
        "currency_aliases": [
            alias("USD", "101", is_core=True),
            alias("dolar", "101"),
            alias("Euro", "102"),
            alias("Rial", "108"),
            alias(RIAL_LABEL, "108", is_core=True),
        ],
        "currency_rates": [
            rate(
                choice(_MONTHS),
                choice(["101", "101", "102", "108", "999", None]),
                choice(_RATES),
            )
            for _ in range(90)
        ],
        "anomaly_history": generate_anomalies(160),
        "refresh_log": [{"last_run": None}, {"last_run": datetime(2025, 12, 24)}]
        + [{"last_run": generate_timestamp()} for _ in range(12)],
        "share_files": [
            file(
                f"snapshots/site {site}/{name}",
                make_snapshot_csv(generate_anomalies(count)),
            )
            for site in (1, 2)
            for name, count in {
                "anomalies_14040922.csv": 0,
                "anomalies_14040923.csv": 4,
                "anomalies_14040929.csv": 9,
                "anomalies_rerun_14040930.csv": 9,
                "anomalies_latest.csv": 2,
                "anomalies_14041001.csv.bak": 2,
                "Anomalies_14041002.csv": 2,
            }.items()
        ],
    }
