"""Email notifications for check results: an alert with an anomaly table, or an all-clear.

The table lists every anomaly, largest first. Its rows are rendered and sorted on the executors, and the outbox
stores them as numbered part files next to the message. The message body includes the table's first page.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, datediff, desc, explode, lit

from crossfoot.functions import html
from crossfoot.functions.jalali import jalali_day
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA

# Persian column headings that net alert recipients expect: company name, master code, difference.
NET_HEADINGS = {
    "company_name": "نام شرکت",
    "company_code": "کد مستر شرکت",
    "difference": "اختلاف",
}

# Folder of part files stored next to a message. Concatenating them in name order gives the full table.
TABLE_FOLDER = "_table"
_ROWS_PER_PAGE = 1_000


@dataclass(frozen=True)
class Message:
    """Notification for one run. ``table`` holds an alert's ordered HTML table lines, or None for an all-clear."""

    run_date: int
    anomaly_count: int
    subject: str
    body: str
    table: DataFrame | None
    staleness_days: int | None = None

    def as_json(
        self,
        attachment: str | None = None,
        to: Sequence[str] = (),
        cc: Sequence[str] = (),
    ) -> str:
        """Serialise the message for the outbox, omitting empty fields from ``payload``."""
        payload = {
            "subject": self.subject,
            "body": self.body,
            "to": list(to),
            "cc": list(cc),
        }
        if self.anomaly_count:
            payload["attachment"] = attachment
        record = {
            "run_date": self.run_date,
            "status": "alert" if self.anomaly_count else "clear",
            "anomaly_count": self.anomaly_count,
            "staleness_days": self.staleness_days,
            "table": TABLE_FOLDER if self.anomaly_count else None,
            "payload": json.dumps(
                {name: value for name, value in payload.items() if value},
                ensure_ascii=False,
            ),
        }
        return json.dumps(record, ensure_ascii=False)


def get_current_run(history: DataFrame, year: int, as_of: date) -> DataFrame:
    """Return the latest run's rows for months from ``year`` on, or no rows if that run is not dated ``as_of``."""
    run_date = jalali_day(as_of)
    recent = history.filter(
        (col("year_month") > year * 100) & (col("run_date") >= run_date)
    )
    latest_run_date = recent.agg(F.max("run_date")).scalar()
    return recent.filter((col("run_date") == run_date) & (latest_run_date == run_date))


def staleness_days(refresh_log: DataFrame, as_of: date) -> int | None:
    """Return the latest refresh date minus ``as_of`` in days: negative if stale, None if never refreshed."""
    return refresh_log.agg(datediff(F.max("last_run"), lit(as_of))).first()[0]


def _build_message(
    check_name: str,
    anomalies: DataFrame,
    headings: Mapping[str, str],
    as_of: date,
    template: str,
) -> Message:
    """Build an alert, formatting ``template`` with the anomaly count, or an all-clear if ``anomalies`` is empty."""
    sort_keys = [desc("difference"), *headings]
    rendered = anomalies.select(
        *headings, html.render_table_row(headings).alias("line")
    )
    page = [
        row.line
        for row in rendered.orderBy(*sort_keys)
        .limit(_ROWS_PER_PAGE)
        .select("line")
        .collect()
    ]
    if not page:
        body = f"<p>The {check_name} ran to its end and flagged nothing.</p>"
        return Message(
            jalali_day(as_of),
            0,
            f"All clear: the {check_name} found no discrepancies",
            body,
            None,
        )

    count = len(page) if len(page) < _ROWS_PER_PAGE else anomalies.count()
    header = html.render_table_header(headings.values())
    note = (
        ""
        if count == len(page)
        else f"<p>These are the {len(page)} largest. The enclosed table has all.</p>"
    )
    body = f"<p>{template.format(count)}</p>{header}{''.join(page)}{html.TABLE_CLOSING_TAGS}{note}"

    header_footer = explode(
        create_map(lit(-1), lit(header), lit(1), lit(html.TABLE_CLOSING_TAGS))
    )
    header_footer_df = anomalies.sparkSession.range(1, numPartitions=1).select(
        header_footer.alias("section", "line")
    )
    lines = rendered.withColumn("section", lit(0)).unionByName(
        header_footer_df, allowMissingColumns=True
    )
    table = lines.orderBy("section", *sort_keys).select("line")
    return Message(
        jalali_day(as_of),
        count,
        f"Alert: the {check_name} found discrepancies",
        body,
        table,
    )


def build_monthly_message(
    anomalies: DataFrame, refresh_log: DataFrame, as_of: date
) -> Message:
    """Build the message for the output of :func:`get_current_run`, including reporting table staleness."""
    staleness = staleness_days(refresh_log, as_of)
    refresh_note = f"Last refresh of the reporting tables, in days from today: {'unknown' if staleness is None else staleness}."
    headings = {name: name for name in ANOMALY_HISTORY_SCHEMA}
    message = _build_message(
        "monthly export check",
        anomalies,
        headings,
        as_of,
        "Flagged company months: {}. " + refresh_note,
    )
    return replace(message, staleness_days=staleness)


def build_net_message(anomalies: DataFrame, as_of: date) -> Message:
    """Build the message for companies flagged by the net check."""
    template = "Flagged companies: {}. Differences are in millions."
    return _build_message("net export check", anomalies, NET_HEADINGS, as_of, template)
