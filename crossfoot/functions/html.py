"""Helpers for rendering HTML tables in alerts."""

import html
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    replace,
    transform,
)

TABLE_CLOSING_TAGS = "</tbody></table>"


def escape(text: Column) -> Column:
    """Escape HTML special characters."""
    for character in "&<>\"'":
        text = replace(text, lit(character), lit(html.escape(character)))
    return text


def render_table_row(columns: Iterable[str]) -> Column:
    """Render the columns as an escaped HTML table row, with nulls as empty cells."""
    values = array(*(col(name).cast("string") for name in columns))
    cells = array_join(transform(values, escape), "</td><td>", null_replacement="")
    return concat(lit("<tr><td>"), cells, lit("</td></tr>"))


def render_table_header(headings: Iterable[str]) -> str:
    """Render a table's opening tags and header row. Append ``TABLE_CLOSING_TAGS`` after the data rows."""
    header_cells = "".join(f"<th>{html.escape(heading)}</th>" for heading in headings)
    return f'<table border="1"><thead><tr>{header_cells}</tr></thead><tbody>'
