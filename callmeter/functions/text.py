"""Text helpers for statements: HTML escaping, file names and templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmeter.config import WORKBOOK_SUFFIX


def html_escape(text: Column) -> Column:
    """Escape '&', '<', '>', '"' and "'" for HTML text and attributes."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


def without_separators(text: Column) -> Column:
    """Replace each '/' and '\\' with '_' so a name cannot act as a path."""
    return F.regexp_replace(text, r"[/\\]", "_")


def statement_file_name(name: Column) -> Column:
    """The workbook attached to a statement: '<name>_factura.xlsx'."""
    return F.concat(without_separators(name), F.lit(WORKBOOK_SUFFIX))


def cell(text: Column) -> Column:
    """An HTML table cell holding escaped text; NULL renders as an empty cell."""
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(text), F.lit("")), F.lit("</td>"))
