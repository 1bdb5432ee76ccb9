"""Merchant statements: recipient, HTML table, outbox message, workbook and export.

A statement gathers the invoice lines of one merchant name by default, so
namesakes with different NITs share a statement; ``by=BY_NIT_AND_NAME``
separates them. Lines are shuffled once by the statement key and gathered in
order in the JVM; the HTML is then built with string functions and the
workbook bytes by a pandas function over batches of statements. Nothing is
sent: messages become rows of an outbox table and workbooks become files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmeter import config
from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.money import format_money
from callmeter.functions.text import cell, statement_file_name, without_separators
from callmeter.functions.time import month_label
from callmeter.operators.layouts import EMAIL, WORKBOOK
from callmeter.plans.invoices import INVOICE_CTES, invoices_of
from callmeter.session import cut_lineage, output_location
from callmeter.sinks.files import read_groups, write_files, write_groups
from callmeter.sinks.tables import replace_period
from callmeter.sinks.workbook import workbook_bytes
from callmeter.sources.tables import BillingTables


# Statement grouping: by name, as merchants have always received statements,
# or by NIT and name, so namesakes with different tax ids never share one.
BY_NAME = ("commerce_name",)
BY_NIT_AND_NAME = ("commerce_nit", "commerce_name")


def statement_lines(invoices: DataFrame) -> DataFrame:
    """Invoice lines that belong to a statement (non-NULL name) with a sort key.

    ``line_order`` orders a statement's lines by month, then NIT and email
    with NULL first; it holds no NULLs, so any sort of it is unambiguous.
    """
    order = F.struct(
        F.col("billing_month").alias("month"),
        F.col("commerce_nit").isNotNull().alias("has_nit"),
        F.coalesce(F.col("commerce_nit"), F.lit(0)).alias("nit"),
        F.col("commerce_email").isNotNull().alias("has_email"),
        F.coalesce(F.col("commerce_email"), F.lit("")).alias("email"))
    return invoices.where(F.col("commerce_name").isNotNull()).withColumn("line_order", order)


def recipients(lines: DataFrame, by: tuple[str, ...] = BY_NAME) -> DataFrame:
    """Per statement: the email of its first line that has one, and its line count."""
    has_email = F.col("commerce_email").isNotNull()
    return lines.groupBy(*by).agg(
        F.min_by(F.when(has_email, F.col("commerce_email")), F.when(has_email, F.col("line_order")))
        .alias("recipient"),
        F.count(F.lit(1)).alias("line_count"))


def _row_html(lines: DataFrame) -> Column:
    values = [
        month_label(F.col("billing_month")),
        F.col("commerce_name"),
        F.col("commerce_nit").cast("string"),
        format_money(F.col("commission_amount")),
        format_money(F.col("vat_amount")),
        format_money(F.col("total_amount")),
    ]
    return F.concat(F.lit("    <tr>\n"),
                    *[F.concat(F.lit("      "), cell(v), F.lit("\n")) for v in values],
                    F.lit("    </tr>\n"))


TABLE_HEAD = (
    '<table border="1" class="dataframe">\n'
    "  <thead>\n"
    '    <tr style="text-align: center;">\n'
    + "".join(f"      <th>{name}</th>\n" for name in EMAIL)
    + "    </tr>\n"
    "  </thead>\n"
    "  <tbody>\n")
TABLE_TAIL = "  </tbody>\n</table>"


def _statement_tables(lines: DataFrame, by: tuple[str, ...] = BY_NAME) -> DataFrame:
    """Per statement, one ordered pass: HTML table, line count and recipient."""
    keys = list(dict.fromkeys([*by, "commerce_name"]))
    rows = lines.select(*keys, "line_order", _row_html(lines).alias("row_html"), "commerce_email")
    ordered = F.array_sort(F.collect_list(F.struct("line_order", "row_html", "commerce_email")))
    return (rows.groupBy(*by)
            .agg(ordered.alias("_lines"), F.count(F.lit(1)).alias("line_count"))
            .select(*by,
                    F.concat(F.lit(TABLE_HEAD),
                             F.array_join(F.transform("_lines", lambda x: x["row_html"]), ""),
                             F.lit(TABLE_TAIL)).alias("html"),
                    "line_count",
                    F.get(F.filter("_lines", lambda x: x["commerce_email"].isNotNull()), 0)["commerce_email"]
                    .alias("recipient")))


def html_tables(lines: DataFrame, by: tuple[str, ...] = BY_NAME) -> DataFrame:
    """Per statement: one HTML table of its lines, in line order, and the line count."""
    return _statement_tables(lines, by).select(*by, "html", "line_count")


def outbox(invoices: DataFrame, period: BillingPeriod = DEFAULT_PERIOD,
           by: tuple[str, ...] = BY_NAME) -> DataFrame:
    """One ready-to-send message per statement: recipient, subject, HTML body, attachment."""
    lines = statement_lines(invoices)
    body = F.concat(
        F.lit(f"<p>{config.GREETING}</p>\n"),
        F.lit(f"<p>{config.INTRO.format(months=period.month_phrase())}</p>\n"),
        F.col("html"),
        F.lit(f"\n<p>{config.ATTACHMENT_NOTE}</p>\n"),
        F.lit(f"<p>{config.CLOSING}</p>\n"))
    return (_statement_tables(lines, by)
            .select(*by, "recipient",
                    F.lit(period.subject()).alias("subject"),
                    body.alias("html_body"),
                    statement_file_name(F.col("commerce_name")).alias("attachment_name"),
                    F.col("recipient").isNotNull().alias("deliverable")))


_NUMBERS = {"NIT", "successful_requests", "unsuccessful_requests"}


def _cell_value(column: str, value):
    if value is None:
        return None
    return int(value) if column in _NUMBERS else str(value)


def _build_workbooks(batches):
    for pdf in batches:
        contents = []
        for lines in pdf["lines"]:
            rows = [[_cell_value(c, line[c]) for c in WORKBOOK] for line in lines]
            contents.append(workbook_bytes(list(WORKBOOK), rows))
        yield pdf.drop(columns=["lines"]).assign(content=contents)


def workbooks(invoices: DataFrame, by: tuple[str, ...] = BY_NAME) -> DataFrame:
    """Per statement: its workbook file name and .xlsx bytes, built on the executors.

    Each statement's lines are gathered and ordered in the JVM (one shuffle
    by name), then many statements at a time are encoded in one Arrow batch.
    """
    line = F.struct(
        F.col("line_order"),
        month_label(F.col("billing_month")).alias("FECHA_MES"),
        F.col("commerce_name").alias("NOMBRE"),
        F.col("commerce_nit").alias("NIT"),
        F.col("successful_requests"), F.col("unsuccessful_requests"),
        format_money(F.col("commission_amount")).alias("VALOR_COMISION"),
        format_money(F.col("vat_amount")).alias("VALOR_IVA"),
        format_money(F.col("total_amount")).alias("VALOR_TOTAL"))
    statements = (statement_lines(invoices)
                  .groupBy(*by)
                  .agg(F.array_sort(F.collect_list(line)).alias("lines"))
                  .withColumn("file_name", statement_file_name(F.col("commerce_name"))))
    key_schema = ", ".join(f"{k} {'bigint' if k == 'commerce_nit' else 'string'}" for k in by)
    return statements.select(*by, "file_name", "lines").mapInPandas(
        _build_workbooks, f"{key_schema}, file_name string, content binary")


def statement_recipient(spark: SparkSession, source_dir: str,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The address each merchant-name statement goes to, and its line count."""
    return recipients(statement_lines(invoices_of(BillingTables(spark, source_dir), period)))


def statement_html(spark: SparkSession, source_dir: str,
                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One HTML table per merchant-name statement."""
    return html_tables(statement_lines(invoices_of(BillingTables(spark, source_dir), period)))


def statement_outbox(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Store one billing message per merchant-name statement, instead of sending mail.

    The outbox table is ``output_dir``, by default ``statement_outbox`` under the
    session's warehouse folder. Returns the period's stored messages.
    """
    target = output_dir or output_location(spark, "statement_outbox", source_dir)
    return write_outbox(outbox(invoices_of(BillingTables(spark, source_dir), period), period), target, period)


def write_outbox(messages: DataFrame, path: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Store messages by period; a rerun replaces all messages of the period. Returns them."""
    return replace_period(messages, path, period.label())


def with_attachment_path(messages: DataFrame, folder: str) -> DataFrame:
    """Add ``attachment_path``: where :func:`write_workbooks` stores each message's workbook in ``folder``."""
    names = stored_file_names(messages.select("commerce_name", F.col("attachment_name").alias("file_name")))
    paths = names.select("commerce_name", F.concat(F.lit(f"{folder}/"), "stored_name").alias("attachment_path"))
    return messages.join(paths, "commerce_name")


def statement_workbooks(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Write one single-sheet workbook file per merchant-name statement; returns names and bytes.

    Files go to ``output_dir``, by default ``statement_workbooks`` under the
    session's warehouse folder. The workbooks are built once.
    """
    target = output_dir or output_location(spark, "statement_workbooks", source_dir)
    books = cut_lineage(workbooks(invoices_of(BillingTables(spark, source_dir), period)))
    write_workbooks(books, f"{target}/period={period.label()}")
    return books


def stored_file_names(books: DataFrame, max_bytes: int = 255) -> DataFrame:
    """Add ``stored_name``: the file name used on storage for each workbook.

    It is ``file_name`` unless that is longer than a file system allows or
    shared by another statement (names differing only in '/' or '\\'); then
    the first 60 characters of the name are followed by a digest of the
    statement key (the exact name, and the NIT when statements are grouped
    by it), so every statement keeps a file of its own.
    """
    w = Window.partitionBy("file_name")
    clash = (F.count(F.lit(1)).over(w) > 1) | (F.octet_length("file_name") > max_bytes)
    key = F.col("commerce_name")
    if "commerce_nit" in books.columns:
        key = F.concat_ws("|", F.coalesce(F.col("commerce_nit").cast("string"), F.lit("")), key)
    short = F.concat(F.substring(without_separators(F.col("commerce_name")), 1, 60), F.lit("-"),
                     F.substring(F.sha2(key, 256), 1, 16), F.lit(config.WORKBOOK_SUFFIX))
    return books.withColumn("stored_name", F.when(clash, short).otherwise(F.col("file_name")))


def write_workbooks(books: DataFrame, folder: str) -> int:
    """Write each workbook under ``folder``; returns the number written."""
    return write_files(stored_file_names(books), folder, name_col="stored_name").count()


FOLDERS_PER_TASK = 1000
_MARK_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

EXPORT_COLUMNS = ["FECHA_MES", "NOMBRE", "NIT", "successful_requests", "unsuccessful_requests",
                  "VALOR_COMISION", "VALOR_IVA", "VALOR_TOTAL"]


def statement_folder(nit: Column, name: Column) -> Column:
    """Folder of one (NIT, name) statement: NIT, a path-safe name and a digest of the exact name.

    The readable part keeps at most 60 characters of the name; the digest of
    the whole name keeps statements apart when their readable parts agree.
    """
    safe = F.substring(F.regexp_replace(without_separators(name), r"[^\w.-]", "_"), 1, 60)
    return F.concat_ws("-", F.coalesce(nit.cast("string"), F.lit("no_nit")), safe,
                       F.substring(F.sha2(name, 256), 1, 16))


def export_statements(invoices: DataFrame, target: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Write statement lines under ``target/period=<period>/statement=<folder>``.

    Lines are clustered by statement and ordered by month inside each
    folder. Exporting a period again replaces all of its folders. Returns the
    rows read back from the period.

    Each statement is one small file, so the write is spread over enough
    tasks for about ``FOLDERS_PER_TASK`` folders each; an explicit task count
    keeps adaptive execution from merging the small partitions into one. Tasks
    write and read the files themselves: a table writer's and a folder listing's
    cost per folder is many times that of a statement's few rows.
    """
    lines = statement_lines(invoices).select(
        statement_folder(F.col("commerce_nit"), F.col("commerce_name")).alias("statement"),
        "billing_month",
        month_label(F.col("billing_month")).alias("FECHA_MES"),
        F.col("commerce_name").alias("NOMBRE"),
        F.col("commerce_nit").alias("NIT"),
        "successful_requests", "unsuccessful_requests",
        F.col("commission_amount").alias("VALOR_COMISION"),
        F.col("vat_amount").alias("VALOR_IVA"),
        F.col("total_amount").alias("VALOR_TOTAL"))
    lines = cut_lineage(lines)
    folders = lines.select("statement").distinct().count()
    spark = invoices.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-folders // FOLDERS_PER_TASK))
    clustered = lines.repartition(tasks, "statement").sortWithinPartitions("statement", "billing_month")
    exported = clustered.drop("billing_month")
    path = f"{target}/period={period.label()}"
    # Writing no rows removes what the period held before and, once all files are there, marks it as complete.
    nothing = exported.limit(0).write.option("partitionOverwriteMode", "static").partitionBy("statement")
    nothing.mode("overwrite").option(_MARK_COMPLETE, "false").parquet(path)
    files = cut_lineage(write_groups(exported, path, "statement"))
    nothing.mode("append").option(_MARK_COMPLETE, "true").parquet(path)
    return read_groups(files, path, exported.select(*EXPORT_COLUMNS).schema)


def statement_export(spark: SparkSession, source_dir: str, target: str | None = None,
                     period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Export statement lines to one folder per (NIT, name) and read them back.

    Without ``target`` the export goes to ``statement_export`` under the
    session's warehouse folder.
    """
    target = target or output_location(spark, "statement_export", source_dir)
    return export_statements(invoices_of(BillingTables(spark, source_dir), period), target, period)


# Reference SQL for the statements, over the same tables.
def _escaped(expr: str) -> str:
    return (f"replace(replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#39;')")


def _money_text(expr: str) -> str:
    return f"format('{{:,.2f}}', CAST({expr} AS DOUBLE))"


_CELLS = [
    "strftime(billing_month, '%Y-%m')", "commerce_name", "CAST(commerce_nit AS VARCHAR)",
    _money_text("commission_amount"), _money_text("vat_amount"), _money_text("total_amount"),
]
_ROW_SQL = "'    <tr>\n' || " + " || ".join(
    f"'      <td>' || coalesce({_escaped(c)}, '') || '</td>\n'" for c in _CELLS) + " || '    </tr>\n'"
_LINE_ORDER_SQL = "billing_month, commerce_nit NULLS FIRST, commerce_email NULLS FIRST"

STATEMENT_TABLES_CTES = INVOICE_CTES + f""",
statement_tables AS (
  SELECT commerce_name,
         '{TABLE_HEAD}' || string_agg({_ROW_SQL}, '' ORDER BY {_LINE_ORDER_SQL}) || '{TABLE_TAIL}' AS html,
         count(*) AS line_count,
         first(commerce_email ORDER BY {_LINE_ORDER_SQL}) FILTER (WHERE commerce_email IS NOT NULL) AS recipient
  FROM invoice WHERE commerce_name IS NOT NULL GROUP BY commerce_name
)"""

STATEMENT_RECIPIENT_SQL = "WITH " + STATEMENT_TABLES_CTES + """
SELECT commerce_name, recipient, line_count FROM statement_tables"""

STATEMENT_HTML_SQL = "WITH " + STATEMENT_TABLES_CTES + """
SELECT commerce_name, html, line_count FROM statement_tables"""

_BODY_HEAD = (f"<p>{config.GREETING}</p>\n"
              f"<p>{config.INTRO.format(months=DEFAULT_PERIOD.month_phrase())}</p>\n")
_BODY_TAIL = f"\n<p>{config.ATTACHMENT_NOTE}</p>\n<p>{config.CLOSING}</p>\n"

STATEMENT_OUTBOX_SQL = "WITH " + STATEMENT_TABLES_CTES + f"""
SELECT commerce_name, recipient, '{DEFAULT_PERIOD.subject()}' AS subject,
       '{_BODY_HEAD}' || html || '{_BODY_TAIL}' AS html_body,
       regexp_replace(commerce_name, '[/\\\\]', '_', 'g') || '{config.WORKBOOK_SUFFIX}' AS attachment_name,
       recipient IS NOT NULL AS deliverable
FROM statement_tables"""

STATEMENT_EXPORT_SQL = "WITH " + INVOICE_CTES + """
SELECT strftime(billing_month, '%Y-%m') AS FECHA_MES, commerce_name AS NOMBRE, commerce_nit AS NIT,
       successful_requests, unsuccessful_requests, commission_amount AS VALOR_COMISION,
       vat_amount AS VALOR_IVA, total_amount AS VALOR_TOTAL
FROM invoice WHERE commerce_name IS NOT NULL"""
