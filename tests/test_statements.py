"""Statements: recipients, HTML, outbox, workbooks and export, checked line by line."""

from __future__ import annotations

import datetime as dt
import html
import os
import re
from decimal import Decimal

import pytest

from callmeter.config import DEFAULT_PERIOD
from callmeter.plans import statements
from callmeter.plans.invoices import monthly_invoices
from callmeter.schemas import INVOICES
from callmeter.sinks.workbook import read_cells


def money(v):
    return None if v is None else f"{v:,.2f}"


def sort_key(r):
    return (r.billing_month, r.commerce_nit is not None, r.commerce_nit or 0,
            r.commerce_email is not None, r.commerce_email or "")


def by_statement(rows):
    out = {}
    for r in rows:
        if r.commerce_name is not None:
            out.setdefault(r.commerce_name, []).append(r)
    return {k: sorted(v, key=sort_key) for k, v in out.items()}


def odd_invoices(spark):
    # Made-up invoice lines with awkward names, NULL NIT and emails, and namesakes.
    line = lambda m, name, nit, email, s, amt: (
        dt.date(2024, m, 1), name, nit, email, s, 1, "A", Decimal("300.0000"), Decimal("0.0000"),
        amt, None if amt is None else (amt * Decimal("0.19")).quantize(Decimal("0.01")),
        None if amt is None else amt + (amt * Decimal("0.19")).quantize(Decimal("0.01")), "priced")
    rows = [
        line(8, "A&B <Ltda>/Ñ", 10, "b@x.example", 2, Decimal("600.00")),
        line(7, "A&B <Ltda>/Ñ", 10, None, 1, Decimal("300.00")),
        line(7, "A&B <Ltda>/Ñ", None, "z@x.example", 3, None),
        line(7, "A&B <Ltda>/Ñ", 9, "a@x.example", 4, Decimal("1234567.50")),
        line(7, "solo\\name", 11, None, 5, Decimal("0.00")),
        line(7, None, 12, "n@x.example", 6, Decimal("1.00")),
    ]
    return spark.createDataFrame(rows, INVOICES)


def test_recipient_is_first_line_email(spark, sf01):
    inv = monthly_invoices(spark, sf01).collect()
    want = {}
    for name, lines in by_statement(inv).items():
        emails = [r.commerce_email for r in lines if r.commerce_email is not None]
        want[name] = (emails[0] if emails else None, len(lines))
    got = {r.commerce_name: (r.recipient, r.line_count)
           for r in statements.statement_recipient(spark, sf01).collect()}
    assert got == want


def _cells(table_html):
    rows = re.findall(r"<tr>\n(.*?)    </tr>", table_html, flags=re.S)
    return [[html.unescape(c) for c in re.findall(r"<td>(.*?)</td>", row)] for row in rows]


def _expected_html_cells(lines):
    return [[r.billing_month.strftime("%Y-%m"), r.commerce_name,
             "" if r.commerce_nit is None else str(r.commerce_nit),
             money(r.commission_amount) or "", money(r.vat_amount) or "", money(r.total_amount) or ""]
            for r in lines]


def test_html_tables_list_lines_in_order(spark):
    inv = odd_invoices(spark)
    got = {r.commerce_name: r for r in statements.html_tables(statements.statement_lines(inv)).collect()}
    want = by_statement(inv.collect())
    assert set(got) == set(want)
    for name, lines in want.items():
        assert got[name].line_count == len(lines)
        assert _cells(got[name].html) == _expected_html_cells(lines)
        for cell_text in re.findall(r"<td>(.*?)</td>", got[name].html):
            assert "<" not in cell_text and ">" not in cell_text
            assert "&" not in re.sub(r"&(amp|lt|gt|quot|#39);", "", cell_text)


def test_statement_html_on_tables(spark, sf01):
    inv = monthly_invoices(spark, sf01).collect()
    got = {r.commerce_name: r.html for r in statements.statement_html(spark, sf01).collect()}
    want = by_statement(inv)
    assert set(got) == set(want)
    for name, lines in want.items():
        assert _cells(got[name]) == _expected_html_cells(lines)


def test_outbox_messages(spark):
    inv = odd_invoices(spark)
    rows = {r.commerce_name: r for r in statements.outbox(inv).collect()}
    assert set(rows) == {"A&B <Ltda>/Ñ", "solo\\name"}
    first = rows["A&B <Ltda>/Ñ"]
    # July lines sort NULL NIT first, so its email is the first one found.
    assert first.recipient == "z@x.example" and first.deliverable
    assert first.subject == "Resumen de Facturación - Julio y Agosto 2024"
    assert first.attachment_name == "A&B <Ltda>_Ñ_factura.xlsx"
    assert "julio y agosto de 2024" in first.html_body
    assert first.html_body.count("<tr>") == 4
    solo = rows["solo\\name"]
    assert solo.recipient is None and solo.deliverable is False
    assert solo.attachment_name == "solo_name_factura.xlsx"


def _expected_workbook(lines):
    header = ["FECHA_MES", "NOMBRE", "NIT", "successful_requests", "unsuccessful_requests",
              "VALOR_COMISION", "VALOR_IVA", "VALOR_TOTAL"]
    body = [[r.billing_month.strftime("%Y-%m"), r.commerce_name, r.commerce_nit,
             r.successful_requests, r.unsuccessful_requests,
             money(r.commission_amount), money(r.vat_amount), money(r.total_amount)] for r in lines]
    return [header] + body


def _trim(rows):
    return [list(r) + [None] * (8 - len(r)) for r in rows]


def test_workbooks_decode_to_lines(spark):
    inv = odd_invoices(spark)
    books = {r.commerce_name: r for r in statements.workbooks(inv).collect()}
    want = by_statement(inv.collect())
    assert set(books) == set(want)
    for name, lines in want.items():
        assert _trim(read_cells(books[name].content)) == _expected_workbook(lines)
    again = {r.commerce_name: r.content for r in statements.workbooks(inv).collect()}
    assert all(again[n] == books[n].content for n in books)


def test_statement_workbooks_on_tables(spark, sf01, scratch_dir):
    inv = monthly_invoices(spark, sf01).collect()
    books = statements.statement_workbooks(spark, sf01)
    got = {r.commerce_name: r for r in books.collect()}
    want = by_statement(inv)
    assert set(got) == set(want)
    for name, lines in want.items():
        assert _trim(read_cells(got[name].content)) == _expected_workbook(lines)
    written = statements.write_workbooks(books, scratch_dir)
    assert written == len(got)
    stored = {r.commerce_name: r.stored_name
              for r in statements.stored_file_names(books).select("commerce_name", "stored_name").collect()}
    assert len(set(stored.values())) == len(stored)
    for name, row in got.items():
        with open(os.path.join(scratch_dir, stored[name]), "rb") as fh:
            assert fh.read() == row.content


def test_export_round_trip(spark, scratch_dir):
    inv = odd_invoices(spark)
    target = os.path.join(scratch_dir, "export")
    got = statements.export_statements(inv, target, DEFAULT_PERIOD).collect()
    want = [r for r in inv.collect() if r.commerce_name is not None]
    norm = lambda rows: sorted(((r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in rows), key=repr)
    assert norm(got) == norm([(r.billing_month.strftime("%Y-%m"), r.commerce_name, r.commerce_nit,
                               r.successful_requests, r.unsuccessful_requests, r.commission_amount,
                               r.vat_amount, r.total_amount) for r in want])
    period_dir = os.path.join(target, f"period={DEFAULT_PERIOD.label()}")
    folders = os.listdir(period_dir)
    assert len([f for f in folders if f.startswith("statement=")]) == 4
    again = statements.export_statements(inv, target, DEFAULT_PERIOD).collect()
    assert norm(again) == norm(got)


def test_statement_export_on_tables(spark, sf01, scratch_dir):
    got = statements.statement_export(spark, sf01, os.path.join(scratch_dir, "exp")).count()
    want = len([r for r in monthly_invoices(spark, sf01).collect() if r.commerce_name is not None])
    assert got == want


@pytest.mark.parametrize("job,sql", [
    (statements.statement_recipient, statements.STATEMENT_RECIPIENT_SQL),
    (statements.statement_html, statements.STATEMENT_HTML_SQL),
    (statements.statement_outbox, statements.STATEMENT_OUTBOX_SQL),
], ids=["recipient", "html", "outbox"])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_statements_match_reference(spark, request, folder, job, sql):
    from tests.oracle import assert_same_rows
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_statements_by_nit_and_name(spark, scratch_dir):
    inv = odd_invoices(spark)
    by = statements.BY_NIT_AND_NAME
    messages = {(r.commerce_nit, r.commerce_name): r for r in statements.outbox(inv, by=by).collect()}
    assert set(messages) == {(10, "A&B <Ltda>/Ñ"), (9, "A&B <Ltda>/Ñ"), (None, "A&B <Ltda>/Ñ"), (11, "solo\\name")}
    assert messages[(10, "A&B <Ltda>/Ñ")].recipient == "b@x.example"
    assert messages[(10, "A&B <Ltda>/Ñ")].html_body.count("<tr>") == 2
    books = statements.workbooks(inv, by=by)
    decoded = {(r.commerce_nit, r.commerce_name): read_cells(r.content) for r in books.collect()}
    assert len(decoded[(10, "A&B <Ltda>/Ñ")]) == 3
    assert statements.write_workbooks(books, scratch_dir) == 4
    assert len([n for n in os.listdir(scratch_dir) if n.endswith(".xlsx")]) == 4


def test_export_replaces_the_whole_period(spark, sf001, odd_dir, scratch_dir):
    from callmeter.plans.statements import statement_export

    statement_export(spark, odd_dir, scratch_dir).count()
    again = statement_export(spark, sf001, scratch_dir).count()
    assert again == statement_export(spark, sf001, scratch_dir + "/alone").count()


def test_export_costs_no_task_per_folder(spark, sf01, scratch_dir):
    context = spark.sparkContext
    context.setJobGroup("export", "one export")
    rows = statements.statement_export(spark, sf01, scratch_dir).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("export") for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    period = f"{scratch_dir}/period={DEFAULT_PERIOD.label()}"
    folders = [f for f in os.listdir(period) if f.startswith("statement=")]
    assert 0 < max(tasks) <= 8 < len(folders)
    # The files are an ordinary table, and complete.
    assert "_SUCCESS" in os.listdir(period)
    stored = spark.read.parquet(period).select(*statements.EXPORT_COLUMNS).collect()
    assert sorted(stored, key=repr) == sorted(rows, key=repr)


def test_jobs_store_what_they_return(spark, sf001, scratch_dir):
    for _ in range(2):  # a second run changes nothing
        messages = statements.statement_outbox(spark, sf001, f"{scratch_dir}/outbox")
        books = statements.statement_workbooks(spark, sf001, f"{scratch_dir}/books")
        assert spark.read.parquet(f"{scratch_dir}/outbox").count() == messages.count() > 0
        files = os.listdir(f"{scratch_dir}/books/period={DEFAULT_PERIOD.label()}")
        assert len([f for f in files if f.endswith(".xlsx")]) == books.count()
