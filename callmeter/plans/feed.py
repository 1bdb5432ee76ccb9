"""Jobs over the raw call feed: ingestion, load audit, late usage and rebilling.

The feed arrives as text files, one per gateway node and day, sometimes
twice and sometimes days late. Parsing is column expressions only; a file
delivered twice is reduced to its first delivery by a keyed aggregation on
(feed_file, line_no), whose partial step collapses the copies before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.config import DEFAULT_PERIOD, BillingPeriod
from callmeter.functions.time import billing_month
from callmeter.operators import feed
from callmeter.operators.filters import filter_period
from callmeter.operators.metering import count_where, identity_usage, is_successful, is_unsuccessful
from callmeter.plans.invoices import invoice_ctes, price_lines
from callmeter.operators.validation import assert_billable
from callmeter.schemas import IDENTITY, INVOICE_COLUMNS
from callmeter.session import cut_lineage, output_location
from callmeter.sinks.tables import append_new_keys, upsert
from callmeter.sources.tables import BillingTables

CLOSE_LAG_DAYS = 2


def call_feed_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the feed; returns its typed call rows, one per accepted (feed_file, line_no).

    Accepted rows not loaded before are added to the table ``calls`` in
    ``output_dir``, rejected lines with their reason to ``quarantine``. The
    default is ``call_feed_ingest`` under the session's warehouse folder.
    """
    target = output_dir or output_location(spark, "call_feed_ingest", source_dir)
    return load_feed(spark, source_dir, f"{target}/calls", f"{target}/quarantine")


def load_feed(spark: SparkSession, source_dir: str, calls_path: str, quarantine_path: str) -> DataFrame:
    """Parse the feed table of ``source_dir`` into the call and quarantine tables."""
    return load_feed_rows(BillingTables(spark, source_dir).call_feed, calls_path, quarantine_path)


def load_feed_rows(feed_rows: DataFrame, calls_path: str, quarantine_path: str) -> DataFrame:
    """Parse feed rows, append new accepted rows and quarantined lines, and return all accepted rows.

    Both targets are keyed by (feed_file, line_no) and stored by the day the
    file was received. Lines already loaded are looked up by file, not by
    day, so a file delivered again on a later day adds nothing. The feed is
    parsed once and stored for both tables.
    """
    parsed = feed.parse_lines(feed.first_deliveries(feed_rows))
    accepted, rejected = feed.split_lines(cut_lineage(parsed))
    keys = ["feed_file", "line_no"]
    append_new_keys(accepted.withColumn("received_date", F.to_date("received_at")),
                    calls_path, keys, ["received_date"], narrow_by=["feed_file"])
    append_new_keys(rejected.withColumn("received_date", F.to_date("received_at")),
                    quarantine_path, keys, ["received_date"], narrow_by=["feed_file"])
    return accepted


def feed_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per received file: deliveries, line classes, accepted call span, first arrival."""
    distinct = (BillingTables(spark, source_dir).call_feed.groupBy("feed_file", "line_no", "line")
                .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")))
    kind = F.col("line_kind")
    lines = feed.parse_lines(distinct).groupBy("feed_file").agg(
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(0)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("line_count"),
        count_where(kind == feed.HEADER_LINE).alias("header_lines"),
        count_where(kind == feed.BLANK_LINE).alias("blank_lines"),
        count_where(kind == feed.ACCEPTED).alias("accepted_lines"),
        count_where(kind == feed.REJECTED).alias("rejected_lines"),
        F.min("date_api_call").alias("first_call"),
        F.max("date_api_call").alias("last_call"))
    return lines.select(
        "feed_file", "deliveries", "line_count", "header_lines", "blank_lines",
        "accepted_lines", "rejected_lines", "first_call", "last_call", "first_received")


def month_close(call_time, close_lag_days: int = CLOSE_LAG_DAYS):
    """When the month of ``call_time`` closes: 00:00 of the next month plus the lag."""
    return F.date_add(F.add_months(billing_month(call_time), 1), close_lag_days).cast("timestamp_ntz")


def late_usage_adjustments(spark: SparkSession, source_dir: str,
                           close_lag_days: int = CLOSE_LAG_DAYS) -> DataFrame:
    """Calls received after their month closed, per merchant id and month."""
    accepted, _ = feed.ingest(BillingTables(spark, source_dir).call_feed)
    late = accepted.where(F.col("received_at") >= month_close(F.col("date_api_call"), close_lag_days))
    return (late.groupBy("commerce_id", billing_month(F.col("date_api_call")).alias("billing_month"))
            .agg(count_where(is_successful()).alias("late_successful"),
                 count_where(is_unsuccessful()).alias("late_unsuccessful"),
                 F.count(F.lit(1)).alias("late_calls")))


REBILL_KEY = ["billing_month", *IDENTITY]


def rebilled_lines(calls: DataFrame, t: BillingTables, period: BillingPeriod = DEFAULT_PERIOD,
                   close_lag_days: int = CLOSE_LAG_DAYS) -> DataFrame:
    """All invoice lines after late calls are billed, each with what it was before.

    ``calls`` are ingested feed rows with ``received_at``. Lines are priced
    twice: closed, from rows received before their month closed, and
    final, from all rows. Both come from one aggregation per (commerce_id,
    month) that counts all rows and on-time rows side by side, so the call
    rows are read and parsed once. ``change`` is 'added' for final lines
    without a closed line, 'updated' where the counts differ, else NULL.
    """
    on_time = F.col("received_at") < month_close(F.col("date_api_call"), close_lag_days)
    per_id = (filter_period(calls, period).where(F.col("commerce_id").isNotNull())
              .groupBy("commerce_id", billing_month(F.col("date_api_call")).alias("billing_month"))
              .agg(count_where(is_successful()).alias("s_all"),
                   count_where(is_unsuccessful()).alias("u_all"),
                   count_where(on_time).alias("n_closed"),
                   count_where(is_successful() & on_time).alias("s_closed"),
                   count_where(is_unsuccessful() & on_time).alias("u_closed")))

    def lines(counts: DataFrame) -> DataFrame:
        usage = identity_usage(counts, t.merchants)
        return price_lines(usage, t.contracts, t.price_tiers, t.discount_bands)

    final = lines(per_id.select("commerce_id", "billing_month",
                                F.col("s_all").alias("successful_requests"),
                                F.col("u_all").alias("unsuccessful_requests")))
    closed = lines(per_id.where(F.col("n_closed") > 0).select(
        "commerce_id", "billing_month",
        F.col("s_closed").alias("successful_requests"),
        F.col("u_closed").alias("unsuccessful_requests"))).select(
        *[F.col(k).alias(f"c_{k}") for k in REBILL_KEY],
        F.col("successful_requests").alias("closed_successful"),
        F.col("unsuccessful_requests").alias("closed_unsuccessful"),
        F.col("total_amount").alias("closed_total_amount"))
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"c_{k}")) for k in REBILL_KEY])
    joined = final.join(closed, match, "left")
    absent = F.col("c_billing_month").isNull()
    differs = ((F.col("successful_requests") != F.col("closed_successful"))
               | (F.col("unsuccessful_requests") != F.col("closed_unsuccessful")))
    return (joined.withColumn("change", F.when(absent, F.lit("added")).when(differs, F.lit("updated")))
            .select(*REBILL_KEY, "change", "closed_successful", "closed_unsuccessful",
                    "closed_total_amount", *[c for c in INVOICE_COLUMNS if c not in REBILL_KEY]))


def invoice_rebill_merge(spark: SparkSession, source_dir: str, invoice_table: str | None = None,
                         period: BillingPeriod = DEFAULT_PERIOD,
                         close_lag_days: int = CLOSE_LAG_DAYS) -> DataFrame:
    """Bill the feed with its late calls; returns the invoice lines that this adds or updates.

    These lines are merged by key into ``invoice_table`` (by default
    ``invoice_rebill`` under the session's warehouse folder), as a closed period left
    it; all its other lines stay as they are. A stopped run can be repeated.
    """
    t = BillingTables(spark, source_dir)
    assert_billable(t.merchants, t.contracts, t.price_tiers, t.discount_bands)
    accepted, _ = feed.ingest(t.call_feed)
    changes = cut_lineage(rebilled_lines(accepted, t, period, close_lag_days).where(F.col("change").isNotNull()))
    merge_rebill(changes, invoice_table or output_location(spark, "invoice_rebill", source_dir))
    return changes


def merge_rebill(changes: DataFrame, invoice_table: str) -> None:
    """Upsert rebilled lines into the invoice table by key, other lines untouched."""
    upsert(changes.select(*INVOICE_COLUMNS), invoice_table, REBILL_KEY, ["billing_month"])


# Reference SQL over the raw feed. ``feed_lines`` holds every row with its
# cleaned text; ``ingested`` the first delivery of each line, classified and
# parsed.
FEED_CTES = r"""
feed_lines AS (
  SELECT feed_file, line_no, received_at, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS clean
  FROM call_feed
),
first_lines AS (
  SELECT feed_file, line_no, min(received_at) AS received_at, arg_min(clean, received_at) AS clean
  FROM feed_lines GROUP BY 1, 2
),
split AS (
  SELECT *, string_split(clean, ',') AS f FROM first_lines
),
fields AS (
  SELECT *, len(f) AS nf,
         regexp_replace(f[1], '^"(.*)"$', '\1', 's') AS f1,
         regexp_replace(f[2], '^"(.*)"$', '\1', 's') AS f2,
         regexp_replace(f[3], '^"(.*)"$', '\1', 's') AS f3,
         regexp_replace(f[4], '^"(.*)"$', '\1', 's') AS f4
  FROM split
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
          AND (length(f1) = 10 OR (CAST(substr(f1, 12, 2) AS INT) < 24 AND CAST(substr(f1, 15, 2) AS INT) < 60
                                   AND CAST(substr(f1, 18, 2) AS INT) < 60))
         THEN try_strptime(
           CASE WHEN length(f1) = 10 THEN f1 || ' 00:00:00.000000'
                WHEN length(f1) = 19 THEN replace(f1, 'T', ' ') || '.000000'
                ELSE rpad(replace(f1, 'T', ' '), 26, '0') END,
           '%Y-%m-%d %H:%M:%S.%f') END AS t
  FROM fields
),
ingested AS (
  SELECT *,
    CASE WHEN trim(clean) = '' THEN 'blank'
         WHEN clean = 'date_api_call,commerce_id,ask_status,is_related' THEN 'header'
         WHEN nf = 4 AND t IS NOT NULL AND f4 IN ('1', '0', '', 'NULL') THEN 'accepted'
         ELSE 'rejected' END AS kind
  FROM timed
),
accepted AS (
  SELECT feed_file, line_no, received_at, CAST(t AS TIMESTAMP) AS date_api_call,
         nullif(f2, '') AS commerce_id, nullif(f3, '') AS ask_status,
         CASE WHEN f4 IN ('0', '1') THEN CAST(f4 AS INTEGER) END AS is_related
  FROM ingested WHERE kind = 'accepted'
)"""

CALL_FEED_INGEST_SQL = "WITH " + FEED_CTES + "\nSELECT * FROM accepted"

PARSE_CALL_TIME_SQL = "WITH " + FEED_CTES + r""",
raw AS (
  SELECT feed_file, line_no, regexp_replace(split_part(clean, ',', 1), '^"(.*)"$', '\1', 's') AS f1
  FROM feed_lines
  WHERE trim(clean) <> '' AND clean <> 'date_api_call,commerce_id,ask_status,is_related'
),
parsed AS (
  SELECT feed_file, line_no, f1 AS raw_time,
    CASE WHEN regexp_full_match(f1, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
          AND (length(f1) = 10 OR (CAST(substr(f1, 12, 2) AS INT) < 24 AND CAST(substr(f1, 15, 2) AS INT) < 60
                                   AND CAST(substr(f1, 18, 2) AS INT) < 60))
         THEN try_strptime(
           CASE WHEN length(f1) = 10 THEN f1 || ' 00:00:00.000000'
                WHEN length(f1) = 19 THEN replace(f1, 'T', ' ') || '.000000'
                ELSE rpad(replace(f1, 'T', ' '), 26, '0') END,
           '%Y-%m-%d %H:%M:%S.%f') END AS call_time
  FROM raw
)
SELECT feed_file, line_no, raw_time, CAST(call_time AS TIMESTAMP) AS call_time, call_time IS NOT NULL AS valid
FROM parsed"""

FEED_LOAD_AUDIT_SQL = "WITH " + FEED_CTES + """
SELECT i.feed_file, d.deliveries, count(*) AS line_count,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'accepted') AS accepted_lines,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected_lines,
       CAST(min(t) FILTER (WHERE kind = 'accepted') AS TIMESTAMP) AS first_call,
       CAST(max(t) FILTER (WHERE kind = 'accepted') AS TIMESTAMP) AS last_call,
       d.first_received
FROM ingested i JOIN (SELECT feed_file, count(*) FILTER (WHERE line_no = 1) AS deliveries,
                             min(received_at) AS first_received FROM call_feed GROUP BY 1) d
  ON i.feed_file = d.feed_file
GROUP BY i.feed_file, d.deliveries, d.first_received"""

LATE_USAGE_ADJUSTMENTS_SQL = "WITH " + FEED_CTES + """
SELECT commerce_id, CAST(date_trunc('month', date_api_call) AS DATE) AS billing_month,
       count(*) FILTER (WHERE ask_status = 'Successful') AS late_successful,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS late_unsuccessful,
       count(*) AS late_calls
FROM accepted
WHERE received_at >= date_trunc('month', date_api_call) + INTERVAL 1 MONTH + INTERVAL 2 DAY
GROUP BY 1, 2"""

INVOICE_REBILL_MERGE_SQL = "WITH " + FEED_CTES + """,
on_time AS (
  SELECT * FROM accepted
  WHERE received_at < date_trunc('month', date_api_call) + INTERVAL 1 MONTH + INTERVAL 2 DAY
),""" + invoice_ctes("accepted", "_final") + "," + invoice_ctes("on_time", "_closed") + """
SELECT f.billing_month, f.commerce_name, f.commerce_nit, f.commerce_email,
       CASE WHEN c.billing_month IS NULL THEN 'added' ELSE 'updated' END AS change,
       c.successful_requests AS closed_successful, c.unsuccessful_requests AS closed_unsuccessful,
       c.total_amount AS closed_total_amount,
       f.successful_requests, f.unsuccessful_requests, f.plan_id, f.unit_price, f.discount_rate,
       f.commission_amount, f.vat_amount, f.total_amount, f.pricing_status
FROM invoice_final f LEFT JOIN invoice_closed c
  ON f.billing_month = c.billing_month
 AND f.commerce_name IS NOT DISTINCT FROM c.commerce_name
 AND f.commerce_nit IS NOT DISTINCT FROM c.commerce_nit
 AND f.commerce_email IS NOT DISTINCT FROM c.commerce_email
WHERE c.billing_month IS NULL
   OR f.successful_requests <> c.successful_requests
   OR f.unsuccessful_requests <> c.unsuccessful_requests"""
