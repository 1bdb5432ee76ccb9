"""Declared schemas of the input tables and of the invoice lines."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
GROSS = T.DecimalType(24, 4)
UNIT_PRICE = T.DecimalType(12, 4)
RATE = T.DecimalType(5, 4)

CALLS = T.StructType([
    T.StructField("date_api_call", T.TimestampNTZType()),
    T.StructField("commerce_id", T.StringType()),
    T.StructField("ask_status", T.StringType()),
    T.StructField("is_related", T.IntegerType()),
])

MERCHANTS = T.StructType([
    T.StructField("commerce_id", T.StringType()),
    T.StructField("commerce_nit", T.LongType()),
    T.StructField("commerce_name", T.StringType()),
    T.StructField("commerce_status", T.StringType()),
    T.StructField("commerce_email", T.StringType()),
])

CONTRACTS = T.StructType([
    T.StructField("commerce_nit", T.LongType()),
    T.StructField("plan_id", T.StringType()),
])

PRICE_TIERS = T.StructType([
    T.StructField("plan_id", T.StringType()),
    T.StructField("min_units", T.LongType()),
    T.StructField("max_units", T.LongType()),
    T.StructField("unit_price", UNIT_PRICE),
])

DISCOUNT_BANDS = T.StructType([
    T.StructField("plan_id", T.StringType()),
    T.StructField("min_failures", T.LongType()),
    T.StructField("max_failures", T.LongType()),
    T.StructField("rate", RATE),
])

CALL_FEED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

STATUS_HISTORY = T.StructType([
    T.StructField("commerce_id", T.StringType()),
    T.StructField("commerce_status", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

MAIL_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("commerce_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
])

# Parsed feed rows: one per accepted (feed_file, line_no).
INGESTED_CALLS = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("date_api_call", T.TimestampNTZType()),
    T.StructField("commerce_id", T.StringType()),
    T.StructField("ask_status", T.StringType()),
    T.StructField("is_related", T.IntegerType()),
])

IDENTITY = ["commerce_name", "commerce_nit", "commerce_email"]

INVOICE_COLUMNS = [
    "billing_month", "commerce_name", "commerce_nit", "commerce_email",
    "successful_requests", "unsuccessful_requests", "plan_id", "unit_price",
    "discount_rate", "commission_amount", "vat_amount", "total_amount", "pricing_status",
]

INVOICES = T.StructType([
    T.StructField("billing_month", T.DateType()),
    T.StructField("commerce_name", T.StringType()),
    T.StructField("commerce_nit", T.LongType()),
    T.StructField("commerce_email", T.StringType()),
    T.StructField("successful_requests", T.LongType()),
    T.StructField("unsuccessful_requests", T.LongType()),
    T.StructField("plan_id", T.StringType()),
    T.StructField("unit_price", UNIT_PRICE),
    T.StructField("discount_rate", RATE),
    T.StructField("commission_amount", MONEY),
    T.StructField("vat_amount", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("pricing_status", T.StringType()),
])

# Running monthly counts per merchant id kept by the monthly-usage stream.
MONTHLY_COUNTS = T.StructType([
    T.StructField("commerce_id", T.StringType()),
    T.StructField("billing_month", T.DateType()),
    T.StructField("successful_requests", T.LongType()),
    T.StructField("unsuccessful_requests", T.LongType()),
    T.StructField("other_requests", T.LongType()),
])

# Failed calls and reached discount per NIT and month kept by the discount watch.
DISCOUNT_WATCH = T.StructType([
    T.StructField("commerce_nit", T.LongType()),
    T.StructField("billing_month", T.DateType()),
    T.StructField("plan_id", T.StringType()),
    T.StructField("unsuccessful_requests", T.LongType()),
    T.StructField("discount_rate", RATE),
])
