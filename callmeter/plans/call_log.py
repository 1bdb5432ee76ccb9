"""Jobs over the whole call log: storing it by date, and the peak call rate per merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmeter import schemas
from callmeter.operators.metering import count_where, is_successful, is_unsuccessful, tasks_for
from callmeter.session import output_location
from callmeter.sinks.tables import write_call_log
from callmeter.sources.tables import BillingTables


def call_log_by_date(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the call log in one folder per call date and return the totals of each date.

    A rerun replaces the whole table, so days that the log no longer has
    disappear. Calls without a time are kept under a NULL date. The table is
    ``output_dir``, by default ``call_log_by_date`` under the session's
    warehouse folder; the totals are read back from it.
    """
    target = output_dir or output_location(spark, "call_log_by_date", source_dir)
    write_call_log(BillingTables(spark, source_dir).calls, target, replace_all=True)
    stored = spark.read.schema(T.StructType([*schemas.CALLS.fields, T.StructField("call_date", T.DateType())]))
    return stored.parquet(target).groupBy("call_date").agg(
        F.count("*").alias("calls"), count_where(is_successful()).alias("successful_requests"),
        count_where(is_unsuccessful()).alias("unsuccessful_requests"),
        F.min("date_api_call").alias("first_call_at"), F.max("date_api_call").alias("last_call_at"))


def _seconds(at: Column) -> Column:
    """Whole seconds since 1970 of a wall-clock time, free of any time zone."""
    return (F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))


def peak_call_rate(spark: SparkSession, source_dir: str, span: int = 60) -> DataFrame:
    """Most calls that each merchant id made within any ``span`` seconds, and when that began.

    Call rows equal in every column are one call. Calls without a time don't
    count; those without an id form a merchant of their own.

    Each merchant's time is cut into slots of ten spans, so that a busy merchant
    is spread over many tasks. A call also goes to the slot before its own when a
    span that starts there can reach it. In a slot, one running count answers how
    many calls lie before a span's start and before its end. Calls are shuffled
    once, by slot; repeated rows meet there too.
    """
    slot_width = 10 * span
    calls = BillingTables(spark, source_dir).calls
    own_slot = F.floor(_seconds(F.col("date_api_call")) / slot_width)
    slot_before = F.floor((_seconds(F.col("date_api_call")) - span) / slot_width)
    placed = (calls.where(F.col("date_api_call").isNotNull())
              .withColumn("slot", F.explode(F.array_distinct(F.array(own_slot, slot_before))))
              .repartition(tasks_for(calls), "commerce_id", "slot").distinct()
              .groupBy("commerce_id", "slot", F.col("date_api_call").alias("start")).agg(F.count("*").alias("n"))
              .withColumn("is_start", F.col("slot") == F.floor(_seconds(F.col("start")) / slot_width)))
    # A span's end comes before calls at the same time, which it doesn't hold.
    begin = F.struct(F.col("start").alias("at"), F.lit(1).alias("is_call"), F.col("n"))
    end = F.struct((F.col("start") + F.make_dt_interval(secs=F.lit(span))).alias("at"), F.lit(0).alias("is_call"),
                   F.lit(0).cast("bigint").alias("n"))
    events = placed.select("commerce_id", "slot", "start", "is_start", F.explode(
        F.when(F.col("is_start"), F.array(begin, end)).otherwise(F.array(begin))).alias("e")).select("*", "e.*")
    until = (Window.partitionBy("commerce_id", "slot").orderBy("at", "is_call")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = events.withColumn("seen", F.sum("n").over(until)).where("is_start")
    spans = seen.groupBy("commerce_id", "slot", "start").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("is_call") == 1, F.col("n") - F.col("seen")).otherwise(F.col("seen"))).alias("held"))
    return (spans.groupBy("commerce_id")
            .agg(F.sum("n").alias("calls"), F.min(F.struct((-F.col("held")).alias("less"), "start")).alias("peak"))
            .select("commerce_id", "calls", (-F.col("peak.less")).alias("peak_calls"),
                    F.col("peak.start").alias("peak_start")))


# Reference SQL, over the same tables.
CALL_LOG_BY_DATE_SQL = """
SELECT CAST(date_api_call AS DATE) AS call_date, count(*) AS calls,
       count(*) FILTER (WHERE ask_status = 'Successful') AS successful_requests,
       count(*) FILTER (WHERE ask_status = 'Unsuccessful') AS unsuccessful_requests,
       min(date_api_call) AS first_call_at, max(date_api_call) AS last_call_at
FROM api_calls GROUP BY 1"""

PEAK_CALL_RATE_SQL = """
WITH once AS (SELECT DISTINCT * FROM api_calls WHERE date_api_call IS NOT NULL),
spans AS (
  SELECT commerce_id, date_api_call AS start, count(*) OVER (
           PARTITION BY commerce_id ORDER BY date_api_call
           RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS held
  FROM once)
SELECT commerce_id, count(*) AS calls, max(held) AS peak_calls, first(start ORDER BY held DESC, start) AS peak_start
FROM spans GROUP BY 1"""
