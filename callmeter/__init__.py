"""Usage metering and billing on Spark.

Joins an API call log to a merchant table, counts successful and failed calls
per merchant and month, prices them from tariff tables (volume tiers and
failure discounts), adds VAT in exact decimal arithmetic and produces invoice
lines, per-merchant statements and an outbox of ready-to-send messages.

Every step is a DataFrame transformation, so the work runs on the cluster:
operators take and return DataFrames, and the jobs in :mod:`callmeter.plans`
read a folder of tables and return the result of one billing question.
"""

import sys

from pyspark import cloudpickle

from callmeter.config import BillingPeriod, DEFAULT_PERIOD

# Functions of this package that run in Python tasks (workbook encoding, file
# writes) travel with the task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["BillingPeriod", "DEFAULT_PERIOD"]
