"""The forecast against what the next month brought, and on histories made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.forecast import medium_value_forecast
from shoplens.operators.report import monthly_report
from shoplens.plans import analytics
from shoplens.plans.reporting import purchase_facts

FEBRUARY = dt.date(2024, 2, 1)


def _facts(spark, rows):
    return spark.createDataFrame([(day, medium, "d", 1, value, 1, 1) for day, medium, value in rows], schemas.FACT)


def test_forecast_is_closer_than_last_month(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    actual = {r.traffic_source_medium: r.purchased_value_usd or 0.0
              for r in monthly_report(purchase_facts(spark, d)).where(F.col("report_month") == FEBRUARY).collect()}
    rows = analytics.medium_value_forecast(spark, d).collect()
    error = lambda column: sum(abs(r[column] - actual.get(r.traffic_source_medium, 0.0)) for r in rows)
    assert error("forecast_usd") < error("january_usd")


def test_steady_and_growing_sales(spark):
    days = [FEBRUARY - dt.timedelta(days=n) for n in range(1, 113)]
    steady = [(day, medium, 2.0) for day in days for medium in ("organic", None)]
    later = [(FEBRUARY, "organic", 1e6), (dt.date(2023, 11, 1), "closed", None)]
    got = {tuple(r) for r in medium_value_forecast(_facts(spark, steady + later), FEBRUARY).collect()}
    assert got == {("organic", 62.0, 58.0), ("(not set)", 62.0, 58.0), ("closed", 0.0, 0.0)}
    doubling = [(day, "organic", 2.0 ** -((FEBRUARY - day).days - 1 >= 28)) for day in days[:56]]
    assert medium_value_forecast(_facts(spark, doubling), FEBRUARY).first().forecast_usd == round(29 * 2 ** (57 / 56), 2)


def test_short_history_has_no_trend(spark):
    assert medium_value_forecast(_facts(spark, [(dt.date(2024, 1, 31), "organic", 28.0)]), FEBRUARY).first().forecast_usd == 29.0
    assert medium_value_forecast(_facts(spark, []), FEBRUARY).count() == 0
