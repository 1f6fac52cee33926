"""Demand planning from the shop's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.forecast import weekly_forecast
from lakeforge.sources.tables import read_table

KNOWN_WEEKS = 8
COMING_WEEKS = 4


def demand_forecast(spark: SparkSession, root: str, half_life: float = 26.0) -> DataFrame:
    """Each product's weekly demand: forecast for the coming four weeks, and forecast against actual for the last eight.

    Weeks are counted back from the latest order date. The half-life of 26
    weeks follows lasting changes of demand without chasing single weeks.
    """
    orders = read_table(spark, root, "retail_orders").select("orderNumber", "orderDate")
    # One row with two dates.
    span = orders.agg(F.min("orderDate").alias("_first"), F.max("orderDate").alias("_last"))
    demand = read_table(spark, root, "orderdetails").select("orderNumber", "productCode", "quantityOrdered").join(orders, "orderNumber")
    return weekly_forecast(
        demand, "productCode", "orderDate", "quantityOrdered", span.select("_first").scalar(), span.select("_last").scalar(), KNOWN_WEEKS, COMING_WEEKS, half_life
    )


# Reference SQL for DuckDB over the same tables.

DEMAND_FORECAST_SQL = """
WITH s AS (SELECT min(orderDate) AS a, max(orderDate) AS z FROM retail_orders),
d AS (SELECT productCode, quantityOrdered AS q, date_diff('day', orderDate, z) // 7 AS ago FROM orderdetails JOIN retail_orders USING (orderNumber), s),
n AS (SELECT date_diff('day', a, z) // 7 + 1 AS weeks FROM s),
w AS (SELECT generate_series AS ago, CASE WHEN generate_series >= 0 THEN 8 ELSE 0 END AS learned FROM generate_series(-4, 7)),
p AS (SELECT DISTINCT productCode FROM d)
SELECT productCode, CAST(z - CAST(w.ago * 7 + 6 AS INTEGER) AS DATE) AS week_start,
       CASE WHEN w.ago >= 0 THEN CAST(coalesce((SELECT sum(q) FROM d WHERE d.productCode = p.productCode AND d.ago = w.ago), 0) AS BIGINT) END AS actual,
       greatest(0, coalesce((SELECT sum(q * pow(0.5, (d.ago - learned) / 26)) FROM d WHERE d.productCode = p.productCode AND d.ago >= learned), 0)
                   / (SELECT sum(pow(0.5, (g - learned) / 26)) FROM (SELECT unnest(range(learned, weeks)) AS g FROM n))) AS forecast
FROM p, w, s
"""
