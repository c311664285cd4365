"""Measures, key numbers and correlations over orders and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key
from chartframe.functions.numeric import finite_pearson, pearson, stable_round
from chartframe.jobs.order_views import orders, weather
from chartframe.jobs.sqltext import key, rounded
from chartframe.operators import filters, views
from chartframe.operators.measures import measure
from chartframe.operators.quantiles import grouped_aggregates


def channel_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Every chart aggregate at once per sales channel, in one pass."""
    df = orders(spark, tables)
    out = grouped_aggregates(
        df, [dim_key(F.col("channel"))],
        {
            "rows": measure("count"),
            "discounts": measure("count", "discount"),
            "customers": measure("count_distinct", "customer_ref"),
            "sum_amount": measure("sum", "amount"),
            "avg_price": measure("avg", "unit_price"),
            "min_amount": measure("min", "amount"),
            "max_amount": measure("max", "amount"),
        },
        {"median_amount": F.col("amount")},
        finish=stable_round,
    )
    return out.withColumnRenamed("_k0", "k").select(
        "k", "rows", "discounts", "customers", "sum_amount", "avg_price", "min_amount", "max_amount", "median_amount")


CHANNEL_MEASURES_SQL = f"""
SELECT {key('channel')} AS k, count(*) AS rows, count(discount) AS discounts,
       count(DISTINCT customer_ref) AS customers,
       {rounded('sum(CAST(amount AS DOUBLE))')} AS sum_amount,
       {rounded('avg(CAST(unit_price AS DOUBLE))')} AS avg_price,
       {rounded('min(CAST(amount AS DOUBLE))')} AS min_amount,
       {rounded('max(CAST(amount AS DOUBLE))')} AS max_amount,
       {rounded('median(CAST(amount AS DOUBLE))')} AS median_amount
FROM shop_orders GROUP BY 1
"""

PAGE_FILTER = [{"column": "channel", "op": "!=", "value": "partner"}]


def key_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """The four dashboard key numbers over the rows the page filter keeps."""
    kept = filters.apply_filters(orders(spark, tables), PAGE_FILTER)
    return kept.agg(
        measure("count").alias("rows"),
        measure("sum", "amount").alias("total_amount"),
        measure("sum", "quantity").alias("total_quantity"),
        measure("avg", "unit_price").alias("avg_price"),
        measure("avg", "discount").alias("avg_discount"),
    )


KEY_NUMBERS_SQL = f"""
SELECT count(*) AS rows, {rounded('sum(CAST(amount AS DOUBLE))')} AS total_amount,
       {rounded('sum(CAST(quantity AS DOUBLE))')} AS total_quantity,
       {rounded('avg(CAST(unit_price AS DOUBLE))')} AS avg_price,
       {rounded('avg(CAST(discount AS DOUBLE))')} AS avg_discount
FROM shop_orders WHERE channel IS NULL OR channel <> 'partner'
"""

ORDER_MEASURES = ["quantity", "unit_price", "discount", "amount"]


def order_measure_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r and pair count of every pair of order measures, in one pass."""
    return views.corr_pairs(orders(spark, tables), ORDER_MEASURES)


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(ORDER_MEASURES):
        for b in ORDER_MEASURES[i + 1:]:
            r = f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN isfinite({r}) THEN {rounded(r)} END AS r FROM shop_orders"
            )
    return "\nUNION ALL\n".join(parts)


ORDER_MEASURE_CORRELATIONS_SQL = _pairs_sql()


def station_temp_humidity_corr(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of temperature and humidity per station; null, never an error, when undefined."""
    df = weather(spark, tables)
    both = F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull()
    agg = df.groupBy("station").agg(
        F.count_if(both).alias("n"),
        pearson(F.col("temp_c"), F.col("humidity_pct")).alias("r"),
    )
    return agg.withColumn("r", stable_round(finite_pearson(F.col("r"))))


STATION_TEMP_HUMIDITY_CORR_SQL = f"""
SELECT station, count(*) FILTER (WHERE temp_c IS NOT NULL AND humidity_pct IS NOT NULL) AS n,
       CASE WHEN isfinite(corr(CAST(temp_c AS DOUBLE), CAST(humidity_pct AS DOUBLE)))
            THEN {rounded('corr(CAST(temp_c AS DOUBLE), CAST(humidity_pct AS DOUBLE))')} END AS r
FROM station_weather GROUP BY 1
"""
