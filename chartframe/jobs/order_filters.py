"""Dashboard filters over the order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.jobs.order_views import orders
from chartframe.operators import filters


def _kept(spark: SparkSession, tables: str, specs: list[dict], *columns: str) -> DataFrame:
    df = orders(spark, tables)
    return filters.apply_filters(df, specs).select(*columns)


def region_equals(spark, tables):
    """Orders whose region is exactly 'North'."""
    return _kept(spark, tables, [{"column": "region", "op": "=", "value": "North"}], "order_id", "region")


REGION_EQUALS_SQL = "SELECT order_id, region FROM shop_orders WHERE region = 'North'"


def region_not_equals(spark, tables):
    """Orders whose region is not exactly 'North', missing regions kept."""
    return _kept(spark, tables, [{"column": "region", "op": "!=", "value": "North"}], "order_id", "region")


REGION_NOT_EQUALS_SQL = "SELECT order_id, region FROM shop_orders WHERE region IS NULL OR region <> 'North'"


def quantity_price_compare(spark, tables):
    """Orders with quantity >= 5 and unit price < 20."""
    specs = [{"column": "quantity", "op": ">=", "value": 5}, {"column": "unit_price", "op": "<", "value": 20}]
    return _kept(spark, tables, specs, "order_id", "quantity", "unit_price")


QUANTITY_PRICE_COMPARE_SQL = """
SELECT order_id, quantity, unit_price FROM shop_orders
WHERE CAST(quantity AS DOUBLE) >= 5 AND CAST(unit_price AS DOUBLE) < 20
"""


def first_quarter_2024(spark, tables):
    """Orders placed from 2024-01-01 to 2024-03-31 midnight, both ends included."""
    specs = [{"column": "order_ts", "op": "between", "value": "2024-01-01", "to": "2024-03-31"}]
    return _kept(spark, tables, specs, "order_id", "order_ts")


FIRST_QUARTER_2024_SQL = """
SELECT order_id, order_ts FROM shop_orders
WHERE order_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""


def product_in_list(spark, tables):
    """Orders of three listed product codes, matched exactly."""
    specs = [{"column": "product", "op": "in", "values": ["SKU-00017", "SKU-00003", "sku-00005"]}]
    return _kept(spark, tables, specs, "order_id", "product")


PRODUCT_IN_LIST_SQL = """
SELECT order_id, product FROM shop_orders WHERE product IN ('SKU-00017', 'SKU-00003', 'sku-00005')
"""


def channel_not_in_list(spark, tables):
    """Orders whose channel is neither 'web' nor 'store', missing channels kept."""
    specs = [{"column": "channel", "op": "not_in", "values": ["web", "store"]}]
    return _kept(spark, tables, specs, "order_id", "channel")


CHANNEL_NOT_IN_LIST_SQL = """
SELECT order_id, channel FROM shop_orders WHERE channel IS NULL OR channel NOT IN ('web', 'store')
"""


def discount_missing(spark, tables):
    """Orders without a discount."""
    return _kept(spark, tables, [{"column": "discount", "op": "is_null"}], "order_id", "amount")


DISCOUNT_MISSING_SQL = "SELECT order_id, amount FROM shop_orders WHERE discount IS NULL"


def with_note(spark, tables):
    """Orders that carry a note."""
    return _kept(spark, tables, [{"column": "note", "op": "not_null"}], "order_id", "note")


WITH_NOTE_SQL = "SELECT order_id, note FROM shop_orders WHERE note IS NOT NULL"


def note_contains(spark, tables):
    """Orders whose note contains 'ReN', ignoring case."""
    return _kept(spark, tables, [{"column": "note", "op": "contains", "value": "ReN"}], "order_id", "note")


NOTE_CONTAINS_SQL = "SELECT order_id, note FROM shop_orders WHERE contains(lower(note), 'ren')"


def customer_starts_with(spark, tables):
    """Orders whose customer reference starts with 'c0001', ignoring case."""
    specs = [{"column": "customer_ref", "op": "starts_with", "value": "c0001"}]
    return _kept(spark, tables, specs, "order_id", "customer_ref")


CUSTOMER_STARTS_WITH_SQL = "SELECT order_id, customer_ref FROM shop_orders WHERE starts_with(lower(customer_ref), 'c0001')"


def recent_web_orders(spark, tables):
    """Web orders of the last three months, counted back from the latest order of the whole table."""
    specs = [{"column": "order_ts", "op": "last", "n": 3, "unit": "month"},
             {"column": "channel", "op": "=", "value": "web"}]
    return _kept(spark, tables, specs, "order_id", "order_ts")


RECENT_WEB_ORDERS_SQL = """
SELECT order_id, order_ts FROM shop_orders
WHERE order_ts > (SELECT max(order_ts) FROM shop_orders) - INTERVAL 3 MONTH AND channel = 'web'
"""

PAGE_FILTERS = [
    {"column": "region", "op": "!=", "value": "North"},
    {"column": "amount", "op": "between", "value": 10, "to": 100},
]
VIEW_FILTERS = [{"column": "order_ts", "op": "last", "n": 1, "unit": "year"}]


def page_and_view_filters(spark, tables):
    """Page filters, then a view's own filter, all joined by AND."""
    df = orders(spark, tables)
    page = filters.apply_filters(df, PAGE_FILTERS)
    return filters.apply_filters(page, VIEW_FILTERS, base=df).select("order_id", "region", "amount", "order_ts")


PAGE_AND_VIEW_FILTERS_SQL = """
SELECT order_id, region, amount, order_ts FROM shop_orders
WHERE (region IS NULL OR region <> 'North') AND CAST(amount AS DOUBLE) BETWEEN 10 AND 100
  AND order_ts > (SELECT max(order_ts) FROM shop_orders) - INTERVAL 1 YEAR
"""

FILTER_SETS = {
    "s1": [{"column": "channel", "op": "=", "value": "web"}],
    "s2": [{"column": "product", "op": "=", "value": "SKU-99999"}],
    "s3": [{"column": "region", "op": "=", "value": "north"}],
}


def filter_set_counts(spark, tables):
    """Rows kept by each of three filter sets, flagging sets that keep nothing."""
    return filters.kept_rows(orders(spark, tables), FILTER_SETS)


FILTER_SET_COUNTS_SQL = """
SELECT 's1' AS set_id, count(*) FILTER (WHERE channel = 'web') AS kept FROM shop_orders
UNION ALL SELECT 's2', count(*) FILTER (WHERE product = 'SKU-99999') FROM shop_orders
UNION ALL SELECT 's3', count(*) FILTER (WHERE region = 'north') FROM shop_orders
"""
FILTER_SET_COUNTS_SQL = f"SELECT set_id, kept, kept = 0 AS no_rows FROM ({FILTER_SET_COUNTS_SQL})"


def phone_order_stats(spark, tables):
    """Range, mean, median of unit price and the time range of the phone orders."""
    kept = filters.apply_filters(orders(spark, tables), [{"column": "channel", "op": "=", "value": "phone"}])
    return kept_row_stats(kept, "unit_price", "order_ts")


def kept_row_stats(kept: DataFrame, value: str, time: str) -> DataFrame:
    """Labels of a filtered chart: row count, range / mean / median of a value, time range."""
    x = F.col(value).cast("double")
    return kept.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        F.avg(x).alias("mean_value"),
        F.median(x).alias("median_value"),
        F.min(F.col(time).cast("timestamp_ntz")).alias("min_time"),
        F.max(F.col(time).cast("timestamp_ntz")).alias("max_time"),
    )
