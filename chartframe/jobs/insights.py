"""Insight facts of the dashboard views over orders and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key
from chartframe.jobs.order_views import WEATHER_READINGS, orders, weather
from chartframe.jobs.sqltext import key, month, quarter, rounded
from chartframe.operators import insight, views


def monthly_amount_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Points, first and last point and peak of the monthly amount line."""
    rows = views.view_line(orders(spark, tables), "order_ts", ("sum", "amount"), "month")
    return insight.line_facts(rows)


MONTHLY_AMOUNT_FACTS_SQL = f"""
WITH p AS (SELECT {month('order_ts')} AS t, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
           FROM shop_orders WHERE order_ts IS NOT NULL GROUP BY 1),
q AS (SELECT * FROM p WHERE v IS NOT NULL),
a AS (SELECT count(*) AS points, arg_min(t, t) AS ft, arg_min(v, t) AS fv, arg_max(t, t) AS lt, arg_max(v, t) AS lv,
             (SELECT t FROM q ORDER BY v DESC, t LIMIT 1) AS pt, (SELECT v FROM q ORDER BY v DESC, t LIMIT 1) AS pv FROM q)
SELECT points, CASE WHEN points >= 2 THEN ft END AS first_t, CASE WHEN points >= 2 THEN fv END AS first_v,
       CASE WHEN points >= 2 THEN lt END AS last_t, CASE WHEN points >= 2 THEN lv END AS last_v,
       CASE WHEN points >= 2 THEN pt END AS peak_t, CASE WHEN points >= 2 THEN pv END AS peak_v FROM a
"""


def quarterly_amount_change(spark: SparkSession, tables: str) -> DataFrame:
    """Percent change of quarterly amount, only when both end quarters are fully covered."""
    df = orders(spark, tables)
    rows = views.view_line(df, "order_ts", ("sum", "amount"), "quarter")
    rng = df.agg(F.struct(F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi"))).scalar()
    return insight.change_facts(rows, "quarter", rng.getField("lo"), rng.getField("hi"))


QUARTERLY_AMOUNT_CHANGE_SQL = f"""
WITH q AS (SELECT {quarter('order_ts')} AS t, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
           FROM shop_orders WHERE order_ts IS NOT NULL GROUP BY 1 HAVING v IS NOT NULL),
a AS (SELECT count(*) AS n, arg_min(t, t) AS ft, arg_min(v, t) AS fv, arg_max(t, t) AS lt, arg_max(v, t) AS lv FROM q),
r AS (SELECT min(order_ts) AS lo, max(order_ts) AS hi FROM shop_orders),
f AS (SELECT *, CASE WHEN n < 2 THEN 'too few points'
                     WHEN NOT (fv > 0) THEN 'start not positive'
                     WHEN CAST(lo AS DATE) > CAST(ft AS DATE)
                          OR CAST(hi AS DATE) < last_day(CAST(lt AS DATE) + INTERVAL 2 MONTH) THEN 'partly covered'
                END AS reason FROM a, r)
SELECT CASE WHEN n >= 2 THEN fv END AS first_v, CASE WHEN n >= 2 THEN lv END AS last_v,
       CASE WHEN reason IS NULL THEN (lv - fv) / fv * 100.0 END AS change_pct, reason FROM f
"""


def region_amount_leader(spark: SparkSession, tables: str) -> DataFrame:
    """Region with the largest amount in the monthly line split by region, and its share."""
    rows = views.view_line(orders(spark, tables), "order_ts", ("sum", "amount"), "month", split="region")
    return insight.leader_facts(rows)


REGION_AMOUNT_LEADER_SQL = f"""
WITH top AS (SELECT {key('region')} AS g FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, g LIMIT 8),
p AS (SELECT {month('order_ts')} AS t, {key('region')} AS g, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
      FROM shop_orders WHERE order_ts IS NOT NULL AND {key('region')} IN (SELECT g FROM top) GROUP BY 1, 2),
gt AS (SELECT g, {rounded('sum(v)')} AS total FROM p WHERE v IS NOT NULL GROUP BY 1),
a AS (SELECT count(*) AS groups, {rounded('sum(total)')} AS all_total,
             (SELECT g FROM gt ORDER BY total DESC, g LIMIT 1) AS lg,
             (SELECT total FROM gt ORDER BY total DESC, g LIMIT 1) AS lt FROM gt)
SELECT CASE WHEN groups > 1 AND all_total > 0 THEN lg END AS leader,
       CASE WHEN groups > 1 AND all_total > 0 THEN lt END AS leader_total,
       CASE WHEN groups > 1 AND all_total > 0 THEN CAST(floor(100.0 * lt / all_total + 0.5) AS BIGINT) END AS share_pct
FROM a
"""


def channel_price_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Highest and lowest quarterly average price point over the channels."""
    rows = views.view_line(orders(spark, tables), "order_ts", ("avg", "unit_price"), "quarter", split="channel")
    return insight.extremes_facts(rows)


CHANNEL_PRICE_EXTREMES_SQL = f"""
WITH top AS (SELECT {key('channel')} AS g FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, g LIMIT 8),
p AS (SELECT {quarter('order_ts')} AS t, {key('channel')} AS g, {rounded('avg(CAST(unit_price AS DOUBLE))')} AS v
      FROM shop_orders WHERE order_ts IS NOT NULL AND {key('channel')} IN (SELECT g FROM top) GROUP BY 1, 2),
q AS (SELECT * FROM p WHERE v IS NOT NULL),
hi AS (SELECT t, g, v FROM q ORDER BY v DESC, t, g LIMIT 1),
lo AS (SELECT t, g, v FROM q ORDER BY v ASC, t, g LIMIT 1),
n AS (SELECT count(*) AS points FROM q)
SELECT points,
  CASE WHEN points >= 2 THEN (SELECT t FROM hi) END AS high_t, CASE WHEN points >= 2 THEN (SELECT g FROM hi) END AS high_g,
  CASE WHEN points >= 2 THEN (SELECT v FROM hi) END AS high_v,
  CASE WHEN points >= 2 THEN (SELECT t FROM lo) END AS low_t, CASE WHEN points >= 2 THEN (SELECT g FROM lo) END AS low_g,
  CASE WHEN points >= 2 THEN (SELECT v FROM lo) END AS low_v
FROM n
"""


def product_bar_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Facts of the top-15 product bar chart."""
    df = orders(spark, tables)
    bars = views.view_bar(df, "product", ("sum", "amount"), limit=15)
    n_keys = df.agg(F.count_distinct(dim_key(F.col("product")))).scalar()
    return insight.bar_facts(bars, n_keys)


PRODUCT_BAR_FACTS_SQL = f"""
WITH bars AS (SELECT {key('product')} AS k, {rounded('sum(CAST(amount AS DOUBLE))')} AS v
              FROM shop_orders GROUP BY 1 ORDER BY v DESC NULLS LAST, k LIMIT 15),
r AS (SELECT * FROM bars WHERE v IS NOT NULL AND k <> '(empty)'),
a AS (SELECT count(*) AS n, {rounded('sum(v)')} AS total,
             (SELECT k FROM r ORDER BY v DESC, k LIMIT 1) AS tk, (SELECT v FROM r ORDER BY v DESC, k LIMIT 1) AS tv,
             (SELECT k FROM r ORDER BY v ASC, k DESC LIMIT 1) AS lk, (SELECT v FROM r ORDER BY v ASC, k DESC LIMIT 1) AS lv
      FROM r),
s AS (SELECT count(*) AS shown, max(CASE WHEN k = '(empty)' THEN v END) AS missing_v FROM bars),
d AS (SELECT count(DISTINCT {key('product')}) AS keys FROM shop_orders)
SELECT tk AS top_k, tv AS top_v,
       CASE WHEN n >= 2 AND total > 0 THEN CAST(floor(100.0 * tv / total + 0.5) AS BIGINT) END AS share_pct,
       CASE WHEN n >= 2 THEN lk END AS low_k, CASE WHEN n >= 2 THEN lv END AS low_v,
       (n >= 2 AND tv = lv) AS all_equal, missing_v, CASE WHEN keys > shown THEN keys END AS of_about
FROM a, s, d
"""


def wind_histogram_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Peak bin of the wind-speed histogram and the column's range, mean and median."""
    df = weather(spark, tables)
    peak = insight.hist_peak(views.hist_bins(df, "wind_kmh", 30))
    x = F.col("wind_kmh").cast("double")
    stats = df.agg(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mean"),
                            F.median(x).alias("median"))).scalar()
    return peak.select(
        "peak_a", "peak_b", "peak_v",
        stats.getField("lo").alias("min_value"), stats.getField("hi").alias("max_value"),
        stats.getField("mean").alias("mean_value"), stats.getField("median").alias("median_value"),
    )


def station_scatter_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation facts of temperature against humidity for station ST-000000."""
    df = weather(spark, tables).filter(F.col("station") == "ST-000000")
    pts = views.view_scatter(df, "temp_c", "humidity_pct")
    return insight.scatter_facts(pts)


def heatmap_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Highest cell of the region by channel heatmap of order counts."""
    cells = views.view_heatmap(orders(spark, tables), "region", "channel", ("count", None), limit=8)
    return insight.heatmap_facts(cells)


HEATMAP_PEAK_SQL = f"""
WITH tx AS (SELECT {key('region')} AS kx FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, kx LIMIT 8),
ty AS (SELECT {key('channel')} AS ky FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, ky LIMIT 8),
c AS (SELECT {key('region')} AS kx, {key('channel')} AS ky, count(*) AS v FROM shop_orders
      WHERE {key('region')} IN (SELECT kx FROM tx) AND {key('channel')} IN (SELECT ky FROM ty) GROUP BY 1, 2),
one AS (SELECT 1 AS x)
SELECT c.kx, c.ky, c.v FROM one LEFT JOIN (SELECT * FROM c ORDER BY v DESC, kx, ky LIMIT 1) c ON TRUE
"""


def weather_strongest_pair(spark: SparkSession, tables: str) -> DataFrame:
    """The most strongly correlated pair of weather readings, with a strength word."""
    pairs = views.corr_pairs(weather(spark, tables), WEATHER_READINGS)
    order = {}
    for i, a in enumerate(WEATHER_READINGS):
        for b in WEATHER_READINGS[i + 1:]:
            order[(a, b)] = len(order)
    pos = F.lit(None).cast("int")
    for (a, b), i in order.items():
        pos = F.when((F.col("a") == a) & (F.col("b") == b), F.lit(i)).otherwise(pos)
    return insight.corr_facts(pairs.withColumn("pos", pos))
