"""Profile jobs over the order exports, weather readings and survey answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.functions.numeric import finite_or_null, finite_pearson, pearson
from chartframe.functions.rules import EXACT_DISTINCT_ROW_LIMIT, default_aggregate
from chartframe.operators import profile, text_kinds
from chartframe.operators.columns import literal_rows, type_family
from chartframe.session import read_table, settle

RAW_TABLES = ["shop_orders", "station_weather", "survey_answers", "event_lines", "csv_lines",
              "file_listing", "sheet_cells", "sheet_styles"]
PROFILED_TABLES = ["shop_orders", "station_weather", "survey_answers"]
ORDER_MEASURES = ["quantity", "unit_price", "discount", "amount"]
WEATHER_READINGS = ["temp_c", "rain_mm", "wind_kmh", "humidity_pct"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(spark: SparkSession, tables: str, name: str, columns=None, medians=True) -> DataFrame:
    """Counts, ranges, distinct counts, role, grain, interest and missing code per column."""
    return tables_profile(spark, tables, {name: columns}, medians)


def tables_profile(spark: SparkSession, tables: str, columns=None, medians=True) -> DataFrame:
    """Profiles of several tables computed together (see ``profile.profile_tables``).

    ``columns`` has the names of each table's columns to profile, or None for all of them.
    """
    columns = columns or dict.fromkeys(PROFILED_TABLES)
    return frames_profile({n: read_table(spark, tables, n) for n in columns}, columns, medians)


def frames_profile(frames: dict[str, DataFrame], columns=None, medians=True) -> DataFrame:
    """Profiles with role, grain, interest and missing code, written once."""
    p = profile.profile_tables(frames, columns=columns, medians=medians)
    return settle(profile.missing_code(profile.interest(profile.grain(profile.classify(p)))))


def column_type_families(spark: SparkSession, tables: str) -> DataFrame:
    """The type family of every column of the raw tables, from their schemas."""
    rows = []
    for name in RAW_TABLES:
        schema = read_table(spark, tables, name).schema
        rows += [(name, f.name, type_family(f.dataType)) for f in schema.fields]
    return literal_rows(spark, rows, "table_name string, column_name string, family string")


def column_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Role of every column of the profiled tables (measure, dimension, temporal, id, ...)."""
    return tables_profile(spark, tables, medians=False).select("table_name", "column_name", "role", "ordered")


MEASURED = {"shop_orders": ORDER_MEASURES, "station_weather": WEATHER_READINGS}
TIMED = {"shop_orders": ["order_ts"], "station_weather": ["day"], "file_listing": ["modified"]}


def measure_interest(spark: SparkSession, tables: str) -> DataFrame:
    """How interesting each order and weather measure is to chart."""
    p = tables_profile(spark, tables, MEASURED, medians=False)
    return p.select("table_name", "column_name", "interest")


def time_grains(spark: SparkSession, tables: str) -> DataFrame:
    """Readable time grain of each time column."""
    p = tables_profile(spark, tables, TIMED, medians=False)
    return p.select("table_name", "column_name", "grain")


def missing_value_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Number columns that use a 999-like value for missing."""
    p = tables_profile(spark, tables, MEASURED)
    return p.select("table_name", "column_name", "code")


TOP_VALUE_COLUMNS = {"shop_orders": ["region", "channel", "product"], "station_weather": ["station"],
                     "survey_answers": ["city"]}


def category_top_values(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve most frequent values of each category column."""
    frames = []
    for t, cols in TOP_VALUE_COLUMNS.items():
        tv = profile.top_values(read_table(spark, tables, t), cols)
        frames.append(tv.withColumn("table_name", F.lit(t)))
    return union_all(frames).select("table_name", "column_name", "rank", "value", "count")


def _top_values_sql() -> str:
    parts = []
    for t, cols in TOP_VALUE_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
                         f"count(*) AS count FROM {t} WHERE {c} IS NOT NULL GROUP BY 3")
    body = " UNION ALL ".join(parts)
    return f"""
SELECT table_name, column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count DESC, value) AS INTEGER) AS rank
  FROM ({body})) WHERE rank <= 12
"""


CATEGORY_TOP_VALUES_SQL = _top_values_sql()


def ranked_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of order measures ranked by the strength of their correlation."""
    df = read_table(spark, tables, "shop_orders")
    names = sorted(ORDER_MEASURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), pearson(F.col(a), F.col(b)).alias("r"))
               for a, b in pairs]
    rows = df.agg(F.count(F.lit(1)).alias("n"), F.array(*structs).alias("s"))
    out = rows.filter(F.col("n") >= 10).select(F.explode("s").alias("p")).select("p.*")
    out = out.withColumn("r", finite_pearson(F.col("r"))).filter(F.col("r").isNotNull())
    w = Window.orderBy(F.desc(F.abs("r")), F.asc("a"), F.asc("b"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def weather_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, missing share, range, mean, spread and median of every weather reading."""
    p = profile.profile_counts(read_table(spark, tables, "station_weather"), "station_weather",
                               exact=True, columns=WEATHER_READINGS)
    return p.select(
        "column_name", "rows", "null_pct",
        finite_or_null(F.col("min_value")).alias("min_value"),
        finite_or_null(F.col("max_value")).alias("max_value"),
        finite_or_null(F.col("mean")).alias("mean_value"),
        finite_or_null(F.col("std")).alias("std_value"),
        finite_or_null(F.col("median")).alias("median_value"),
    )


def order_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct values of every order column, in one job."""
    return profile.distinct_counts(read_table(spark, tables, "shop_orders"))


def _distinct_sql() -> str:
    cols = ["order_id", "order_ts", "region", "product", "channel", "quantity", "unit_price", "discount",
            "amount", "customer_ref", "note", "source_file"]
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM shop_orders"
                              for c in cols)


ORDER_DISTINCT_COUNTS_SQL = _distinct_sql()


def order_distinct_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values per order column (HyperLogLog), flagged as estimates."""
    est = profile.approx_distinct_counts(read_table(spark, tables, "shop_orders"))
    return est.withColumn("about", F.lit(True))


def product_median_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median order amount per product with a bounded-memory quantile sketch."""
    df = read_table(spark, tables, "shop_orders")
    return df.groupBy(F.col("product").cast("string").alias("k")).agg(
        F.count("amount").alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, profile.MEDIAN_SKETCH_ACCURACY).alias("median"),
    )


def name_default_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Whether charts add up or average each number column, decided by its name."""
    rows = []
    for t in PROFILED_TABLES:
        for f in read_table(spark, tables, t).schema.fields:
            if type_family(f.dataType) == "numeric":
                rows.append((t, f.name))
    names = literal_rows(spark, rows, "table_name string, column_name string")
    return names.withColumn("agg", default_aggregate(F.col("column_name")))


def survey_text_signals(spark: SparkSession, tables: str) -> DataFrame:
    return text_kinds.text_signals(read_table(spark, tables, "survey_answers"))


def survey_text_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Survey text columns that hold dates."""
    return text_kinds.text_dates(survey_text_signals(spark, tables))


def survey_answers_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Answers per month by every survey text column that holds dates."""
    return text_kinds.dates_per_month(read_table(spark, tables, "survey_answers"), survey_text_signals(spark, tables))


def survey_symbol_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Survey text columns that are numbers with currency, percent or thousands separators."""
    return text_kinds.symbol_numbers(survey_text_signals(spark, tables))


def survey_mixed_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Survey text columns that are numbers with a few odd values."""
    return text_kinds.mixed_numbers(survey_text_signals(spark, tables))


def survey_typed_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The survey date column as a timestamp; text that is not an ISO date becomes null."""
    df = read_table(spark, tables, "survey_answers")
    typed = text_kinds.typed_view(df.withColumn("answered_on_text", F.col("answered_on")), ["answered_on"])
    return typed.select("answer_id", "answered_on_text", "answered_on")


def table_date_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Each table's date range from its time column with the most distinct values."""
    p = tables_profile(spark, tables, TIMED, medians=False)
    w = Window.partitionBy("table_name").orderBy(F.desc("distinct_count"), F.asc("column_name"))
    return (
        p.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        .select("table_name", "column_name", "min_time", "max_time")
    )


def order_column_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Reader's overview of the order columns: type, missing share, distinct, range, mean, kind."""
    p = table_profile(spark, tables, "shop_orders", medians=False)
    missing = F.round(F.try_divide((F.col("rows") - F.col("non_null")) * F.lit(100.0), F.col("rows")), 1)
    min_text = F.coalesce(F.col("min_text"), F.col("min_time").cast("string"), F.col("min_value").cast("string"))
    max_text = F.coalesce(F.col("max_text"), F.col("max_time").cast("string"), F.col("max_value").cast("string"))
    return p.select(
        "column_name", "data_type", missing.alias("missing_pct"), "distinct_count",
        F.when(F.col("family") == "numeric", F.col("mean")).alias("mean"),
        min_text.alias("min_text"), max_text.alias("max_text"), F.col("role").alias("kind"),
    )


def order_structure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the order columns that reveals no data value: type, missing share, distinct count, role."""
    p = profile.classify(profile.profile_counts(read_table(spark, tables, "shop_orders"), "shop_orders", medians=False))
    return settle(structure_only(p), "structure")  # only the masked profile is ever written


def structure_only(p: DataFrame) -> DataFrame:
    """Mask every value-bearing field of a profile (ranges, means, examples)."""
    return p.select(
        "position", "column_name", "data_type", "null_pct", "distinct_count", "role",
        F.lit(None).cast("string").alias("min_value"),
        F.lit(None).cast("string").alias("max_value"),
        F.lit(None).cast("double").alias("mean"),
    )


def large_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Order profile that switches to sketches above 2,000,000 rows, flagged as approximate."""
    df = read_table(spark, tables, "shop_orders")
    p = profile.profile_counts(df, "shop_orders", exact=df.count() <= EXACT_DISTINCT_ROW_LIMIT)
    return p.select(
        "column_name", "non_null",
        F.least(F.col("distinct_count"), F.col("non_null")).alias("distinct"),
        F.when(F.col("family") == "numeric", F.col("median")).alias("median"),
        "about",
    )


NAME_DEFAULT_AGGREGATES_SQL = r"""
SELECT table_name, column_name,
  CASE WHEN regexp_matches(column_name, '(?i)(avg|average|mean|rate|ratio|pct|percent|price|score|rating|age|temp|duration|latency|weight|height|margin|discount|length|stay|elapsed|wait|delay|speed|humidity|pressure|voltage)') THEN 'avg'
       WHEN regexp_matches(column_name, '(?i)(amount|total|revenue|sales|income|expense|cost|spend|profit|loss|qty|quantity|units|volume|count|number_of|^num_|^n_|clicks|views|visits|orders|sessions|impressions|downloads|bytes|hours|minutes|planned|actual|budget|forecast)')
         OR regexp_matches(column_name, '(?i)(^|[_\s.-])(rain(fall)?|precip\w*|snow(fall)?|passengers|tickets|cases|deaths|errors|requests|transactions|items|calls|messages|kwh|mwh|energy|consumption|usage|emissions)([_\s.-]|$)') THEN 'sum'
       ELSE 'avg' END AS agg
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'station_weather', 'survey_answers')
  AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'REAL')
"""

SURVEY_TYPED_DATES_SQL = r"""
WITH s AS (SELECT answer_id, answered_on AS answered_on_text, trim(answered_on, ' ') AS t FROM survey_answers),
p AS (SELECT *, regexp_matches(t, '^\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?$') AS ok,
             regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?)?',
                            ['y', 'mo', 'd', 'h', 'mi', 'sec']) AS x FROM s)
SELECT answer_id, answered_on_text,
       CASE WHEN ok THEN try(make_timestamp(CAST(x.y AS BIGINT), CAST(x.mo AS BIGINT), CAST(x.d AS BIGINT),
                                            CAST(coalesce(nullif(x.h, ''), '0') AS BIGINT),
                                            CAST(coalesce(nullif(x.mi, ''), '0') AS BIGINT),
                                            CAST(coalesce(nullif(x.sec, ''), '0') AS DOUBLE))) END AS answered_on
FROM p
"""
