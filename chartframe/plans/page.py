"""A dashboard page of lines, bars and histograms from one scan of its table.

Every row that passes the page filters is tagged with the views whose own filters it
passes, and all views are added up together: per month, per category or per value. These
sums are small and written once; each view's rows, its facts and the page's manifest are
then read off them, however many views the page has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key, time_bucket
from chartframe.functions.numeric import is_finite, stable_round
from chartframe.operators import filters, insight
from chartframe.operators.columns import col, resolve_column
from chartframe.operators.quantiles import exact_median
from chartframe.session import settle
from chartframe.sinks.files import refuse_existing
from chartframe.sources import inventory

FILTERS = "array<struct<column: string, op: string, values: array<string>>>"
VALUE_KEYS = ("value", "to", "n", "unit")


def filter_values(spec: Mapping) -> list[str]:
    """All values of a filter as text, in the order in which they are written."""
    return [str(v) for v in spec.get("values") or [spec[k] for k in VALUE_KEYS if k in spec]]


def _tag(df: DataFrame, base: DataFrame, view: Mapping) -> Column:
    """What one view takes of a row: its key, number and time; null if its filters drop the row."""
    x = col(resolve_column(df, view["x"]))
    kind, none = view["kind"], F.lit(None)
    key = {"line": lambda: time_bucket(x, view.get("grain", "month")), "bar": lambda: dim_key(x), "hist": lambda: none}[kind]()
    measured = col(resolve_column(df, view["column"])) if view.get("column") else F.lit(1)
    taken = F.struct(
        F.lit(view["id"]).alias("view_id"), key.cast("string").alias("key"), (x if kind == "hist" else none).cast("double").alias("x"),
        measured.cast("double").alias("v"), (x if kind == "line" else none).cast("timestamp_ntz").alias("time"))
    passes = reduce(lambda a, b: a & b, [filters.condition(df, f, base) for f in view.get("filters") or []], F.lit(True))
    return F.when(passes, taken)


def view_sums(df: DataFrame, views: Sequence[Mapping], page_filters: Sequence[Mapping] = ()) -> DataFrame:
    """Sums of all views in one scan: (view_id, key, x, n, v, first_time, last_time)."""
    tags = F.array(*[_tag(df, df, view) for view in views])
    rows = filters.apply_filters(df, page_filters, df).select(F.inline(F.filter(tags, lambda t: t.isNotNull())))
    return rows.groupBy("view_id", "key", "x").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def _histogram(values: DataFrame, bins: int) -> tuple[DataFrame, DataFrame]:
    """Bins (a, b, v) of counted finite values, and one row with their range, mean and median."""
    x, n = F.col("x"), F.col("n")
    facts = values.agg(F.min(x).alias("low"), F.max(x).alias("high"), (F.sum(x * n) / F.sum(n)).alias("mean"))
    ends = facts.select("low", "high")
    width = (F.col("high") - F.col("low")) / bins
    at = F.when(width > 0, F.least(F.floor((x - F.col("low")) / width), F.lit(bins - 1))).otherwise(0)
    low = F.when(width > 0, F.col("low") + at * width).otherwise(F.col("low") - 0.5)
    high = F.when(width > 0, F.col("low") + (at + 1) * width).otherwise(F.col("low") + 0.5)
    # one row beside every value
    rows = values.join(F.broadcast(ends)).select(F.round(low, 9).alias("a"), F.round(high, 9).alias("b"), "n")
    median = exact_median(values, [], x, n).select("median")
    return rows.groupBy("a", "b").agg(F.sum("n").alias("v")), facts.join(median, how="left")


def view_results(sums: DataFrame, view: Mapping) -> tuple[DataFrame, DataFrame]:
    """A view's rows and its facts (one row: low, high, mean, median, change_pct), from the page's sums."""
    own = sums.where(F.col("view_id") == view["id"])
    none = F.lit(None).cast("double")
    nothing = own.agg(*[F.max(none).alias(c) for c in ("low", "high", "mean", "median")])
    if view["kind"] == "hist":
        rows, facts = _histogram(own.where(is_finite(F.col("x"))), view.get("bins", 30))
        return rows, facts.withColumn("change_pct", none)
    rows = own.where(F.col("key").isNotNull()).select("key", stable_round(F.col("v")).alias("v"))
    if view["kind"] == "bar":
        return rows.orderBy(F.desc_nulls_last("v"), "key").limit(view.get("limit", 15)).withColumnRenamed("key", "k"), nothing.withColumn("change_pct", none)
    rows = rows.withColumnRenamed("key", "t")
    first, last = (own.agg(end).scalar() for end in (F.min("first_time"), F.max("last_time")))
    change = insight.change_facts(rows, view.get("grain", "month"), first, last).select("change_pct")
    return rows, nothing.join(change)


def files_manifest(listing: DataFrame) -> DataFrame:
    """The inventory behind a page: (status, path, reason, files) of read, skipped and ignored files."""
    none = F.lit(None).cast("string")
    read = inventory.inventory(listing).select(F.lit("read").alias("status"), F.col("rel").alias("path"), none.alias("reason"), F.lit(1).alias("files"))
    skipped = inventory.skipped(listing).select(F.lit("skipped").alias("status"), F.col("rel").alias("path"), "reason", F.lit(1).alias("files"))
    ignored = inventory.ignored_by_type(listing).select(F.lit("ignored").alias("status"), none.alias("path"), F.col("extension").alias("reason"), "files")
    return read.unionByName(skipped).unionByName(ignored)


def build_page(df: DataFrame, views: Sequence[Mapping], page_filters: Sequence[Mapping], listing: DataFrame, out: str) -> DataFrame:
    """Write ``views/<id>``, ``manifest`` and ``files`` under ``out``; returns the manifest.

    The manifest has one row per view: its filters (those of the page first), the rows they
    keep, the rows written, and facts: range, mean and median of a histogram's values, and a
    line's percent change if the data cover both of its ends whole.
    """
    spark = df.sparkSession
    refuse_existing(spark, out)
    sums = settle(view_sums(df, views, page_filters), "page-sums")
    found = []
    for view in views:
        rows, facts = view_results(sums, view)
        path = f"{out}/views/{view['id']}"
        rows.write.parquet(path)
        used = [(f["column"], f["op"], filter_values(f)) for f in [*page_filters, *(view.get("filters") or [])]]
        head = spark.createDataFrame([(view["id"], view["kind"], used)], f"view_id string, kind string, filters {FILTERS}")
        counts = sums.where(F.col("view_id") == view["id"]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("kept_rows"))
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        found.append(head.join(counts).join(written).join(facts))
    # each view's facts are found by tasks of their own; one task only writes the few rows
    settle(reduce(lambda a, b: a.unionByName(b), found), "page-facts").coalesce(1).write.json(f"{out}/manifest", ignoreNullFields=False)
    settle(files_manifest(listing), "page-files").coalesce(1).write.json(f"{out}/files")
    numbers = ", ".join(f"{c} double" for c in ("low", "high", "mean", "median", "change_pct"))
    return spark.read.schema(f"view_id string, kind string, filters {FILTERS}, kept_rows bigint, row_count bigint, {numbers}").json(f"{out}/manifest")
