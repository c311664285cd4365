"""Build a dashboard page from a plan: page filters, key numbers, views, facts, cube.

plan = {
  "filters": [page filters],
  "kpis": [{"agg", "column"}, ...]            # at most 4, over the page-filtered rows
  "views": [view specs]                        # see chartframe.plans.views
  "explorer": {"dims": [...], "grain": "month", "measures": [{"agg", "column"}]}
}
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chartframe.functions.keys import dim_key, time_bucket
from chartframe.operators import filters
from chartframe.operators.columns import col, data_type, resolve_column, type_family
from chartframe.operators.measures import measure
from chartframe.plans.views import run_views, write_manifest
from chartframe.sinks.files import refuse_existing


def kpi_row(kept: DataFrame, kpis) -> DataFrame:
    """Key numbers over the page-filtered rows, with the kept row count."""
    aggs = [measure("count").alias("rows")]
    for i, k in enumerate(kpis):
        aggs.append(measure(k.get("agg", "sum"), k.get("column")).alias(f"kpi{i}"))
    return kept.agg(*aggs)


def explorer_keys(df: DataFrame, dims, grain: str = "month"):
    keys = []
    for d in dims:
        name = resolve_column(df, d)
        if type_family(data_type(df, name)) == "temporal":
            keys.append(dim_key(time_bucket(col(name), grain)))
        else:
            keys.append(dim_key(col(name)))
    return keys


def build_dashboard(df: DataFrame, plan: Mapping, out: str) -> DataFrame:
    """Run the whole page and write it under ``out``; returns the view manifest.

    Written: ``views/<id>`` rows, ``kpis``, ``cube`` (when the plan has an explorer),
    ``manifest`` and ``run`` (kept rows, whether filters left nothing).
    """
    spark = df.sparkSession
    refuse_existing(spark, out)
    kept = filters.apply_filters(df, plan.get("filters") or [], base=df)
    kpis = kpi_row(kept, plan.get("kpis") or [])
    kpis.coalesce(1).write.mode("errorifexists").json(f"{out}/kpis")
    kept_rows = spark.read.json(f"{out}/kpis").first()["rows"]
    manifest = run_views(kept, plan.get("views") or [], out, base=df)
    explorer = plan.get("explorer")
    if explorer:
        from chartframe.jobs.explorer import write_explorer_cube

        keys = explorer_keys(kept, explorer["dims"], explorer.get("grain", "month"))
        measures = {"m0": measure("count")}
        for i, m in enumerate(explorer.get("measures") or [], start=1):
            measures[f"m{i}"] = measure(m.get("agg", "sum"), m.get("column"))
        write_explorer_cube(kept, keys, measures, f"{out}/cube")
    return write_manifest(manifest, out, {"kept_rows": kept_rows, "no_rows": kept_rows == 0})
