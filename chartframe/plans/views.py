"""Run a plan's views: each view is an operator call, its rows written, its facts kept.

A view spec is a dict with ``id``, ``kind`` (line, bar, hist, scatter, heatmap, corr)
and the kind's arguments (``x``, ``y``, ``measure`` = {"agg", "column"}, ``grain``,
``split``, ``limit``, ``bins``, ``color``, ``columns``, ``filters``). One failing
view never stops the others: its failure is recorded in the manifest.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.keys import dim_key
from chartframe.functions.rules import LINE_ROW_LIMIT
from chartframe.operators import filters, insight, views
from chartframe.operators.columns import resolve_column

MANIFEST_SCHEMA = (
    "view_id string, kind string, status string, row_count bigint, truncated boolean, facts string, reason string"
)
KINDS = ("line", "bar", "hist", "scatter", "heatmap", "corr")


def _measure(spec: Mapping):
    m = spec.get("measure")
    if not m:
        return None
    return (m.get("agg", "count"), m.get("column"))


def view_rows(df: DataFrame, spec: Mapping) -> DataFrame:
    """The rows of one view over ``df`` (already filtered)."""
    kind = spec.get("kind")
    if kind == "line":
        return views.view_line(df, spec["x"], _measure(spec), spec.get("grain", "month"), spec.get("split"),
                               LINE_ROW_LIMIT + 1)
    if kind == "bar":
        return views.view_bar(df, spec["x"], _measure(spec), spec.get("limit", 15), spec.get("split"))
    if kind == "hist":
        return views.view_hist(df, spec["x"], spec.get("bins", 30))
    if kind == "scatter":
        return views.view_scatter(df, spec["x"], spec["y"], spec.get("color"))
    if kind == "heatmap":
        return views.view_heatmap(df, spec["x"], spec["y"], _measure(spec), spec.get("limit", 12))
    if kind == "corr":
        return views.view_corr(df, spec["columns"])
    raise ValueError(f"unknown view kind {kind!r}; use one of {', '.join(KINDS)}")


def view_facts(rows: DataFrame, spec: Mapping, kept: DataFrame) -> DataFrame:
    """One-row insight facts of a view's rows; split views also say how many groups exist."""
    facts = _facts(rows, spec, kept)
    if spec.get("split") and spec["kind"] in ("line", "bar"):
        split = resolve_column(kept, spec["split"])
        total = kept.agg(F.count_distinct(dim_key(F.col(f"`{split}`")))).scalar()
        shown = rows.agg(F.count_distinct("g")).scalar()
        facts = facts.select("*", shown.alias("groups_shown"), total.alias("groups_total"))
    return facts


def _facts(rows: DataFrame, spec: Mapping, kept: DataFrame) -> DataFrame:
    kind = spec["kind"]
    if kind == "line":
        if spec.get("split"):
            m = _measure(spec)
            additive = m is not None and m[0] in ("sum", "count")
            return insight.leader_facts(rows) if additive else insight.extremes_facts(rows)
        return insight.line_facts(rows)
    if kind == "bar":
        if spec.get("split"):
            return insight.heatmap_facts(rows.select(F.col("k").alias("kx"), F.col("g").alias("ky"), "v"))
        n = kept.agg(F.count_distinct(dim_key(F.col(f"`{resolve_column(kept, spec['x'])}`")))).scalar()
        return insight.bar_facts(rows, n)
    if kind == "hist":
        return insight.hist_peak(rows)
    if kind == "scatter":
        return insight.scatter_facts(rows)
    if kind == "heatmap":
        return insight.heatmap_facts(rows)
    names = list(spec["columns"])
    pos = F.lit(None).cast("int")
    i = 0
    for a_i, a in enumerate(names):
        for b in names[a_i + 1:]:
            pos = F.when((F.col("a") == a) & (F.col("b") == b), F.lit(i)).otherwise(pos)
            i += 1
    return insight.corr_facts(rows.withColumn("pos", pos).filter(F.col("pos").isNotNull()))


def run_views(df: DataFrame, specs: Sequence[Mapping], out: str, base: DataFrame | None = None) -> DataFrame:
    """Run every view over ``df``, write its rows to ``out/views/<id>``, return the manifest.

    ``base`` is the unfiltered table (for ``last`` filters). Rows are written with
    mode errorifexists, so an existing output is never overwritten.
    """
    spark: SparkSession = df.sparkSession
    base = base if base is not None else df
    manifest = []
    for spec in specs:
        vid, kind = str(spec.get("id")), str(spec.get("kind"))
        try:
            kept = filters.apply_filters(df, spec.get("filters") or [], base=base)
            rows = view_rows(kept, spec)
            path = f"{out}/views/{vid}"
            rows.write.mode("errorifexists").parquet(path)
            written = spark.read.parquet(path)
            n = written.count()
            truncated = kind == "line" and n > LINE_ROW_LIMIT
            shown = written.orderBy("t").limit(LINE_ROW_LIMIT) if truncated else written
            facts_row = view_facts(shown, spec, kept).select(F.to_json(F.struct("*")).alias("j")).first()
            manifest.append((vid, kind, "ok", min(n, LINE_ROW_LIMIT) if kind == "line" else n, truncated,
                             facts_row["j"] if facts_row else None, None))
        except Exception as exc:  # one failing view must not stop the run
            reason = str(exc).strip().splitlines()[0][:500] if str(exc).strip() else type(exc).__name__
            manifest.append((vid, kind, "failed", None, None, None, reason))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def write_manifest(manifest: DataFrame, out: str, extra: Mapping | None = None) -> DataFrame:
    """Write the manifest as JSON (and run-level facts beside it); return it read back."""
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out}/manifest")
    if extra:
        spark = manifest.sparkSession
        spark.createDataFrame([(json.dumps(extra, default=str),)], "run string").coalesce(1).write.mode(
            "errorifexists").text(f"{out}/run")
    return manifest.sparkSession.read.schema(MANIFEST_SCHEMA).json(f"{out}/manifest")
