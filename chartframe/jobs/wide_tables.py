"""Profiles of a plant's wide machine log and of a survey whose dates are text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.numeric import finite_or_null, stable_round
from chartframe.jobs.profiling import frames_profile
from chartframe.jobs.recommending import profile_notes, with_findings
from chartframe.operators import recommend, text_kinds
from chartframe.operators.columns import type_family
from chartframe.operators.correlation import correlations
from chartframe.session import read_table

#: Measures whose correlations a wide profile lists.
CORRELATED = 8


def sensor_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of every pair of number columns of the machine log, and their common readings."""
    log = read_table(spark, tables, "machine_log")
    numbers = [f.name for f in log.schema.fields if type_family(f.dataType) == "numeric" and f.name != "reading_id"]
    return correlations(log, numbers).select("a", "b", "n", stable_round(F.col("r")).alias("r"))


def machine_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Full profile of every column of the machine log, however many there are.

    Besides figures, role and grain it gives categories their top values, the most
    interesting measures their correlations, and every column its data-quality notes.
    """
    frames = {"machine_log": read_table(spark, tables, "machine_log")}
    p = frames_profile(frames)
    figures = {"min_value": "min_value", "max_value": "max_value", "mean": "mean_value", "std": "std_value", "median": "median_value"}
    return with_findings(frames, p, profile_notes(p), CORRELATED).select(
        "position", "column_name", "data_type", "null_pct", "distinct_count",
        *[finite_or_null(F.col(c)).alias(name) for c, name in figures.items()],
        F.col("min_time").alias("first_time"), F.col("max_time").alias("last_time"),
        "role", F.when(F.col("family") == "temporal", F.col("grain")).alias("grain"), "top", "correlations", "notes")


def survey_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the survey answers with text dates as times, and the line charts drafted over them."""
    answers = read_table(spark, tables, "survey_answers")
    dates = text_kinds.date_columns(answers)
    p = frames_profile({"survey_answers": text_kinds.typed_view(answers, dates)}, medians=False)
    lines = recommend.recommend_views(p).filter(F.col("kind") == "line").groupBy(F.col("x").alias("column_name")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("seq", "agg", "column", "grain", "split"))),
                    lambda s: F.struct(*[s[c].alias(c) for c in ("agg", "column", "grain", "split")])).alias("lines"))
    return p.join(lines, "column_name", "left").select(
        "column_name", "data_type", F.col("column_name").isin(dates).alias("from_text"), "null_pct", "distinct_count",
        F.col("min_time").alias("first_time"), F.col("max_time").alias("last_time"), "role",
        F.when(F.col("family") == "temporal", F.col("grain")).alias("grain"), "lines")
