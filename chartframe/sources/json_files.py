"""Whole JSON files: an array of objects, one object, or one object per line.

Input is one row per file, ``(file, body)``. Every file is parsed once, to variant values;
its objects become rows of their own, so a table over them reads only the keys it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(text: Column) -> Column:
    """How many JSON values a text holds, separated by commas; null if it is no JSON."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))


def parsed(files: DataFrame) -> DataFrame:
    """Add ``items``, the file's objects in order, and ``reason`` why there are none.

    Reasons: ``empty`` (no text), ``no JSON`` (as a whole none of the three forms, for example
    cut short), ``empty array`` and ``no objects`` (other values among the items).
    """
    space = r"^\s+|\s+$"
    files = files.withColumn("_text", F.regexp_replace(F.coalesce("body", F.lit("")), space, ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"\S"))
    single = _values(F.col("_text")) == 1
    files = files.withColumns({"_one": F.when(single, F.try_parse_json("_text")), "_lines": F.when(single, F.array().cast("array<string>")).otherwise(lines)})
    by_line = F.when(
        F.forall("_lines", lambda line: F.coalesce(_values(line) == 1, F.lit(False))), F.transform("_lines", lambda line: F.try_parse_json(line)))
    is_array = F.schema_of_variant("_one").startswith("ARRAY")
    items = F.when(F.col("_one").isNull(), by_line).when(is_array, F.col("_one").cast("array<variant>")).otherwise(F.array("_one"))
    files = files.withColumn("items", items)
    objects = F.forall("items", lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    reason = (
        F.when(F.col("_text") == "", "empty").when(F.col("items").isNull(), "no JSON")
        .when(F.size("items") == 0, "empty array").when(~objects, "no objects")
    )
    return files.withColumn("reason", reason).drop("_text", "_one", "_lines")


def file_objects(parsed_files: DataFrame) -> DataFrame:
    """One row per object: (file, item_no from 1, item)."""
    rows = parsed_files.where("reason is null").select("file", F.posexplode("items").alias("at", "item"))
    return rows.select("file", (F.col("at") + 1).cast("bigint").alias("item_no"), "item")
