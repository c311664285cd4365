"""A folder of delimited and JSON files into dataset tables, whatever their encoding and form.

Files with the same column names, ignoring case and order, are one dataset. The run writes
``datasets/<id>`` (one table each), ``files`` (what was read) and ``skipped`` (what was not,
with a reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.session import settle
from chartframe.sinks.files import refuse_existing
from chartframe.sources import json_files
from chartframe.sources.delimited import HEADER_MATCH_FIELDS, value_types
from chartframe.sources.delimited_tables import typed_value, unique_names
from chartframe.sources.encoded_text import decoded, text_records
from chartframe.sources.readers import folder_files

DELIMITED, JSON = r"(?i)\.(csv|tsv|tab)$", r"(?i)\.(json|jsonl|ndjson)$"


def delimited_rows(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers (file, names) and rows (file, row_no, values in the order of the sorted names).

    A record is a row if it has as many fields as the header and does not repeat it.
    """
    records = settle(text_records(texts), "file-records")
    names = F.transform("fields", lambda name, at: F.struct(F.lower(name).alias("name"), at.alias("at")))
    headers = records.where("record_no = 1").select("file", F.col("fields").alias("header"), F.array_sort(names).alias("order"))
    start = lambda fields: F.transform(F.slice(fields, 1, HEADER_MATCH_FIELDS), F.trim)
    rows = records.where("record_no > 1").join(headers, "file").where(
        (F.size("fields") == F.size("header")) & (start("fields") != start("header")))
    values = F.transform("order", lambda column: F.get("fields", column["at"]))
    return headers.select("file", "order.name"), rows.select("file", F.col("record_no").alias("row_no"), values.alias("values"))


def object_rows(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for objects of JSON files (file, item_no, item); fields of inner objects become ``key.field``.

    A key that holds an object in some rows and null in others has no column of its own.
    """
    explode = objects.sparkSession.tvf.variant_explode_outer
    fields = objects.lateralJoin(explode(F.col("item").outer())).select("file", "item_no", "key", "value")
    inner = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
    deeper = fields.where(inner).withColumnsRenamed({"key": "outer", "value": "object"}).lateralJoin(explode(F.col("object").outer()))
    text = F.col("value").cast("string")
    cells = settle(
        fields.where(~inner).select("file", "item_no", F.lit(None).cast("string").alias("outer"), F.col("key").alias("name"), text.alias("value"))
        .unionByName(deeper.select("file", "item_no", "outer", F.concat("outer", F.lit("."), "key").alias("name"), text.alias("value"))),
        "json-cells")
    nested = cells.where("outer is not null").select("file", F.col("outer").alias("name")).distinct().withColumn("nested", F.lit(True))
    columns = cells.where("name is not null").groupBy("file", "name").agg(F.count("value").alias("filled"))
    columns = columns.join(nested, ["file", "name"], "left").where("nested is null or filled > 0")
    order = F.array_sort(F.collect_list(F.struct(F.lower("name").alias("name"), F.col("name").alias("key"))))
    headers = settle(columns.groupBy("file").agg(order.alias("order")), "json-columns")
    entries = F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", "value")))
    rows = cells.groupBy("file", "item_no").agg(F.map_from_entries(entries).alias("cells")).join(headers, "file")
    values = F.transform("order", lambda column: F.try_element_at("cells", column["key"]))
    return headers.select("file", "order.name"), rows.select("file", F.col("item_no").alias("row_no"), values.alias("values"))


def inspect_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read every file below ``root`` and write the datasets into the new folder ``out``.

    Returns one row per dataset that has rows: its lower-cased column names, sorted, and the
    number of its files, rows and stored bytes. Columns whose values all have one type get it;
    numbers with decimal commas stay text. Skipped are files of other types, in UTF-32 or
    without any text, and JSON files that are broken or hold no objects.
    """
    refuse_existing(spark, out)
    files = folder_files(spark, root)
    texts = settle(decoded(files.where(F.col("file").rlike(f"{DELIMITED}|{JSON}"))), "file-texts")
    is_json = F.col("file").rlike(JSON)
    parsed = settle(json_files.parsed(texts.where(is_json).select("file", F.col("text").alias("body"))), "file-objects")
    headers, rows = delimited_rows(texts.where(~is_json))
    json_headers, json_rows = object_rows(json_files.file_objects(parsed))
    listed = files.select("file", "length")
    known = headers.unionByName(json_headers).withColumnRenamed("name", "columns").join(listed, "file")
    known = known.withColumn("dataset", F.substring(F.sha2(F.to_json("columns"), 256), 1, 16))
    known.write.parquet(f"{out}/files")
    known = spark.read.parquet(f"{out}/files")

    reason = (
        F.when(~F.col("file").rlike(f"{DELIMITED}|{JSON}"), "other type").when(F.col("encoding").isNull(), "unknown encoding")
        .otherwise(F.coalesce("reason", F.lit("empty")))
    )
    (listed.join(known, "file", "left_anti").join(texts.select("file", "encoding"), "file", "left")
     .join(parsed.select("file", "reason"), "file", "left").select("file", reason.alias("reason")).write.parquet(f"{out}/skipped"))

    rows = settle(rows.unionByName(json_rows).join(known.select("file", "dataset"), "file"), "file-rows")
    cells = rows.select("dataset", F.posexplode("values").alias("place", "value")).where("value <> ''")
    types = value_types(cells, ["dataset", "place"]).groupBy("dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "inferred_type"))).alias("types"))
    sizes = known.groupBy("dataset", "columns").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    found = sizes.join(rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")), "dataset").join(types, "dataset", "left")
    found = settle(found, "file-datasets")
    # names and types only: one row per dataset
    for r in found.select("dataset", "columns", "types").collect():
        kinds = r["types"] or {}
        typed = [
            typed_value(F.when(F.col("values")[i] != "", F.col("values")[i]), kinds.get(i, "string")).alias(name)
            for i, name in enumerate(unique_names(r["columns"]))
        ]
        rows.where(F.col("dataset") == r["dataset"]).select(*typed).write.parquet(f"{out}/datasets/{r['dataset']}")
    return found.select("columns", "files", "rows", "bytes")
