"""Spreadsheet-safe CSV export.

Text that starts with '=', '+', '-', '@', a tab or a carriage return is run as a
formula by spreadsheet programs; such values get one leading apostrophe. The file
has a header row, CRLF line ends and a UTF-8 byte-order mark, and fields holding
the delimiter, quotes or line breaks are quoted. Line breaks inside values stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.operators.columns import col, type_family
from chartframe.session import new_work_dir
from chartframe.sinks.files import join_files, refuse_existing

FORMULA_START = r"^[=+\-@\t\r]"
BOM = "\ufeff"
LINE_END = "\r\n"
NULL_MARK = "\u0000null\u0000"


def formula_safe(c: Column) -> Column:
    return F.when(c.rlike(FORMULA_START), F.concat(F.lit("'"), c)).otherwise(c)


def guard_text(df: DataFrame) -> DataFrame:
    """Prefix formula-like text values with an apostrophe; other columns unchanged."""
    return df.select(*[
        formula_safe(col(f.name)).alias(f.name) if type_family(f.dataType) == "string" else col(f.name)
        for f in df.schema.fields
    ])


def csv_field(text: Column) -> Column:
    """A value as a CSV field: null is an empty field, empty text a quoted one."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[",\\r\\n]'), quoted).otherwise(text)


def write_safe_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the guarded rows as one CSV file ``path`` and return them as written.

    Every task writes the records of its rows; the finished parts are then joined byte for
    byte behind the header. The parts stay in the shared work folder, where the returned
    rows are read from, so that reading is parallel as well. In a table of one column a
    null is a blank line, which readers skip. A table without rows gives the header alone.
    """
    spark = df.sparkSession
    refuse_existing(spark, path)
    safe = guard_text(df)
    record = F.concat_ws(",", *[csv_field(col(f.name).cast("string")) for f in safe.schema.fields])
    parts = new_work_dir(spark, "csv-parts")
    safe.select(record.alias("record")).write.option("lineSep", LINE_END).text(parts)
    names = spark.range(1).select(F.concat_ws(",", *[csv_field(F.lit(name)) for name in safe.columns])).first()[0]
    join_files(spark, (BOM + names + LINE_END).encode(), parts, path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in safe.schema.fields])
    return (spark.read.schema(schema).option("multiLine", True).option("lineSep", LINE_END).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            # an unquoted empty field is null, a quoted one ("") the empty string
            .option("nullValue", NULL_MARK).option("emptyValue", "").csv(parts))
