"""Column name resolution and type families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
STRING_TYPES = (T.StringType, T.CharType, T.VarcharType)


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and quotes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by its verbatim name."""
    return F.col(quoted(name))


def resolve_column(df: DataFrame, name: str) -> str:
    """Find a column by exact name, else by a unique case-insensitive match."""
    names = df.columns
    if name in names:
        return name
    folded = [n for n in names if n.lower() == name.lower()]
    if len(folded) == 1:
        return folded[0]
    if not folded:
        raise ValueError(f"no column named {name!r}")
    raise ValueError(f"column name {name!r} is ambiguous: {folded}")


def data_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[resolve_column(df, name)].dataType


def type_family(dt: T.DataType) -> str:
    """numeric, temporal, boolean, string or complex."""
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, TEMPORAL_TYPES):
        return "temporal"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, STRING_TYPES):
        return "string"
    return "complex"


def is_integer_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def literal_rows(spark, rows: list[tuple], schema: str):
    """A small DataFrame of literal rows built inside the JVM plan (no Python data path).

    Used for metadata such as column lists; ``schema`` is 'name type, ...'.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, r)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
