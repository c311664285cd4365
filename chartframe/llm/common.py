"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: ASCII white space, as the character class of a regular expression.
SPACE = r"\x20\x09-\x0D"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def utf8(text: Column) -> Column:
    """A text's bytes; null becomes the empty text."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of an id written as decimal text, modulo ``parts`` (null ids: as the text ``null``)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null")).cast("binary")) % parts


def map_rows(df: DataFrame, schema: str | StructType, rows: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(batch)

    return df.mapInArrow(run, schema)
