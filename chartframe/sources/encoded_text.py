"""Delimited files from their bytes: encoding, records and fields.

Input is one row per file, ``(file, content)``, as ``binaryFile`` or a table of stored files
gives it. A file is decoded as a whole and only then cut into records, because in UTF-16
the bytes of other characters may look like line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.sources.delimited import DELIMITERS, field_count

#: Bytes of a file that tell its encoding when it has no byte-order mark.
SNIFFED = 4096
#: Starts a mark of this module inside a text; where a text holds it already, "a" follows.
MARK = "\u0001"
RECORD_END, FIELD_END = MARK + "b", MARK + "c"


def with_encoding(files: DataFrame) -> DataFrame:
    """Add ``encoding`` (utf-8, utf-16le, utf-16be; null for UTF-32) and ``marked``, the bytes of its mark.

    Without a mark, text is UTF-16 if one byte of at least 30 % of the first pairs is zero and
    the other one of at most 5 %.
    """
    starts = lambda mark: F.startswith("content", F.lit(mark))
    pairs = F.floor(F.least(F.length("content"), F.lit(SNIFFED)) / 2)
    zeros = lambda place: F.expr(f"""
        size(filter(sequence(0, cast(greatest(_pairs, 1) as int) - 1), i -> substring(content, 2 * i + {place}, 1) = X'00'))
    """)
    some = files.withColumn("_pairs", pairs).withColumns({"_first": zeros(1), "_second": zeros(2)})
    mostly = lambda one, other: (F.col("_pairs") >= 4) & (F.col(one) >= 0.3 * F.col("_pairs")) & (F.col(other) <= 0.05 * F.col("_pairs"))
    utf32 = starts(b"\xff\xfe\x00\x00") | starts(b"\x00\x00\xfe\xff")
    encoding = (
        F.when(utf32, F.lit(None))
        .when(starts(b"\xff\xfe") | (~starts(b"\xfe\xff") & ~starts(b"\xef\xbb\xbf") & mostly("_second", "_first")), "utf-16le")
        .when(starts(b"\xfe\xff") | (~starts(b"\xef\xbb\xbf") & mostly("_first", "_second")), "utf-16be")
        .otherwise("utf-8")
    )
    marked = F.when(starts(b"\xef\xbb\xbf"), 3).when(starts(b"\xff\xfe") | starts(b"\xfe\xff"), 2).otherwise(0)
    return some.withColumns({"encoding": encoding, "marked": marked}).drop("_pairs", "_first", "_second")


def decoded(files: DataFrame) -> DataFrame:
    """(file, encoding, text) of every file whose encoding is known; an odd last byte of UTF-16 is ignored."""
    files = with_encoding(files).where(F.col("encoding").isNotNull())
    size = F.length("content") - F.col("marked")
    whole = F.when(F.col("encoding") == "utf-8", size).otherwise(size - size % 2)
    body = F.substring("content", F.col("marked") + 1, whole)
    texts = [F.when(F.col("encoding") == e, F.decode(body, c)) for e, c in (("utf-16le", "UTF-16LE"), ("utf-16be", "UTF-16BE"))]
    # bytes that are no UTF-8 become the replacement character
    return files.select("file", "encoding", F.coalesce(*texts, F.try_validate_utf8(body.cast("string")), F.make_valid_utf8(body.cast("string"))).alias("text"))


def _cut(text: Column, where: str | Column, mark: str, pattern: bool) -> Column:
    """Put ``mark`` for every match of ``where`` that is outside double quotes, and split there."""
    replace = (lambda s: F.regexp_replace(s, where, mark)) if pattern else (lambda s: F.replace(s, where, F.lit(mark)))
    parts = F.transform(F.split(text, '"', -1), lambda s, i: F.when(i % 2 == 0, replace(s)).otherwise(s))
    return F.split(F.array_join(parts, '"'), mark, -1)


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.replace(F.when(quoted, inner).otherwise(field), F.lit(MARK + "a"), F.lit(MARK))


def text_records(texts: DataFrame) -> DataFrame:
    """Records of decoded files: (file, encoding, record_no from 1, fields), the header included.

    Records end at line ends (LF or CR LF) outside double quotes; those inside stay as they
    are, and empty lines are left out. The delimiter is the one that splits a file's first
    record into most fields. Quoted fields lose their quotes; nothing is trimmed.
    """
    safe = F.replace("text", F.lit(MARK), F.lit(MARK + "a"))
    records = F.filter(_cut(safe, r"\r?\n", RECORD_END, True), lambda r: r != "")
    files = texts.select("file", "encoding", records.alias("records")).where(F.size("records") > 0)
    counts = F.array(*[field_count(F.col("records")[0], F.lit(d)) for d in DELIMITERS])
    delimiter = F.get(F.lit(DELIMITERS), F.array_position(counts, F.array_max(counts)).cast("int") - 1)
    rows = files.select("file", "encoding", delimiter.alias("delimiter"), F.posexplode("records").alias("at", "record"))
    fields = F.transform(_cut(F.col("record"), F.col("delimiter"), FIELD_END, False), _unquoted)
    return rows.select("file", "encoding", (F.col("at") + 1).cast("bigint").alias("record_no"), fields.alias("fields"))
