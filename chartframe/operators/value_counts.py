"""Exact counts of the different values of many columns, with bounded memory.

Columns like order numbers or times have about as many values as rows, so a task that looks
for the different values of its whole share of a table holds most of that share. Here
repeated values are combined for a bounded stretch of rows at a time, and the counts are then
added up in a number of tasks that grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.session import spread

#: Bytes of a table in which repeated values are combined at a time.
STRETCH_BYTES = 32 << 20
#: Tasks that share the different values of one partition of a table.
TASKS_PER_PARTITION = 16


def adding_tasks(df: DataFrame) -> int:
    """How many tasks add up the counts of a table."""
    return TASKS_PER_PARTITION * max(1, df.rdd.getNumPartitions())


def stretch_counts(df: DataFrame, label: str, values: Mapping[int, Column] | Mapping[str, Column]) -> DataFrame:
    """(<label>, value, n): the values of each column, null included, with a count for every stretch of rows.

    ``values`` has the columns by the number or name that ``label`` shows; they get one common type.
    """
    labels = list(values)
    value_type = df.select(F.array(*values.values()).alias("v")).schema["v"].dataType.elementType
    label_type, arrow_type = ("int", pa.int32()) if isinstance(labels[0], int) else ("string", pa.string())

    def counts(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, column in zip(labels, pa.Table.from_batches(held).columns):
            value, n = pc.value_counts(column).flatten()
            yield pa.record_batch([pa.repeat(pa.scalar(name, arrow_type), len(n)), value, n], [label, "value", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= STRETCH_BYTES:
                yield from counts(held)
                held, size = [], 0
        if held:
            yield from counts(held)

    typed = spread(df).select(*[c.cast(value_type).alias(f"_{i}") for i, c in enumerate(values.values())])
    return typed.mapInArrow(run, f"{label} {label_type}, value {value_type.simpleString()}, n long")


def add_counts(counts: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """(keys..., value, n): one row per different value, added up in ``tasks`` tasks."""
    task = F.pmod(F.xxhash64(*keys, "value"), F.lit(tasks)).cast("int")
    dealt = counts.withColumn("_task", task).repartitionById(tasks, "_task")
    return dealt.groupBy("_task", *keys, "value").agg(F.sum("n").alias("n")).drop("_task")
