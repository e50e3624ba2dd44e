"""Dictionary encoding of a large corpus in blocks of texts.

A block holds the values of some texts (words, pairs of token ids) once each, in
``vocabulary``, and refers to them by place.  What is known of a value in the
whole corpus then reaches a text with one row per value and block, not one per
occurrence; a value that every text holds has one row per block.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, unless one text is longer.
BLOCK_BYTES = 16 << 20


class Places(dict):
    """Gives each new key the next number when it is looked up."""

    def __missing__(self, key) -> int:
        self[key] = place = len(self)
        return place


def block_number(k: int) -> int:
    """The number of a task's k-th block, unlike that of any other task; fixed once the blocks are written."""
    return TaskContext.get().partitionId() << 32 | k


def vocabulary_rows(blocks: DataFrame, *more: Column) -> DataFrame:
    """(block, place, value) for each value of each block."""
    return blocks.select("block", *more, F.posexplode("vocabulary").alias("place", "value"))


def looked_up(blocks: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """(block, known): for each block the ``columns`` of (value, ...) in the order of its vocabulary."""
    found = vocabulary_rows(blocks).join(table, "value")
    return found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", *columns))).alias("known"))


def with_least(rows: DataFrame, key: str, value: str, parts: int = 64) -> DataFrame:
    """Adds ``least``, the smallest value among the rows with the same key.

    One key may have a third of all rows, so its rows are met in parts.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(parts)))
    each = rows.groupBy(key, "_part").agg(F.min(value).alias("least"))
    least = each.groupBy(key).agg(F.min("least").alias("least"), F.collect_list("_part").alias("_part"))
    return rows.join(least.withColumn("_part", F.explode("_part")), [key, "_part"]).drop("_part")
