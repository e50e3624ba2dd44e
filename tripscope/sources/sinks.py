"""Sinks: headed CSV reports, date-partitioned Parquet staging, and a
wide-column cell table (row key, family, qualifier, text value).

All writers are idempotent where a job may be re-run after a stop:
staging overwrites only the partitions it writes (dynamic partition
overwrite), and the cell store is replaced by a new version in which each
(row key, family, qualifier) appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.sources.attempts import finished, known, read_latest_version, write_once

# ---------------------------------------------------------------------------
# CSV reports


def write_report_csv(df: DataFrame, path: str, overwrite: bool = False, single_file: bool = False) -> None:
    """Write a result as a headed CSV folder.

    Fails when ``path`` exists unless ``overwrite``.  ``single_file`` writes
    one part file (one task): meant for reports, which are small.  A null is
    written as an empty field.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite" if overwrite else "errorifexists")
     .option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV report back with its schema; empty fields are null."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


# ---------------------------------------------------------------------------
# Parquet staging


def stage_parquet(df: DataFrame, path: str, partition_by=("pick_date",)) -> DataFrame:
    """Write ``df`` to Parquet partitioned by ``partition_by`` and read it back.

    Only the partitions present in ``df`` are replaced, so a re-run (whole,
    or after a stop part way through) never doubles a row and leaves other
    partitions untouched.  Rows are rebalanced by the partition columns first:
    small partitions are merged into few files and a large one is split over
    many tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Wide-column cells

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])


def _text(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Shortest text that parses back to the same double.
        return col.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def to_cells(df: DataFrame, row_key: str, family: str = "cf") -> DataFrame:
    """One cell per non-null value of every column but ``row_key``.

    The key column becomes the row key as text, each other column a
    qualifier.  Nulls produce no cell, and no header ever becomes a row.
    """
    fields = [f for f in df.schema.fields if f.name != row_key]
    key_type = df.schema[row_key].dataType
    cells = F.array(*[F.struct(F.lit(f.name).alias("qualifier"), _text(F.col(f.name), f.dataType).alias("value"))
                      for f in fields])
    return (df.select(_text(F.col(row_key), key_type).alias("row_key"), F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def write_cells_sorted(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cells range-partitioned and sorted by row key, as a bulk load expects."""
    (cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier")
     .write.mode(mode).parquet(path))


def scan_cells(cells: DataFrame, schema: T.StructType, row_key: str) -> DataFrame:
    """Typed rows rebuilt from cells; a missing cell gives null.

    ``schema`` lists the output columns; ``row_key`` is the one filled from
    the row key.  A pivot over the known qualifiers keeps it one aggregation.
    """
    qualifiers = [f.name for f in schema.fields if f.name != row_key]
    wide = cells.groupBy("row_key").pivot("qualifier", qualifiers).agg(F.max("value"))
    cols = []
    for f in schema.fields:
        source = F.col("row_key") if f.name == row_key else F.col(f"`{f.name}`")
        cols.append(source.cast(f.dataType).alias(f.name))
    return wide.select(*cols)


def upsert_cells(store: str, cells: DataFrame, spark: SparkSession) -> DataFrame:
    """Merge ``cells`` into the cell store at ``store`` and return the new content.

    The store is a folder of versions ``v=<n>``; a load writes version n+1
    holding the old cells not replaced plus the new ones, with one cell per
    (row_key, family, qualifier), and readers use the highest finished
    version.  A load stopped part way leaves an unfinished version that is
    ignored and never reused, and loading the same cells again gives the
    same content.  Nothing written earlier is removed.
    """
    done = finished(spark, store, "v")
    new = cells.dropDuplicates(["row_key", "family", "qualifier"])
    if done:
        old = spark.read.parquet(done[max(done)])
        merged = old.join(new.select("row_key", "family", "qualifier"),
                          ["row_key", "family", "qualifier"], "left_anti").unionByName(new)
    else:
        merged = new
    version = max(known(spark, store, "v") | {-1}) + 1
    sorted_cells = merged.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier")
    write_once(sorted_cells, store, "v", version)
    return read_cells(spark, store)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """The current content of a cell store."""
    return read_latest_version(spark, store, "v", spark.createDataFrame([], CELL_SCHEMA))
