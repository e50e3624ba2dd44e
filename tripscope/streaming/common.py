"""Stream sources and idempotent result tables for foreachBatch sinks.

Two layouts, both safe to replay after a stop:

* a versioned table (``merge_batch`` / ``read_result``) for results bounded
  by their key space (hours, zones): each micro-batch writes version
  ``v=<batch id>`` = the previous version's unchanged rows plus the changed
  rows, and readers use the highest complete version;
* a batch log (``append_batch`` / ``read_latest``) for results that grow
  with the stream: each micro-batch writes only the rows of the keys it
  touched into ``batch=<batch id>``, and readers keep, per key, the rows of
  the latest batch that touched it.  A write costs the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.sources.attempts import (finished, hadoop_path, read_finished, read_latest_version,
                                        write_once)
from tripscope.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """An append-only file stream over one Parquet table of a tables folder.

    The schema is taken from the table as it is now; the table may be a
    single file or a folder of part files, which arrive as micro-batches
    in file order, at most ``max_files`` of them
    at a time; without it, all that have arrived.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    jvm, p, fs = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(tables_dir)


def merge_batch(changed: DataFrame, store: str, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id``: the latest earlier version's rows with
    unchanged keys plus ``changed``.  A replayed batch whose version is
    already written is skipped."""
    spark = changed.sparkSession
    done = finished(spark, store, "v")
    if batch_id in done:
        return
    earlier = [v for v in done if v < batch_id]
    if not earlier:
        write_once(changed, store, "v", batch_id)
        return
    changed.persist()  # it is read twice, and each reading would run the stateful stage
    try:
        old = spark.read.parquet(done[max(earlier)])
        write_once(old.join(changed.select(*keys), keys, "left_anti").unionByName(changed), store, "v", batch_id)
    finally:
        changed.unpersist()


def read_result(spark: SparkSession, store: str, empty: DataFrame) -> DataFrame:
    """The latest finished version of a result table, or ``empty`` before any batch."""
    return read_latest_version(spark, store, "v", empty)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batch(rows: DataFrame, store: str, batch_id: int) -> None:
    """Write the rows of the keys touched by one micro-batch, once."""
    write_once(rows, store, "batch", batch_id)


def read_latest(spark: SparkSession, store: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """Per key, the rows written by the latest batch that touched it.

    Starts from the newest snapshot written by ``compact_log`` (if any) and
    reads only the batches after it.
    """
    from pyspark.sql import functions as F

    bases = finished(spark, store, "base")
    start = max(bases) if bases else -1
    log = read_finished(spark, store, "batch", empty, after=start)
    if bases:
        base = spark.read.parquet(bases[start]).withColumn("batch", F.lit(start).cast("long"))
        log = base.unionByName(log)
    latest = log.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return log.join(latest, keys + ["batch"], "left_semi").drop("batch")


def compact_log(spark: SparkSession, store: str, keys: list[str], empty: DataFrame) -> int | None:
    """Snapshot the latest rows per key as ``base=<n>``, n the newest finished
    batch, so later reads skip every batch up to n.  Returns n (None when the
    log is empty).  Nothing is removed."""
    batches = finished(spark, store, "batch")
    if not batches:
        return None
    newest = max(batches)
    if newest not in finished(spark, store, "base"):
        write_once(read_latest(spark, store, keys, empty), store, "base", newest)
    return newest
