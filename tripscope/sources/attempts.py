"""Write-once output folders that make re-runs safe without deleting anything.

A logical output ``<store>/<name>=<n>`` is written into a new attempt folder
``<store>/<name>=<n>/attempt=<id>``.  Spark's commit protocol marks a finished
write with ``_SUCCESS``; an attempt without it (a stop part way through) is
ignored by readers.  Writing ``n`` again when a finished attempt exists is
skipped, because the same input gives the same output, so a replayed batch
neither duplicates nor loses rows, and nothing written earlier is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(jvm, Path, FileSystem) for ``path``, through Hadoop so any store Spark reaches works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished(spark: SparkSession, store: str, name: str) -> dict[int, str]:
    """``n -> path`` of one finished attempt for every logical output ``name=n``."""
    jvm, root, fs = hadoop_path(spark, store)
    if not fs.exists(root):
        return {}
    done = {}
    for entry in fs.listStatus(root):
        label = entry.getPath().getName()
        if not (entry.isDirectory() and label.startswith(f"{name}=")):
            continue
        try:
            n = int(label.split("=", 1)[1])
        except ValueError:
            continue
        for attempt in fs.listStatus(entry.getPath()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                done[n] = attempt.getPath().toString()
                break
    return done


def known(spark: SparkSession, store: str, name: str) -> set[int]:
    """Every ``n`` with a folder ``name=n``, finished or not."""
    jvm, root, fs = hadoop_path(spark, store)
    if not fs.exists(root):
        return set()
    found = set()
    for entry in fs.listStatus(root):
        label = entry.getPath().getName()
        if label.startswith(f"{name}="):
            try:
                found.add(int(label.split("=", 1)[1]))
            except ValueError:
                pass
    return found


def write_once(df: DataFrame, store: str, name: str, n: int) -> bool:
    """Write ``df`` as ``name=n`` unless a finished attempt exists; True if written."""
    if n in finished(df.sparkSession, store, name):
        return False
    df.write.mode("errorifexists").parquet(f"{store}/{name}={n}/attempt={uuid.uuid4().hex}")
    return True


def read_finished(spark: SparkSession, store: str, name: str, empty: DataFrame, after: int = -1) -> DataFrame:
    """All finished outputs numbered above ``after``, with ``name`` as an integer column."""
    from pyspark.sql import functions as F

    done = {n: path for n, path in finished(spark, store, name).items() if n > after}
    if not done:
        return empty.withColumn(name, F.lit(None).cast("long")).where(F.lit(False))
    parts = [spark.read.parquet(path).withColumn(name, F.lit(n).cast("long")) for n, path in sorted(done.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_latest_version(spark: SparkSession, store: str, name: str, empty: DataFrame) -> DataFrame:
    """The highest finished ``name=n``."""
    done = finished(spark, store, name)
    return spark.read.parquet(done[max(done)]) if done else empty
