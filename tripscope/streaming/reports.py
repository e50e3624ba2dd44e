"""Streaming versions of the incremental reports.

Each runs as an available-now query over the stream of a table (so it
processes what has arrived and stops; scheduled with a processing-time
trigger it runs continuously), keeps its progress and aggregation state in
a checkpoint folder, and merges changed rows into a versioned result table.
Rows count whenever they arrive: no watermark drops late rows, and the
aggregation state is one row per hour or zone, bounded by the key space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions import metrics as M
from tripscope.operators import enrich as E
from tripscope.operators import flow as FL
from tripscope.operators import rollups as R
from tripscope.plans.time_reports import HOURLY_PICKUPS_SQL
from tripscope.session import run_dir
from tripscope.sources import gps as G
from tripscope.sources.trips import green_from
from tripscope.sources.attempts import read_finished, write_once
from tripscope.streaming.common import merge_batch, read_result, run_to_end, stream_table


AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, store: str, keys: list[str], checkpoint: str, trigger=None):
    return (df.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: merge_batch(batch, store, keys, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


_HOURLY_SCHEMA = ("pick_date date, pick_hour int, trip_count long, passenger_count long, fare_cents long, "
                  "tip_cents long, total_cents long, duration_sum long, row_count long")


def start_hourly_pickups(spark: SparkSession, tables_dir: str, out_dir: str,
                         cutoff=E.DEFAULT_CUTOFF, trigger=None, max_files: int | None = None):
    """Start the hourly pickup stream; ``trigger`` as for ``DataStreamWriter.trigger``
    (for example ``{"processingTime": "1 minute"}``), by default available-now, and
    ``max_files`` bounds the files of one micro-batch.

    Changed hours are merged into ``out_dir/result`` (read it with
    ``hourly_pickups_result``); progress and state live in ``out_dir/checkpoint``.
    """
    trips = E.filter_after(green_from(stream_table(spark, tables_dir, "green_trips", max_files)), cutoff)
    partials = R.hourly_partials(trips, "pickup")
    return _start(partials, f"{out_dir}/result", ["pick_date", "pick_hour"], f"{out_dir}/checkpoint", trigger)


def hourly_pickups_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly pickup totals of a stream started in ``out_dir``."""
    empty = spark.createDataFrame([], _HOURLY_SCHEMA)
    return M.finish(read_result(spark, f"{out_dir}/result", empty), ["pick_date", "pick_hour"])


def streaming_hourly_pickups(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Hourly pickup totals kept current as the export arrives; late rows count.

    Processes what has arrived (resuming from the checkpoint in ``out_dir``)
    and returns the totals.
    """
    out_dir = out_dir or run_dir(spark, "stream-hourly-pickups")
    run_to_end(start_hourly_pickups(spark, tables_dir, out_dir, cutoff))
    return hourly_pickups_result(spark, out_dir)


_FLOW_SCHEMA = ("zone_id int, pickup_trip_count long, pickup_passenger_count long, "
                "dropoff_trip_count long, dropoff_passenger_count long")


def start_zone_net_flow(spark: SparkSession, tables_dir: str, out_dir: str,
                        cutoff=E.DEFAULT_CUTOFF, trigger=None, max_files: int | None = None):
    """Start the zone flow stream (see ``start_hourly_pickups`` for ``trigger``)."""
    trips = E.filter_after(green_from(stream_table(spark, tables_dir, "green_trips", max_files)), cutoff)
    ends = FL.endpoints(trips.select("pickup_zone", "dropoff_zone", "fare_amount", "passenger_count"))
    partial = ends.groupBy("zone_id").agg(
        *[F.sum(F.when(F.col("side") == side, value)).alias(f"{side}_{name}")
          for side in ("pickup", "dropoff")
          for name, value in (("trip_count", F.col("fare_amount").isNotNull().cast("long")),
                              ("passenger_count", F.col("passenger_count").cast("long")))])
    return _start(partial, f"{out_dir}/result", ["zone_id"], f"{out_dir}/checkpoint", trigger)


def zone_net_flow_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current zone flow of a stream started in ``out_dir``."""
    flow = read_result(spark, f"{out_dir}/result", spark.createDataFrame([], _FLOW_SCHEMA))
    return flow.select("zone_id", "pickup_trip_count", "dropoff_trip_count",
                       (F.col("pickup_trip_count") - F.col("dropoff_trip_count")).alias("net_trip_count"),
                       "pickup_passenger_count", "dropoff_passenger_count",
                       (F.col("pickup_passenger_count") - F.col("dropoff_passenger_count"))
                       .alias("net_passenger_count"))


def streaming_zone_net_flow(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Per-zone pickup, dropoff and net trips and passengers, kept current."""
    out_dir = out_dir or run_dir(spark, "stream-zone-flow")
    run_to_end(start_zone_net_flow(spark, tables_dir, out_dir, cutoff))
    return zone_net_flow_result(spark, out_dir)


def _write_sinks(batch: DataFrame, batch_id: int, good: str, quarantine: str) -> None:
    batch.persist()
    try:
        write_once(batch.where(F.col("error").isNull()).select(*G.TRIP_COLUMNS), good, "batch", batch_id)
        write_once(batch.where(F.col("error").isNotNull()).select(*G.RAW_COLUMNS, "error"),
                   quarantine, "batch", batch_id)
    finally:
        batch.unpersist()


def start_gps_quarantine(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None,
                         max_files: int | None = None):
    """Start the GPS parse stream: typed trips to ``out_dir/good``, malformed
    rows with the first failing field to ``out_dir/quarantine``.

    Each micro-batch writes its own folder in both sinks once (a replay of a
    finished batch is skipped), so every input row lands in exactly one sink once.
    """
    good, quarantine = f"{out_dir}/good", f"{out_dir}/quarantine"
    classified = G.classify(stream_table(spark, tables_dir, "gps_trips", max_files))
    return (classified.writeStream
            .foreachBatch(lambda batch, batch_id: _write_sinks(batch, batch_id, good, quarantine))
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def gps_sink(spark: SparkSession, out_dir: str, which: str = "good") -> DataFrame:
    """The content of a GPS stream's ``good`` or ``quarantine`` sink."""
    columns = G.TRIP_COLUMNS if which == "good" else G.RAW_COLUMNS + ["error"]
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in G.RAW_COLUMNS))
    empty = G.classify(raw).select(*columns)
    return read_finished(spark, f"{out_dir}/{which}", "batch", empty).select(*columns)


def streaming_gps_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the GPS feed as a stream into a good sink and a quarantine sink;
    returns the good sink."""
    out_dir = out_dir or run_dir(spark, "stream-gps")
    run_to_end(start_gps_quarantine(spark, tables_dir, out_dir))
    return gps_sink(spark, out_dir, "good")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final results equal the batch reports.

STREAMING_HOURLY_PICKUPS_SQL = HOURLY_PICKUPS_SQL

STREAMING_ZONE_NET_FLOW_SQL = """
WITH t AS (
  SELECT pulocationid, dolocationid, fare_amount, passenger_count FROM green_trips
  WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
p AS (SELECT pulocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc FROM t GROUP BY 1),
d AS (SELECT dolocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc FROM t GROUP BY 1)
SELECT coalesce(p.zone_id, d.zone_id) AS zone_id, p.tc AS pickup_trip_count, d.tc AS dropoff_trip_count,
       p.tc - d.tc AS net_trip_count, CAST(p.pc AS BIGINT) AS pickup_passenger_count,
       CAST(d.pc AS BIGINT) AS dropoff_passenger_count, CAST(p.pc - d.pc AS BIGINT) AS net_passenger_count
FROM p FULL OUTER JOIN d ON p.zone_id = d.zone_id"""
