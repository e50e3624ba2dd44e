"""End-to-end jobs: read the exports, compute the reports, write every
table and CSV export to an output folder, and return the headline result.

Each job writes its intermediate partial table once and derives every
rollup from it, instead of rescanning the trips per report.  Output folders
default to a fresh folder under the cluster's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions import metrics as M
from tripscope.functions.time import utc_date, utc_hour
from tripscope.operators import enrich as E
from tripscope.operators import flow as FL
from tripscope.operators import rollups as R
from tripscope.plans.time_reports import green_after, read_zones
from tripscope.plans.zone_reports import BAND_NET_FLOW_SQL, ZONE_NET_FLOW_SQL
from tripscope.session import run_dir
from tripscope.sources import sinks as SK
from tripscope.sources.tables import export_path
from tripscope.sources.trips import GREEN_LAYOUT, check_layout, read_export

DAILY_SCHEMA = T.StructType(
    [T.StructField("pick_date", T.DateType()), T.StructField("trip_count", T.LongType()),
     T.StructField("passenger_count", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("fare_amount", "tip_amount", "total_amount", "avg_duration")])


def hourly_both_sides(trips: DataFrame) -> DataFrame:
    """Hourly partial metrics for pickups and dropoffs from one scan.

    Each trip contributes one row per side, keyed by (side, date, hour) of
    that side's time; one aggregation serves both hourly tables.
    """
    trips = E.add_duration(trips)
    ends = F.array(
        F.struct(F.lit("pickup").alias("side"), utc_date(F.col("pickup_ts")).alias("date"),
                 utc_hour(F.col("pickup_ts")).alias("hour")),
        F.struct(F.lit("dropoff").alias("side"), utc_date(F.col("dropoff_ts")).alias("date"),
                 utc_hour(F.col("dropoff_ts")).alias("hour")))
    return (trips.withColumn("_e", F.explode(ends))
            .groupBy(F.col("_e.side").alias("side"), F.col("_e.date").alias("date"), F.col("_e.hour").alias("hour"))
            .agg(*M.partial_aggs()))


def daily_trip_report(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF,
                      out_dir: str | None = None) -> DataFrame:
    """The time report job.

    Reads the export with its fixed 20-column layout (any other header is
    rejected), keeps pickups after the cutoff, writes the hourly pickup and
    dropoff tables, the daily pickup and dropoff tables and both hour-of-day
    tables as Parquet and as headed CSV, and returns the daily pickup report.
    """
    out_dir = out_dir or run_dir(spark, "daily-trip-report")
    hourly_both_sides(green_after(spark, tables_dir, cutoff)).write.mode("errorifexists") \
        .partitionBy("side").parquet(f"{out_dir}/hourly_partials")
    partials = spark.read.parquet(f"{out_dir}/hourly_partials")
    sides = {s: partials.where(F.col("side") == s).drop("side")
             .withColumnsRenamed({"date": R.SIDES[s]["date"], "hour": R.SIDES[s]["hour"]})
             for s in ("pickup", "dropoff")}
    reports = {
        "hourly_pickups": M.finish(sides["pickup"], ["pick_date", "pick_hour"]),
        "hourly_dropoffs": M.finish(sides["dropoff"], ["drop_date", "drop_hour"]),
        "daily_pickups": R.daily(sides["pickup"], "pickup"),
        "daily_dropoffs": R.daily(sides["dropoff"], "dropoff"),
        "hour_profile_pickups": R.hour_profile(sides["pickup"], "pickup"),
        "hour_profile_dropoffs": R.hour_profile(sides["dropoff"], "dropoff"),
    }
    for name, df in reports.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        SK.write_report_csv(spark.read.parquet(f"{out_dir}/{name}"), f"{out_dir}/csv/{name}")
    return spark.read.parquet(f"{out_dir}/daily_pickups")


def _net_flow_with_zones(flow: DataFrame, zones: DataFrame, keys: list[str], zone_cols) -> DataFrame:
    return zones.select("zone_id", *zone_cols).join(flow, "zone_id", "full").select(
        *keys, *zone_cols, *[c for c in flow.columns if c not in keys])


def zone_flow_report(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF,
                     out_dir: str | None = None) -> DataFrame:
    """The zone flow job.

    Per zone in the lookup or on either side: lookup attributes, pickup and
    dropoff totals and their differences.  Writes the pickup-zone and
    dropoff-zone tables and the report as Parquet and headed CSV, loads the
    net flow into the wide-column cell store keyed by zone, and returns the
    report.
    """
    out_dir = out_dir or run_dir(spark, "zone-flow-report")
    trips = green_after(spark, tables_dir, cutoff)
    FL.zone_net_flow(trips).write.mode("errorifexists").parquet(f"{out_dir}/zone_net_flow")
    flow = spark.read.parquet(f"{out_dir}/zone_net_flow")
    for side in ("pickup", "dropoff"):
        cols = [F.col(f"{side}_{n}").alias(n) for n in M.ADDITIVE]
        side_table = flow.where(F.col(f"{side}_trip_count").isNotNull()).select("zone_id", *cols)
        side_table.write.mode("errorifexists").parquet(f"{out_dir}/zone_{side}s")
        SK.write_report_csv(side_table, f"{out_dir}/csv/zone_{side}s")
    zones = read_zones(spark, tables_dir)
    report = _net_flow_with_zones(flow, zones, ["zone_id"], ["borough", "zone", "service_zone"])
    report.write.mode("errorifexists").parquet(f"{out_dir}/zone_flow_report")
    report = spark.read.parquet(f"{out_dir}/zone_flow_report")
    SK.write_report_csv(report, f"{out_dir}/csv/zone_flow_report")
    SK.upsert_cells(f"{out_dir}/cells", SK.to_cells(flow, "zone_id"), spark)
    return report


def hour_band_flow_report(spark: SparkSession, tables_dir: str, bands=None,
                          out_dir: str | None = None) -> DataFrame:
    """The hour-band job: per band and zone, both sides' metrics, the
    differences and the zone names; writes the per-band pickup-zone and
    dropoff-zone tables and returns the report."""
    out_dir = out_dir or run_dir(spark, "hour-band-report")
    FL.band_net_flow(green_after(spark, tables_dir), bands).write.mode("errorifexists") \
        .parquet(f"{out_dir}/band_net_flow")
    flow = spark.read.parquet(f"{out_dir}/band_net_flow")
    for side in ("pickup", "dropoff"):
        cols = [F.col(f"{side}_{n}").alias(n) for n in M.SIX]
        (flow.where(F.col(f"{side}_trip_count").isNotNull()).select("band", "zone_id", *cols)
         .write.mode("errorifexists").parquet(f"{out_dir}/band_zone_{side}s"))
    zones = read_zones(spark, tables_dir).select("zone_id", "borough", "zone")
    # Zone-level join: the lookup is small and the flow has one row per band and zone.
    report = flow.join(zones, "zone_id", "left").select(
        "band", "zone_id", "borough", "zone", *[c for c in flow.columns if c not in ("band", "zone_id")])
    SK.write_report_csv(report, f"{out_dir}/csv/hour_band_flow_report")
    return report


def export_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      single_file: bool = False, overwrite: bool = False) -> DataFrame:
    """Export the daily pickup report as headed CSV and read it back.

    ``single_file`` asks for one part file; a folder that exists is replaced only with ``overwrite``.
    """
    from tripscope.plans.time_reports import daily_pickups
    out_dir = out_dir or run_dir(spark, "daily-report-csv")
    SK.write_report_csv(daily_pickups(spark, tables_dir), out_dir, single_file=single_file, overwrite=overwrite)
    return SK.read_report_csv(spark, out_dir, DAILY_SCHEMA)


def daily_report_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily pickup report as cells, written sorted by row key for bulk load."""
    from tripscope.plans.time_reports import daily_pickups
    out_dir = out_dir or run_dir(spark, "daily-report-cells")
    SK.write_cells_sorted(SK.to_cells(daily_pickups(spark, tables_dir), "pick_date"), out_dir)
    return spark.read.parquet(out_dir)


def scan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily report rows rebuilt from its cells; a missing cell gives null."""
    from tripscope.plans.time_reports import daily_pickups
    cells = SK.to_cells(daily_pickups(spark, tables_dir), "pick_date")
    return SK.scan_cells(cells, DAILY_SCHEMA, "pick_date")


def stage_trips_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the export as Parquet partitioned by UTC pickup date and read it back.

    Re-running replaces exactly the partitions written, so a run stopped
    part way and started again never doubles rows.
    """
    out_dir = out_dir or run_dir(spark, "staged-trips")
    raw = read_export(spark, export_path(spark, tables_dir, "green_trips"), GREEN_LAYOUT)
    check_layout(raw, GREEN_LAYOUT, "street-hail export")
    staged = raw.withColumn("pick_date", utc_date(F.col("lpep_pickup_datetime")))
    return SK.stage_parquet(staged, out_dir, ("pick_date",))


def zone_flow_cells_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the zone net flow into a cell store keyed by zone and return its content."""
    store = store or run_dir(spark, "zone-flow-cells")
    flow = FL.zone_net_flow(green_after(spark, tables_dir))
    return SK.upsert_cells(store, SK.to_cells(flow, "zone_id"), spark)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

ZONE_FLOW_REPORT_SQL = f"""
WITH f AS ({ZONE_NET_FLOW_SQL})
SELECT coalesce(z.locationid, f.zone_id) AS zone_id, z.borough, z.zone, z.service_zone,
  f.* EXCLUDE (zone_id)
FROM zone_lookup z FULL OUTER JOIN f ON z.locationid = f.zone_id"""

HOUR_BAND_FLOW_REPORT_SQL = f"""
WITH f AS ({BAND_NET_FLOW_SQL})
SELECT f.band, f.zone_id, z.borough, z.zone, f.* EXCLUDE (band, zone_id)
FROM f LEFT JOIN zone_lookup z ON z.locationid = f.zone_id"""

STAGE_TRIPS_PARQUET_SQL = """
SELECT * REPLACE (lpep_pickup_datetime AT TIME ZONE 'UTC' AS lpep_pickup_datetime,
                  lpep_dropoff_datetime AT TIME ZONE 'UTC' AS lpep_dropoff_datetime),
       CAST(lpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pick_date
FROM green_trips"""
