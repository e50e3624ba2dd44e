"""GPS trip jobs: parsing and quarantine, cleaning, profiling, point
location of dropoffs, driver sequences and idle times.

Stages follow the cleaning order: parse (malformed rows quarantined), keep
whole-hour durations of 0 to 3, drop zero coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripscope.functions.time import utc_date
from tripscope.operators import cleaning as CL
from tripscope.operators import hot_spots as HS
from tripscope.operators import sessions as SE
from tripscope.operators import spatial as SP
from tripscope.session import run_dir
from tripscope.sources import gps as G
from tripscope.sources.geojson import property_value, read_features
from tripscope.sources.tables import export_path, table_path
from tripscope.sources.trips import GREEN_LAYOUT, read_export, read_yellow_trips, read_zone_lookup


def gps_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.read_gps_table(spark, export_path(spark, tables_dir, "gps_trips"))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.parse_gps_trips(gps_raw(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.filter_nonzero_coords(CL.filter_valid_duration(parsed(spark, tables_dir)))


def ranked_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough shapes with ``borough`` text and lookup ``priority``."""
    features = read_features(spark, table_path(tables_dir, "borough_features"))
    code = property_value(F.col("properties"), "boroughCode", "int", required=True)
    ranked = SP.rank_features(features, code)
    return ranked.withColumn("borough", property_value(F.col("properties"), "borough", "string", required=True))


def parse_gps_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips from the well-formed raw rows, with defaults for missing fields."""
    return parsed(spark, tables_dir)


def quarantine_gps_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unparseable rows, unchanged and with the first failing field,
    to their own Parquet table and return that table."""
    out_dir = out_dir or run_dir(spark, "gps-quarantine")
    G.quarantine_gps_rows(gps_raw(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def valid_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed trips whose whole-hour duration is 0 to 3."""
    return CL.filter_valid_duration(parsed(spark, tables_dir))


def nonzero_coordinate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration-valid trips with all four coordinates non-zero."""
    return cleaned(spark, tables_dir)


def pickup_bbox_filter(spark: SparkSession, tables_dir: str, xmin=-75.0, xmax=-65.0,
                       ymin=35.0, ymax=45.0) -> DataFrame:
    """Parsed trips whose pickup lies strictly inside the box."""
    return CL.filter_bbox(parsed(spark, tables_dir), xmin, xmax, ymin, ymax)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed trips per whole-hour duration, before cleaning."""
    return CL.duration_histogram(parsed(spark, tables_dir))


def coordinate_quantiles(spark: SparkSession, tables_dir: str, probs=(0.025, 0.975),
                         rel_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of pickup longitude and latitude inside the plausibility box."""
    inside = CL.filter_bbox(parsed(spark, tables_dir))
    return CL.coordinate_quantiles(inside, ("pickup_x", "pickup_y"), probs, rel_error)


def sql_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street-hail trips per whole-hour duration, written in SQL with trip_hours()."""
    green = read_export(spark, export_path(spark, tables_dir, "green_trips"), GREEN_LAYOUT)
    return CL.trips_sql(spark, TRIPS_PER_HOUR_QUERY, green_trips=green)


TRIPS_PER_HOUR_QUERY = """
SELECT trip_hours(lpep_pickup_datetime, lpep_dropoff_datetime) AS hours,
       count(*) AS trips,
       trip_hours(lpep_pickup_datetime, lpep_dropoff_datetime) BETWEEN 0 AND 3 AS in_range
FROM green_trips
GROUP BY trip_hours(lpep_pickup_datetime, lpep_dropoff_datetime)
"""


def dropoff_borough_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed trip with the borough whose shape holds its dropoff, else 'NA'."""
    trips = parsed(spark, tables_dir).select("license", "pickup_ts", "dropoff_ts", "dropoff_x", "dropoff_y")
    return SP.locate_points(trips, "dropoff_x", "dropoff_y", ranked_boroughs(spark, tables_dir),
                            F.col("borough"), out="dropoff_borough")


def borough_dropoff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per dropoff borough after the duration filter and after the zero-coordinate filter."""
    valid = CL.filter_valid_duration(parsed(spark, tables_dir))
    nonzero = CL.nonzero_coords()
    located = SP.locate_points(valid.withColumn("_nonzero", nonzero), "dropoff_x", "dropoff_y",
                               ranked_boroughs(spark, tables_dir), F.col("borough"))
    # One pass serves both stages: every valid row counts in the first stage,
    # the non-zero ones also in the second.
    stages = F.array(F.lit("after_duration"), F.when(F.col("_nonzero"), F.lit("after_nonzero")))
    return (located.withColumn("stage", F.explode(F.array_compact(stages)))
            .groupBy("stage", F.col("label").alias("borough")).agg(F.count(F.lit(1)).alias("trips")))


def first_quarter_zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's pickups from January to March and their share of the city: 2013 by GPS point, 2019 and 2020 by zone id."""
    def first_quarter(trips: DataFrame, *years: int) -> DataFrame:
        day = utc_date(F.col("pickup_ts"))
        return (trips.where(F.year(day).isin(*years) & (F.month(day) <= 3))
                .groupBy("zone_id", F.year(day).alias("year")).agg(F.count("*").alias("trips")))

    zones = read_features(spark, table_path(tables_dir, "zone_features")).withColumn("priority", F.col("feature_no"))
    points = parsed(spark, tables_dir).select("pickup_ts", "pickup_x", "pickup_y")
    located = SP.locate_points(points, "pickup_x", "pickup_y", zones, property_value(F.col("properties"), "LocationID", "int"),
                               out="zone_id", default=None)
    coded = read_yellow_trips(spark, export_path(spark, tables_dir, "yellow_trips")).withColumnRenamed("pickup_zone", "zone_id")
    years = (2013, 2019, 2020)
    known = read_zone_lookup(spark, export_path(spark, tables_dir, "zone_lookup")).select(
        "zone_id", F.lit(None).cast("int").alias("year"), F.lit(0).cast("long").alias("trips"))
    counts = first_quarter(located, 2013).unionByName(first_quarter(coded, 2019, 2020)).unionByName(known)
    zone = counts.groupBy("zone_id").agg(*(F.coalesce(F.sum(F.when(F.col("year") == y, F.col("trips"))), F.lit(0)).alias(f"trips_{y}") for y in years))
    # one row per zone id is left, so one task can hold them all
    everywhere = Window.partitionBy()
    return zone.select("*", *(F.try_divide(f"trips_{y}", F.sum(f"trips_{y}").over(everywhere)).alias(f"share_{y}") for y in years))


def driver_trip_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's cleaned trips numbered in pickup order."""
    seq = SE.driver_sequence(cleaned(spark, tables_dir), stage_to=run_dir(spark, "driver-trips"))
    return seq.select("license", "trip_seq", "pickup_ts", "dropoff_ts",
                      "pickup_x", "pickup_y", "dropoff_x", "dropoff_y")


def idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = SP.locate_points(cleaned(spark, tables_dir), "dropoff_x", "dropoff_y",
                             ranked_boroughs(spark, tables_dir), F.col("borough"), out="borough")
    return SE.driver_gaps(trips, stage_to=run_dir(spark, "driver-trips"))


def driver_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of a driver's consecutive cleaned trips: dropoff borough and wait."""
    return idle_gaps(spark, tables_dir).select("license", "borough", "seconds")


def driver_shift_report(spark: SparkSession, tables_dir: str, max_wait: int = 4 * SE.HOUR) -> DataFrame:
    """Each driver's shifts, and how much of each the cab was occupied."""
    return SE.driver_shifts(cleaned(spark, tables_dir), max_wait, stage_to=run_dir(spark, "driver-shifts"))


def driver_idle_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The driver idle-time job, end to end.

    Stages the parse once (typed good rows, and quarantined rows as text with their reason),
    writes the duration profile and the two dropoff-borough counts, then
    reports the mean and sample deviation of positive waits per dropoff
    borough.  Later stages read the staged good rows, not the raw text.
    """
    out_dir = out_dir or run_dir(spark, "driver-idle")
    (G.classify(gps_raw(spark, tables_dir))
     .select(*(F.when(F.col("error").isNotNull(), F.col(c)).alias(c) for c in G.RAW_COLUMNS), *G.TRIP_COLUMNS, "error",
             F.when(F.col("error").isNull(), "good").otherwise("quarantined").alias("status"))
     .write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/classified"))
    staged = spark.read.parquet(f"{out_dir}/classified")
    (staged.where(F.col("status") == "quarantined").select(*G.RAW_COLUMNS, "error")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    good = staged.where(F.col("status") == "good").select(G.TRIP_COLUMNS)
    CL.duration_histogram(good).write.mode("errorifexists").parquet(f"{out_dir}/duration_histogram")
    boroughs = ranked_boroughs(spark, tables_dir)
    valid = CL.filter_valid_duration(good)
    nonzero = CL.nonzero_coords()
    located = SP.locate_points(valid.withColumn("_nonzero", nonzero), "dropoff_x", "dropoff_y",
                               boroughs, F.col("borough"), out="borough")
    located.write.mode("errorifexists").parquet(f"{out_dir}/located")
    located = spark.read.parquet(f"{out_dir}/located")
    stages = F.array(F.lit("after_duration"), F.when(F.col("_nonzero"), F.lit("after_nonzero")))
    (located.withColumn("stage", F.explode(F.array_compact(stages)))
     .groupBy("stage", "borough").agg(F.count(F.lit(1)).alias("trips"))
     .write.mode("errorifexists").parquet(f"{out_dir}/borough_counts"))
    # ``located`` is already a staged typed copy, so both window passes read it.
    gaps = SE.driver_gaps(located.where(F.col("_nonzero")).drop("_nonzero"))
    SE.idle_stats(gaps).write.mode("errorifexists").parquet(f"{out_dir}/idle_stats")
    return spark.read.parquet(f"{out_dir}/idle_stats")


def gps_hot_spots(spark: SparkSession, tables_dir: str, x=("-74.05", "-73.74"), y=("40.55", "40.90"),
                  first="2013-01-01", last="2013-03-31") -> DataFrame:
    """Pickups per cell of 0.01 degrees and day, and how far those in and around it lie above an even spread."""
    return HS.hot_spots(gps_raw(spark, tables_dir), ("pickup_longitude", *x), ("pickup_latitude", *y), "pickup_datetime", first, last)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_PARSED = r"""
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pt,
    CASE WHEN regexp_full_match(dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dt,
    CASE WHEN regexp_full_match(trim(pickup_longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(pickup_longitude) AS DOUBLE)) THEN TRY_CAST(trim(pickup_longitude) AS DOUBLE) END AS px,
    CASE WHEN regexp_full_match(trim(pickup_latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(pickup_latitude) AS DOUBLE)) THEN TRY_CAST(trim(pickup_latitude) AS DOUBLE) END AS py,
    CASE WHEN regexp_full_match(trim(dropoff_longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(dropoff_longitude) AS DOUBLE)) THEN TRY_CAST(trim(dropoff_longitude) AS DOUBLE) END AS dx,
    CASE WHEN regexp_full_match(trim(dropoff_latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(dropoff_latitude) AS DOUBLE)) THEN TRY_CAST(trim(dropoff_latitude) AS DOUBLE) END AS dy
  FROM gps_trips
),
c AS (
  SELECT *,
    CASE WHEN pickup_datetime IS NOT NULL AND pt IS NULL THEN 'pickup_datetime'
         WHEN dropoff_datetime IS NOT NULL AND dt IS NULL THEN 'dropoff_datetime'
         WHEN pickup_longitude IS NOT NULL AND px IS NULL THEN 'pickup_longitude'
         WHEN pickup_latitude IS NOT NULL AND py IS NULL THEN 'pickup_latitude'
         WHEN dropoff_longitude IS NOT NULL AND dx IS NULL THEN 'dropoff_longitude'
         WHEN dropoff_latitude IS NOT NULL AND dy IS NULL THEN 'dropoff_latitude' END AS error
  FROM r
),
p AS (
  SELECT hack_license AS license,
    coalesce(pt, TIMESTAMP '1970-01-01 00:00:00') AS pickup_ts,
    coalesce(dt, TIMESTAMP '1970-01-01 00:00:00') AS dropoff_ts,
    coalesce(px, 0.0) AS pickup_x, coalesce(py, 0.0) AS pickup_y,
    coalesce(dx, 0.0) AS dropoff_x, coalesce(dy, 0.0) AS dropoff_y,
    (epoch_ms(coalesce(dt, TIMESTAMP '1970-01-01 00:00:00')) - epoch_ms(coalesce(pt, TIMESTAMP '1970-01-01 00:00:00'))) AS ms
  FROM c WHERE error IS NULL
),
h AS (SELECT *, CAST(trunc(ms / 3600000.0) AS BIGINT) AS hours FROM p)"""

PARSE_GPS_TRIPS_SQL = _PARSED + """
SELECT license, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y FROM p"""

QUARANTINE_GPS_ROWS_SQL = _PARSED + """
SELECT medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime,
       dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude, error
FROM c WHERE error IS NOT NULL"""

DURATION_HISTOGRAM_SQL = _PARSED + """
SELECT hours, count(*) AS trips FROM h GROUP BY hours"""

VALID_DURATION_TRIPS_SQL = _PARSED + """
SELECT license, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM h WHERE hours BETWEEN 0 AND 3"""

NONZERO_COORDINATE_TRIPS_SQL = _PARSED + """
SELECT license, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM h WHERE hours BETWEEN 0 AND 3
  AND pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0"""

PICKUP_BBOX_FILTER_SQL = _PARSED + """
SELECT license, pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM p WHERE pickup_x > -75 AND pickup_x < -65 AND pickup_y > 35 AND pickup_y < 45"""

DRIVER_TRIP_SEQUENCE_SQL = _PARSED + """
SELECT license,
  row_number() OVER (PARTITION BY license ORDER BY pickup_ts, dropoff_ts, dropoff_x, dropoff_y,
                                                   pickup_x, pickup_y) AS trip_seq,
  pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM h WHERE hours BETWEEN 0 AND 3
  AND pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0"""

SQL_TRIP_HOURS_SQL = """
WITH t AS (
  SELECT CAST(trunc((epoch_ms(lpep_dropoff_datetime) - epoch_ms(lpep_pickup_datetime)) / 3600000.0) AS BIGINT) AS hours
  FROM green_trips
)
SELECT hours, count(*) AS trips, hours BETWEEN 0 AND 3 AS in_range FROM t GROUP BY hours"""

GPS_HOT_SPOTS_SQL = """
WITH texts AS (
  SELECT trim(pickup_longitude, ' ') AS x, trim(pickup_latitude, ' ') AS y, pickup_datetime AS t FROM gps_trips
  WHERE regexp_full_match(pickup_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
),
points AS (
  SELECT TRY_CAST(x AS DECIMAL(28, 20)) AS x, TRY_CAST(y AS DECIMAL(28, 20)) AS y, CAST(TRY_CAST(t AS TIMESTAMP) AS DATE) AS day FROM texts
  WHERE regexp_full_match(x, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') AND regexp_full_match(y, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
),
cells AS (
  SELECT CAST(floor((x + 74.05) * 100) AS INT) AS cell_x, CAST(floor((y - 40.55) * 100) AS INT) AS cell_y, day, count(*) AS pickups FROM points
  WHERE x >= -74.05 AND x < -73.74 AND y >= 40.55 AND y < 40.90 AND day BETWEEN DATE '2013-01-01' AND DATE '2013-03-31' GROUP BY ALL
),
even AS (SELECT 31 * 35 * 90 AS n, sum(pickups) / n AS m, sqrt(sum(pickups * pickups) / n - m * m) AS s FROM cells),
near AS (
  SELECT c.cell_x, c.cell_y, c.day, c.pickups, sum(o.pickups) AS t,
    CAST((3 - (c.cell_x IN (0, 30))::INT) * (3 - (c.cell_y IN (0, 34))::INT) * (3 - (c.day IN (DATE '2013-01-01', DATE '2013-03-31'))::INT) AS DOUBLE) AS w
  FROM cells c JOIN cells o ON abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1 AND abs(c.day - o.day) <= 1 GROUP BY ALL
)
SELECT cell_x, cell_y, day, pickups, (t - m * w) / nullif(s * sqrt((n * w - w * w) / (n - 1)), 0) AS score FROM near, even"""
