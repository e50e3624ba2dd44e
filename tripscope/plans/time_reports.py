"""Time reports over the street-hail export: hourly, daily and hour-of-day
totals, the trip-level projections they start from, and the end-to-end
daily report job.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; the ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names, as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import enrich as E
from tripscope.operators import rollups as R
from tripscope.sources.tables import export_path
from tripscope.sources.trips import read_green_trips, read_yellow_trips, read_zone_lookup


def green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_green_trips(spark, export_path(spark, tables_dir, "green_trips"))


def green_after(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    return E.filter_after(green_trips(spark, tables_dir), cutoff)


def hourly_pickups(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Six metrics per UTC pickup date and hour, pickups after the cutoff."""
    return R.hourly(green_after(spark, tables_dir, cutoff), "pickup")


def hourly_dropoffs(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Six metrics per UTC dropoff date and hour, pickups after the cutoff."""
    return R.hourly(green_after(spark, tables_dir, cutoff), "dropoff")


def daily_pickups(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF,
                  weighted: bool = False) -> DataFrame:
    """The daily pickup report, rolled up from hourly pickup totals."""
    trips = green_after(spark, tables_dir, cutoff)
    return R.daily(R.hourly_partials(trips, "pickup"), "pickup", weighted)


def daily_dropoffs(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Daily dropoff totals; duration is the mean of hourly mean durations."""
    trips = green_after(spark, tables_dir, cutoff)
    return R.daily(R.hourly_partials(trips, "dropoff"), "dropoff")


def daily_pickups_weighted(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Daily pickup totals with the true per-trip mean duration."""
    return daily_pickups(spark, tables_dir, cutoff, weighted=True)


def hour_profile_pickups(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Pickup totals per hour of day across all dates, from the hourly table."""
    trips = green_after(spark, tables_dir, cutoff)
    return R.hour_profile(R.hourly_partials(trips, "pickup"), "pickup")


def hour_profile_dropoffs(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Dropoff totals per hour of day across all dates, from the hourly table."""
    trips = green_after(spark, tables_dir, cutoff)
    return R.hour_profile(R.hourly_partials(trips, "dropoff"), "dropoff")


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the export, before any filter."""
    return R.record_count(green_trips(spark, tables_dir))


def ordered_daily_first_rows(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The daily pickup report in date order, first ``limit`` rows (a console view)."""
    return R.ordered_report(daily_pickups(spark, tables_dir), ["pick_date"], limit)


def week_daily_slice(spark: SparkSession, tables_dir: str, start="2020-02-03", end="2020-02-09") -> DataFrame:
    """One inclusive date range of the daily pickup report, for the week plot.

    The range is applied to the trips as well, so the scan reads only the
    pickups that can land in it (the cutoff still applies).
    """
    from tripscope.operators.compare import pickup_in_dates
    trips = green_after(spark, tables_dir).where(pickup_in_dates(start, end))
    report = R.daily(R.hourly_partials(trips, "pickup"), "pickup")
    return E.filter_date_range(report, "pick_date", start, end)


def trip_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its UTC pickup and dropoff date and hour."""
    trips = green_trips(spark, tables_dir).select("pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone")
    return E.add_time_parts(trips)


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its duration in whole seconds."""
    trips = green_trips(spark, tables_dir).select("pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone")
    return E.add_duration(trips)


def trips_after_cutoff(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Trips picked up strictly after the cutoff."""
    return green_after(spark, tables_dir, cutoff).select(
        "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone", "passenger_count",
        "fare_amount", "tip_amount", "total_amount")


def hour_band_trips(spark: SparkSession, tables_dir: str, lo: int = 6, hi: int = 9,
                    cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Trips after the cutoff whose UTC pickup hour lies in [lo, hi]."""
    trips = green_after(spark, tables_dir, cutoff).select(
        "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone", "passenger_count", "fare_amount")
    return E.filter_hour_band(trips, lo, hi)


def sample_trips(spark: SparkSession, tables_dir: str, fraction: float = 0.001, seed: int | None = 7) -> DataFrame:
    """A Bernoulli sample of the trips; the same seed gives the same rows.

    Rows of CSV exports have no number in their file, so there the seed gives
    the same rows only while the files are split alike.
    """
    trips = green_trips(spark, tables_dir).select(
        "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone", "passenger_count", "fare_amount")
    if not export_path(spark, tables_dir, "green_trips").endswith(".parquet"):
        return trips.sample(False, fraction, seed)
    return E.sample_trips(trips, fraction, seed)


def read_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street-hail export in canonical trip columns."""
    return green_trips(spark, tables_dir)


def read_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The other fleet's export in the same canonical trip columns."""
    return read_yellow_trips(spark, export_path(spark, tables_dir, "yellow_trips"))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension in canonical zone columns."""
    return read_zone_lookup(spark, export_path(spark, tables_dir, "zone_lookup"))


def fleet_daily_pickups(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Daily pickup trips, passengers and revenue for each fleet."""
    from tripscope.functions import metrics as M
    from tripscope.functions.time import utc_date
    cols = ["pickup_ts", "fare_amount", "passenger_count", "total_amount"]
    both = (green_trips(spark, tables_dir).select(*cols).withColumn("fleet", F.lit("green"))
            .unionByName(read_yellow(spark, tables_dir).select(*cols).withColumn("fleet", F.lit("yellow"))))
    grouped = (E.filter_after(both, cutoff)
               .groupBy("fleet", utc_date(F.col("pickup_ts")).alias("pick_date"))
               .agg(F.count("fare_amount").alias("trip_count"),
                    F.sum("passenger_count").cast("long").alias("passenger_count"),
                    F.sum(M.cents(F.col("total_amount"))).alias("total_cents")))
    return grouped.select("fleet", "pick_date", "trip_count", "passenger_count",
                          (F.col("total_cents") / 100).alias("total_amount"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.

_GREEN_KEPT = """
WITH t AS (
  SELECT CAST(lpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pick_date,
         CAST(hour(lpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pick_hour,
         CAST(lpep_dropoff_datetime AT TIME ZONE 'UTC' AS DATE) AS drop_date,
         CAST(hour(lpep_dropoff_datetime AT TIME ZONE 'UTC') AS INTEGER) AS drop_hour,
         passenger_count, fare_amount,
         CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
         CAST(round(tip_amount * 100) AS BIGINT) AS tip_c,
         CAST(round(total_amount * 100) AS BIGINT) AS total_c,
         CAST(epoch(lpep_dropoff_datetime) AS BIGINT) - CAST(epoch(lpep_pickup_datetime) AS BIGINT) AS duration
  FROM green_trips
  WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
)"""

_SIX = """count(fare_amount) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
  sum(fare_c) / 100.0 AS fare_amount, sum(tip_c) / 100.0 AS tip_amount,
  sum(total_c) / 100.0 AS total_amount, avg(duration) AS avg_duration"""

HOURLY_PICKUPS_SQL = _GREEN_KEPT + f"""
SELECT pick_date, pick_hour, {_SIX} FROM t GROUP BY pick_date, pick_hour"""

HOURLY_DROPOFFS_SQL = _GREEN_KEPT + f"""
SELECT drop_date, drop_hour, {_SIX} FROM t GROUP BY drop_date, drop_hour"""

_ROLLUP = """CAST(sum(trip_count) AS BIGINT) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
  sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount,
  sum(total_amount) AS total_amount, avg(avg_duration) AS avg_duration"""

_HOURLY_PICK_CENTS = _GREEN_KEPT + """,
h AS (SELECT pick_date, pick_hour, count(fare_amount) AS trip_count,
             sum(passenger_count) AS passenger_count, sum(fare_c) AS fare_c, sum(tip_c) AS tip_c,
             sum(total_c) AS total_c, avg(duration) AS avg_duration
      FROM t GROUP BY pick_date, pick_hour)"""

_HOURLY_DROP_CENTS = _GREEN_KEPT + """,
h AS (SELECT drop_date, drop_hour, count(fare_amount) AS trip_count,
             sum(passenger_count) AS passenger_count, sum(fare_c) AS fare_c, sum(tip_c) AS tip_c,
             sum(total_c) AS total_c, avg(duration) AS avg_duration
      FROM t GROUP BY drop_date, drop_hour)"""

_ROLLUP_CENTS = """CAST(sum(trip_count) AS BIGINT) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
  sum(fare_c) / 100.0 AS fare_amount, sum(tip_c) / 100.0 AS tip_amount,
  sum(total_c) / 100.0 AS total_amount, avg(avg_duration) AS avg_duration"""

DAILY_PICKUPS_SQL = _HOURLY_PICK_CENTS + f"""
SELECT pick_date, {_ROLLUP_CENTS} FROM h GROUP BY pick_date"""

DAILY_DROPOFFS_SQL = _HOURLY_DROP_CENTS + f"""
SELECT drop_date, {_ROLLUP_CENTS} FROM h GROUP BY drop_date"""

HOUR_PROFILE_PICKUPS_SQL = _HOURLY_PICK_CENTS + f"""
SELECT pick_hour, {_ROLLUP_CENTS} FROM h GROUP BY pick_hour"""

HOUR_PROFILE_DROPOFFS_SQL = _HOURLY_DROP_CENTS + f"""
SELECT drop_hour, {_ROLLUP_CENTS} FROM h GROUP BY drop_hour"""

DAILY_PICKUPS_WEIGHTED_SQL = _GREEN_KEPT + f"""
SELECT pick_date, {_SIX} FROM t GROUP BY pick_date"""

RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM green_trips"

ORDERED_DAILY_FIRST_ROWS_SQL = DAILY_PICKUPS_SQL + "\nORDER BY pick_date LIMIT 20"

WEEK_DAILY_SLICE_SQL = _HOURLY_PICK_CENTS + f"""
SELECT pick_date, {_ROLLUP_CENTS} FROM h
WHERE pick_date BETWEEN DATE '2020-02-03' AND DATE '2020-02-09' GROUP BY pick_date"""

TRIP_TIME_PARTS_SQL = """
SELECT lpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, lpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone,
       CAST(lpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pick_date,
       CAST(hour(lpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pick_hour,
       CAST(lpep_dropoff_datetime AT TIME ZONE 'UTC' AS DATE) AS drop_date,
       CAST(hour(lpep_dropoff_datetime AT TIME ZONE 'UTC') AS INTEGER) AS drop_hour
FROM green_trips"""

TRIP_DURATIONS_SQL = """
SELECT lpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, lpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone,
       CAST(epoch(lpep_dropoff_datetime) AS BIGINT) - CAST(epoch(lpep_pickup_datetime) AS BIGINT) AS duration
FROM green_trips"""

TRIPS_AFTER_CUTOFF_SQL = """
SELECT lpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, lpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone, passenger_count,
       fare_amount, tip_amount, total_amount
FROM green_trips WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'"""

HOUR_BAND_TRIPS_SQL = """
SELECT lpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, lpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone, passenger_count, fare_amount,
       CAST(hour(lpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pick_hour
FROM green_trips
WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND hour(lpep_pickup_datetime AT TIME ZONE 'UTC') BETWEEN 6 AND 9"""

READ_GREEN_TRIPS_SQL = """
SELECT lpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, lpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone, vendorid, store_and_fwd_flag,
       ratecodeid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
       congestion_surcharge
FROM green_trips"""

READ_YELLOW_TRIPS_SQL = """
SELECT tpep_pickup_datetime AT TIME ZONE 'UTC' AS pickup_ts, tpep_dropoff_datetime AT TIME ZONE 'UTC' AS dropoff_ts,
       pulocationid AS pickup_zone, dolocationid AS dropoff_zone, vendorid, store_and_fwd_flag,
       ratecodeid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount,
       payment_type, CAST(NULL AS INTEGER) AS trip_type, congestion_surcharge
FROM yellow_trips"""

READ_ZONE_LOOKUP_SQL = """
SELECT locationid AS zone_id, borough, zone, service_zone FROM zone_lookup"""

FLEET_DAILY_PICKUPS_SQL = """
WITH t AS (
  SELECT 'green' AS fleet, lpep_pickup_datetime AS ts, fare_amount, passenger_count, total_amount FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, fare_amount, passenger_count, total_amount FROM yellow_trips
)
SELECT fleet, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS pick_date, count(fare_amount) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
       sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_amount
FROM t WHERE ts > TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY fleet, pick_date"""
