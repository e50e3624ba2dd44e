"""Reports on both fleets together: the audit of their exports, cabs in use,
rides that could be shared, the meter's tariff, and where to send empty cabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.geometry import bbox
from tripscope.functions.time import utc_date
from tripscope.operators import audit as A
from tripscope.operators import cabs as C
from tripscope.operators import enrich as E
from tripscope.operators import tariff as TA
from tripscope.operators.rebalancing import daily_moves
from tripscope.plans.time_reports import green_after, green_trips, read_yellow, read_zones
from tripscope.session import run_dir
from tripscope.sources.geojson import property_value, read_features
from tripscope.sources.tables import table_path


def both_fleets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical trips of both exports, with ``fleet``."""
    return (green_trips(spark, tables_dir).withColumn("fleet", F.lit("green"))
            .unionByName(read_yellow(spark, tables_dir).withColumn("fleet", F.lit("yellow"))))


def single_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both exports, rows that are equal in every column once."""
    return A.dealt(both_fleets(spark, tables_dir)).distinct()


def trip_quality_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per fleet, month and rule of the data dictionary: checked, breaking it, and without a value.

    The rows that break a rule are written to ``out_dir`` with the names of all rules they break.
    """
    out_dir = out_dir or run_dir(spark, "trip-audit")
    trips = both_fleets(spark, tables_dir)
    A.broken_rules(trips, read_zones(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    return A.audit_counts(trips, spark.read.parquet(out_dir))


def peak_cabs_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cabs occupied at once per pickup borough and day, when that was first so, and the day's mean."""
    zones = read_zones(spark, tables_dir).select(F.col("zone_id").alias("pickup_zone"), "borough")
    trips = single_trips(spark, tables_dir).select("pickup_zone", "pickup_ts", "dropoff_ts")
    return C.cabs_in_use(trips.join(zones, "pickup_zone", "left"), "borough")


def ride_sharing_potential(spark: SparkSession, tables_dir: str, max_wait: int = 600) -> DataFrame:
    """Trips per pickup zone, and how many of them could have been saved by sharing a cab with the same way and time."""
    known = read_zones(spark, tables_dir).where("borough is null or borough <> 'Unknown'")
    trips = single_trips(spark, tables_dir).select("pickup_zone", "dropoff_zone", "pickup_ts")
    for end in ("pickup_zone", "dropoff_zone"):
        trips = trips.join(known.select(F.col("zone_id").alias(end)), end, "left_semi")
    return C.shared_rides(trips, max_wait)


def meter_tariff(spark: SparkSession, tables_dir: str, limit: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """The learnt tariff per fleet and year, its mean error, and how many fares are more than ``limit`` dollars off it.

    Those trips are written to ``out_dir``/off_meter with their ``metered_fare``.  Equal
    trips are counted once and for all before the rates are learnt.
    """
    out_dir = out_dir or run_dir(spark, "meter-tariff")
    micros = F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")
    trips = both_fleets(spark, tables_dir).withColumns({
        "year": F.year(utc_date(F.col("pickup_ts"))), "miles": F.col("trip_distance"), "minutes": micros / 60e6, "fare": F.col("fare_amount")})
    trips = trips.where((F.col("fare") > 0) & (F.col("fare") < float("inf")) & (F.col("miles") > 0) & (F.col("miles") <= 100)
                        & (micros > 0) & (micros < 4 * 3600 * 1_000_000))
    keys = ["fleet", "year"]
    trips.groupBy(*keys, "miles", "minutes", "fare").agg(F.count("*").alias("trips")).write.mode("errorifexists").parquet(f"{out_dir}/fares")
    fares = spark.read.parquet(f"{out_dir}/fares")
    rates = F.broadcast(TA.learn_rates(fares, keys))  # one row per fleet and year
    fare = TA.metered(tuple(F.col(n) for n in TA.RATES))
    off = F.abs(F.col("fare") - F.col("metered_fare")) > limit
    (trips.join(rates, keys).withColumn("metered_fare", fare).where(off).drop("miles", "minutes", "fare", *TA.RATES)
     .write.mode("errorifexists").parquet(f"{out_dir}/off_meter"))
    return fares.join(rates, keys).withColumn("metered_fare", fare).groupBy(*keys, *TA.RATES).agg(
        F.sum("trips").alias("trips"), (F.sum(F.col("trips") * F.abs(F.col("fare") - F.col("metered_fare"))) / F.sum("trips")).alias("mean_error"),
        F.sum(F.when(off, F.col("trips")).otherwise(0)).alias("off_meter_trips")).select(
        *keys, "trips", *TA.RATES, "mean_error", "off_meter_trips")


def cab_rebalancing_plan(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """How many empty cabs to send from which zone to which after each day, with the least driving between zone centres."""
    box = bbox(F.col("geometry"))
    boxes = read_features(spark, table_path(tables_dir, "zone_features")).select(
        property_value(F.col("properties"), "LocationID", "int").alias("zone_id"), box.alias("b"))
    centres = boxes.where("zone_id is not null").groupBy("zone_id").agg(
        ((F.min("b.xmin") + F.max("b.xmax")) / 2).alias("x"), ((F.min("b.ymin") + F.max("b.ymax")) / 2).alias("y"))
    trips = green_after(spark, tables_dir, cutoff).where("fare_amount is not null")
    # trips are counted per pair of zones before each is split into its two ends
    pairs = trips.groupBy(utc_date(F.col("pickup_ts")).alias("move_date"), "pickup_zone", "dropoff_zone").agg(F.count("*").alias("n"))
    ends = pairs.select("move_date", F.inline(F.array(
        F.struct(F.col("dropoff_zone").alias("zone_id"), F.col("n").alias("surplus")),
        F.struct(F.col("pickup_zone").alias("zone_id"), (-F.col("n")).alias("surplus")))))
    return daily_moves(ends.groupBy("move_date", "zone_id").agg(F.sum("surplus").alias("surplus")).join(centres, "zone_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TRIPS = """
WITH trips AS (
  SELECT 'green' AS fleet, lpep_pickup_datetime AS a, lpep_dropoff_datetime AS b, * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime)
  FROM green_trips
  UNION ALL BY NAME
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b, * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime)
  FROM yellow_trips
)"""

TRIP_QUALITY_AUDIT_SQL = _TRIPS + """,
days AS (SELECT *, CAST(a AT TIME ZONE 'UTC' AS DATE) AS d FROM trips),
months AS (SELECT *, CAST(date_trunc('month', d) AS DATE) AS month FROM days),
rules AS (
  SELECT fleet, month, 'vendor' AS rule, vendorid NOT IN ('1', '2') AS broken, vendorid IS NULL AS missing FROM months
  UNION ALL SELECT fleet, month, 'store_flag', store_and_fwd_flag NOT IN ('Y', 'N'), store_and_fwd_flag IS NULL FROM months
  UNION ALL SELECT fleet, month, 'rate_code', ratecodeid NOT BETWEEN 1 AND 6, ratecodeid IS NULL FROM months
  UNION ALL SELECT fleet, month, 'payment_type', payment_type NOT BETWEEN 1 AND 6, payment_type IS NULL FROM months
  UNION ALL SELECT fleet, month, 'trip_type', trip_type NOT BETWEEN 1 AND 2, trip_type IS NULL FROM months WHERE fleet = 'green'
  UNION ALL SELECT fleet, month, 'zone', NOT EXISTS (FROM zone_lookup z WHERE z.locationid = pulocationid)
      OR NOT EXISTS (FROM zone_lookup z WHERE z.locationid = dolocationid), false FROM months
  UNION ALL SELECT fleet, month, 'period', year(d) NOT IN (2019, 2020) OR month(d) > 6, false FROM months
  UNION ALL SELECT fleet, month, 'time_order', b < a, false FROM months
  UNION ALL SELECT fleet, month, 'repeat', row_number() OVER (PARTITION BY COLUMNS(*)) > 1, false FROM months
)
SELECT fleet, month, rule, count(*) AS checked, count(*) FILTER (WHERE broken) AS broken, count(*) FILTER (WHERE missing) AS missing
FROM rules GROUP BY ALL""".replace("COLUMNS(*)", ", ".join(
    "fleet a b vendorid store_and_fwd_flag ratecodeid pulocationid dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount"
    " tolls_amount ehail_fee improvement_surcharge total_amount payment_type trip_type congestion_surcharge month".split()))

PEAK_CABS_IN_USE_SQL = _TRIPS + """,
kept AS (SELECT DISTINCT * FROM trips WHERE b > a AND b < a + INTERVAL 4 HOUR),
placed AS (SELECT z.borough, a AT TIME ZONE 'UTC' AS a, b AT TIME ZONE 'UTC' AS b FROM kept LEFT JOIN zone_lookup z ON z.locationid = pulocationid),
parts AS (
  SELECT borough, CAST(a AS DATE) AS d, a, least(b, CAST(CAST(a AS DATE) + 1 AS TIMESTAMP)) AS b FROM placed
  UNION ALL SELECT borough, CAST(b AS DATE), CAST(CAST(b AS DATE) AS TIMESTAMP), b FROM placed WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > CAST(b AS DATE)
),
steps AS (
  SELECT borough, d, moment, sum(step) AS step
  FROM (SELECT borough, d, a AS moment, 1 AS step FROM parts UNION ALL SELECT borough, d, b, -1 FROM parts) GROUP BY ALL
),
levels AS (SELECT borough, d, moment, sum(step) OVER (PARTITION BY borough, d ORDER BY moment) AS level FROM steps),
peaks AS (SELECT borough, d, max(level) AS level, arg_max(moment, (level, -epoch_us(moment))) AS moment FROM levels GROUP BY ALL),
used AS (SELECT borough, d, sum(epoch_us(b) - epoch_us(a)) / 86400e6 AS mean_cabs FROM parts GROUP BY ALL)
SELECT p.borough, p.d AS use_date, CAST(level AS BIGINT) AS peak_cabs, moment AT TIME ZONE 'UTC' AS peak_start, mean_cabs
FROM peaks p JOIN used u ON p.d = u.d AND p.borough IS NOT DISTINCT FROM u.borough"""

RIDE_SHARING_POTENTIAL_SQL = _TRIPS + """,
known AS (SELECT locationid FROM zone_lookup WHERE borough IS DISTINCT FROM 'Unknown'),
kept AS (SELECT DISTINCT * FROM trips WHERE pulocationid IN (FROM known) AND dolocationid IN (FROM known)),
gaps AS (SELECT pulocationid, dolocationid, a, a - lag(a) OVER w > INTERVAL 10 MINUTE AS far FROM kept WINDOW w AS (PARTITION BY pulocationid, dolocationid ORDER BY a)),
chains AS (
  SELECT pulocationid, dolocationid, count(*) FILTER (WHERE far) OVER (PARTITION BY pulocationid, dolocationid ORDER BY a) AS chain FROM gaps
),
sizes AS (SELECT pulocationid, dolocationid, chain, count(*) AS n FROM chains GROUP BY ALL)
SELECT pulocationid AS zone_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_trips, sum(n // 2) / sum(n) AS saved_share
FROM sizes GROUP BY ALL"""
