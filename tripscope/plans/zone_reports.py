"""Zone reports: metrics per pickup or dropoff zone, pickup-minus-dropoff
flow, hour bands, the map shadings, and both fleets' combined flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.geometry import polygon_area
from tripscope.functions.projection import project
from tripscope.functions.time import utc_hour
from tripscope.operators import enrich as E
from tripscope.operators import flow as FL
from tripscope.operators import rollups as R
from tripscope.operators.groups import settled_groups
from tripscope.plans.time_reports import green_after, read_yellow, read_zones
from tripscope.session import run_dir
from tripscope.sources.geojson import feature_collections, feature_json, property_value, read_features, with_properties
from tripscope.sources.tables import table_path


def zone_pickups(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Six metrics per pickup zone; ids missing from the lookup are kept."""
    return R.by_zone(green_after(spark, tables_dir, cutoff), "pickup")


def zone_dropoffs(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Six metrics per dropoff zone, for pickups after the cutoff."""
    return R.by_zone(green_after(spark, tables_dir, cutoff), "dropoff")


def zone_net_flow(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Per zone: pickup totals, dropoff totals and pickup minus dropoff."""
    return FL.zone_net_flow(green_after(spark, tables_dir, cutoff))


def zone_pair_flows(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Origin-destination matrix: six metrics per pickup zone and dropoff zone."""
    return R.by_zone_pair(green_after(spark, tables_dir, cutoff))


def band_zone_pickups(spark: SparkSession, tables_dir: str, bands=None) -> DataFrame:
    """Six metrics per pickup-hour band and pickup zone."""
    return R.by_band_zone(green_after(spark, tables_dir), "pickup", bands)


def band_zone_dropoffs(spark: SparkSession, tables_dir: str, bands=None) -> DataFrame:
    """Six metrics per pickup-hour band and dropoff zone."""
    return R.by_band_zone(green_after(spark, tables_dir), "dropoff", bands)


def band_net_flow(spark: SparkSession, tables_dir: str, bands=None) -> DataFrame:
    """Per band and zone: both sides' six metrics and five differences."""
    return FL.band_net_flow(green_after(spark, tables_dir), bands)


def zone_shapes_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids that have a shape (the LocationID property of zone features)."""
    features = read_features(spark, table_path(tables_dir, "zone_features"))
    return (features.select(property_value(F.col("properties"), "LocationID", "int").alias("zone_id"))
            .where(F.col("zone_id").isNotNull()).distinct())


def zone_metrics_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup metrics joined to zone attributes and shapes; idle and unmapped zones survive."""
    trips = green_after(spark, tables_dir)
    metrics = (trips.groupBy(F.col("pickup_zone").alias("zone_id"))
               .agg(F.count("fare_amount").alias("trip_count"),
                    F.sum("passenger_count").cast("long").alias("passenger_count"),
                    (F.sum(F.round(F.col("tip_amount") * 100).cast("long")) / 100).alias("tip_amount")))
    zones = read_zones(spark, tables_dir).select("zone_id", "borough", "zone")
    shapes = zone_shapes_present(spark, tables_dir).withColumn("has_shape", F.lit(True))
    joined = FL.attach_zones(metrics, zones, ("borough", "zone")).join(shapes, "zone_id", "full")
    return joined.select("zone_id", "borough", "zone",
                         F.coalesce(F.col("has_shape"), F.lit(False)).alias("has_shape"),
                         "trip_count", "passenger_count", "tip_amount")


def zone_flow_features(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """One GeoJSON Feature per zone shape with the zone's flow among its properties, ready to draw.

    A metric replaces a property of its name; a zone without trips has JSON nulls.
    """
    flow = zone_net_flow(spark, tables_dir, cutoff)
    names = [c for c in flow.columns if c != "zone_id"]
    shapes = (read_features(spark, table_path(tables_dir, "zone_features"))
              .withColumn("zone_id", property_value(F.col("properties"), "LocationID", "int")))
    values = F.map_from_arrays(F.array(*map(F.lit, names)),
                               F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in names)))
    properties = F.map_concat(F.map_filter("properties", lambda name, _: ~name.isin(names)), values)
    return shapes.join(flow, "zone_id", "left").select(
        "feature_no", "zone_id", feature_json(F.col("id"), properties, F.col("geometry")).alias("feature"))


FLOW_FIGURES = ["pickup_passenger_count", "pickup_tip_amount", "dropoff_passenger_count", "dropoff_tip_amount", "net_passenger_count"]


def zone_flow_map(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Zone features that carry the figures the maps shade, also written to ``out_dir`` as one FeatureCollection.

    Zones with trips but without a shape get a feature without a geometry.
    """
    flow = FL.zone_net_flow(green_after(spark, tables_dir, cutoff), metrics=("passenger_count", "tip_amount")).select("zone_id", *FLOW_FIGURES)
    source = spark.read.parquet(table_path(tables_dir, "zone_features")).select(
        "feature_no", F.expr("try_variant_get(parse_json(feature), '$.properties.LocationID', 'int')").alias("zone_id"), "feature")
    bare = F.concat(F.lit('{"type":"Feature","geometry":null,"properties":{"LocationID":'), F.coalesce(F.col("zone_id").cast("string"), F.lit("null")), F.lit("}}"))
    rows = source.join(flow, "zone_id", "full").withColumn("feature", F.coalesce("feature", bare))
    rows = rows.select("feature_no", "zone_id", *FLOW_FIGURES, with_properties("feature", {c: F.col(c) for c in FLOW_FIGURES}).alias("feature"))
    out_dir = out_dir or run_dir(spark, "zone-flow-map")
    rows.write.parquet(f"{out_dir}/features")
    rows = spark.read.parquet(f"{out_dir}/features")
    layer = feature_collections(rows.withColumn("layer", F.lit("zones")).withColumn("o", F.coalesce("feature_no", F.lit(2**31 - 1))), "layer", order="o")
    layer.select("collection").write.text(f"{out_dir}/map")
    return rows


def zone_rhythm_groups(spark: SparkSession, tables_dir: str, k: int = 4, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Zones in ``k`` groups that spread their pickups over the 24 hours alike, busy or quiet."""
    trips = green_after(spark, tables_dir, cutoff).where("fare_amount is not null")
    hours = trips.groupBy(F.col("pickup_zone").alias("zone_id"), utc_hour(F.col("pickup_ts")).alias("hour")).agg(F.count("*").alias("n"))
    zones = hours.groupBy("zone_id").agg(F.sum("n").alias("trip_count"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0)) / F.col("trip_count"))
    return settled_groups(zones.select("zone_id", "trip_count", shares.alias("profile")), "profile", k, run_dir(spark, "zone-rhythm")).drop("profile")


SQUARE_FEET = 5280 ** 2  # in a square mile


def zone_pickup_density(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Pickups with a fare per square mile of each zone, measured in the plane of the zone maps."""
    shapes = read_features(spark, table_path(tables_dir, "zone_features")).select(
        property_value(F.col("properties"), "LocationID", "int").alias("zone_id"), project(F.col("geometry")).alias("geometry"))
    areas = shapes.groupBy("zone_id").agg((F.sum(polygon_area(F.col("geometry"))) / SQUARE_FEET).alias("square_miles"))
    trips = zone_pickups(spark, tables_dir, cutoff).select("zone_id", "trip_count")
    return areas.join(trips, "zone_id", "left").select(
        "zone_id", "square_miles", F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count")).withColumn(
        "trips_per_square_mile", F.try_divide("trip_count", "square_miles"))


def zone_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net passenger flow per zone scaled to 0-1, the net-flow map shading."""
    flow = FL.zone_net_flow(green_after(spark, tables_dir), metrics=("passenger_count",))
    return FL.zone_intensity(flow, "net_passenger_count").select("zone_id", "value", "intensity")


def zone_quantile_classes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Zones in k quantile classes of net passenger flow; equal values share a class."""
    flow = FL.zone_net_flow(green_after(spark, tables_dir), metrics=("passenger_count",))
    return (FL.zone_quantile_classes(flow, "net_passenger_count", k)
            .select("zone_id", F.col("net_passenger_count").alias("value"), "class"))


def fleet_zone_net_flow(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """Zone trip and passenger flow of both fleets combined."""
    from tripscope.plans.time_reports import green_trips
    green = E.filter_after(green_trips(spark, tables_dir), cutoff)
    yellow = E.filter_after(read_yellow(spark, tables_dir), cutoff)
    return FL.fleet_zone_net_flow(green, yellow)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_KEPT = """
WITH t AS (
  SELECT pulocationid, dolocationid, passenger_count, fare_amount,
         CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
         CAST(round(tip_amount * 100) AS BIGINT) AS tip_c,
         CAST(round(total_amount * 100) AS BIGINT) AS total_c,
         CAST(hour(lpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS h,
         CAST(epoch(lpep_dropoff_datetime) AS BIGINT) - CAST(epoch(lpep_pickup_datetime) AS BIGINT) AS duration
  FROM green_trips WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
)"""

_SIX = """count(fare_amount) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
  sum(fare_c) / 100.0 AS fare_amount, sum(tip_c) / 100.0 AS tip_amount,
  sum(total_c) / 100.0 AS total_amount, avg(duration) AS avg_duration"""

ZONE_PICKUPS_SQL = _KEPT + f"\nSELECT pulocationid AS zone_id, {_SIX} FROM t GROUP BY pulocationid"
ZONE_DROPOFFS_SQL = _KEPT + f"\nSELECT dolocationid AS zone_id, {_SIX} FROM t GROUP BY dolocationid"

ZONE_PAIR_FLOWS_SQL = _KEPT + f"""
SELECT pulocationid AS pickup_zone, dolocationid AS dropoff_zone, {_SIX}
FROM t GROUP BY pulocationid, dolocationid"""

_SIDES = _KEPT + """,
p AS (SELECT pulocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc,
             sum(fare_c) AS fc, sum(tip_c) AS tpc, sum(total_c) AS toc FROM t GROUP BY 1),
d AS (SELECT dolocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc,
             sum(fare_c) AS fc, sum(tip_c) AS tpc, sum(total_c) AS toc FROM t GROUP BY 1)"""

ZONE_NET_FLOW_SQL = _SIDES + """
SELECT coalesce(p.zone_id, d.zone_id) AS zone_id,
  p.tc AS pickup_trip_count, CAST(p.pc AS BIGINT) AS pickup_passenger_count,
  p.fc / 100.0 AS pickup_fare_amount, p.tpc / 100.0 AS pickup_tip_amount, p.toc / 100.0 AS pickup_total_amount,
  d.tc AS dropoff_trip_count, CAST(d.pc AS BIGINT) AS dropoff_passenger_count,
  d.fc / 100.0 AS dropoff_fare_amount, d.tpc / 100.0 AS dropoff_tip_amount, d.toc / 100.0 AS dropoff_total_amount,
  p.tc - d.tc AS net_trip_count, CAST(p.pc - d.pc AS BIGINT) AS net_passenger_count,
  (p.fc - d.fc) / 100.0 AS net_fare_amount, (p.tpc - d.tpc) / 100.0 AS net_tip_amount,
  (p.toc - d.toc) / 100.0 AS net_total_amount
FROM p FULL OUTER JOIN d ON p.zone_id = d.zone_id"""

_BANDED = _KEPT + """,
b AS (SELECT 'morning' AS band, * FROM t WHERE h BETWEEN 6 AND 9
      UNION ALL SELECT 'afternoon', * FROM t WHERE h BETWEEN 15 AND 18)"""

BAND_ZONE_PICKUPS_SQL = _BANDED + f"\nSELECT band, pulocationid AS zone_id, {_SIX} FROM b GROUP BY 1, 2"
BAND_ZONE_DROPOFFS_SQL = _BANDED + f"\nSELECT band, dolocationid AS zone_id, {_SIX} FROM b GROUP BY 1, 2"

BAND_NET_FLOW_SQL = _BANDED + """,
p AS (SELECT band, pulocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc,
             sum(fare_c) AS fc, sum(tip_c) AS tpc, sum(total_c) AS toc, avg(duration) AS ad FROM b GROUP BY 1, 2),
d AS (SELECT band, dolocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc,
             sum(fare_c) AS fc, sum(tip_c) AS tpc, sum(total_c) AS toc, avg(duration) AS ad FROM b GROUP BY 1, 2)
SELECT coalesce(p.band, d.band) AS band, coalesce(p.zone_id, d.zone_id) AS zone_id,
  p.tc AS pickup_trip_count, CAST(p.pc AS BIGINT) AS pickup_passenger_count,
  p.fc / 100.0 AS pickup_fare_amount, p.tpc / 100.0 AS pickup_tip_amount,
  p.toc / 100.0 AS pickup_total_amount, p.ad AS pickup_avg_duration,
  d.tc AS dropoff_trip_count, CAST(d.pc AS BIGINT) AS dropoff_passenger_count,
  d.fc / 100.0 AS dropoff_fare_amount, d.tpc / 100.0 AS dropoff_tip_amount,
  d.toc / 100.0 AS dropoff_total_amount, d.ad AS dropoff_avg_duration,
  p.tc - d.tc AS net_trip_count, CAST(p.pc - d.pc AS BIGINT) AS net_passenger_count,
  (p.fc - d.fc) / 100.0 AS net_fare_amount, (p.tpc - d.tpc) / 100.0 AS net_tip_amount,
  (p.toc - d.toc) / 100.0 AS net_total_amount
FROM p FULL OUTER JOIN d ON p.band = d.band AND p.zone_id = d.zone_id"""

ZONE_METRICS_WITH_ATTRIBUTES_SQL = _KEPT + """,
m AS (SELECT pulocationid AS zone_id, count(fare_amount) AS trip_count,
             CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
             sum(tip_c) / 100.0 AS tip_amount FROM t GROUP BY 1),
s AS (SELECT DISTINCT CAST(json_extract(feature, '$.properties.LocationID') AS INTEGER) AS zone_id
      FROM zone_features),
ids AS (SELECT locationid AS zone_id FROM zone_lookup UNION SELECT zone_id FROM s
        UNION SELECT zone_id FROM m)
SELECT ids.zone_id, z.borough, z.zone, s.zone_id IS NOT NULL AS has_shape,
       m.trip_count, m.passenger_count, m.tip_amount
FROM ids LEFT JOIN zone_lookup z ON z.locationid = ids.zone_id
LEFT JOIN s ON s.zone_id = ids.zone_id LEFT JOIN m ON m.zone_id = ids.zone_id
WHERE ids.zone_id IS NOT NULL"""

_NET_PASSENGERS = _KEPT + """,
p AS (SELECT pulocationid AS zone_id, sum(passenger_count) AS pc FROM t GROUP BY 1),
d AS (SELECT dolocationid AS zone_id, sum(passenger_count) AS pc FROM t GROUP BY 1),
n AS (SELECT coalesce(p.zone_id, d.zone_id) AS zone_id, CAST(p.pc - d.pc AS BIGINT) AS value
      FROM p FULL OUTER JOIN d ON p.zone_id = d.zone_id)"""

ZONE_INTENSITY_SQL = _NET_PASSENGERS + """
SELECT zone_id, value,
  CASE WHEN max(value) OVER () <> min(value) OVER ()
       THEN (value - min(value) OVER ()) / CAST(max(value) OVER () - min(value) OVER () AS DOUBLE) END AS intensity
FROM n"""

ZONE_QUANTILE_CLASSES_SQL = _NET_PASSENGERS + """,
q AS (SELECT quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) AS breaks FROM n)
SELECT zone_id, value,
  CASE WHEN value IS NOT NULL THEN CAST(1 + len(list_filter(breaks, lambda x: x < value)) AS INTEGER) END AS class
FROM n, q"""

FLEET_ZONE_NET_FLOW_SQL = """
WITH t AS (
  SELECT pulocationid, dolocationid, fare_amount, passenger_count FROM green_trips
  WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
  UNION ALL
  SELECT pulocationid, dolocationid, fare_amount, passenger_count FROM yellow_trips
  WHERE tpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
p AS (SELECT pulocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc FROM t GROUP BY 1),
d AS (SELECT dolocationid AS zone_id, count(fare_amount) AS tc, sum(passenger_count) AS pc FROM t GROUP BY 1)
SELECT coalesce(p.zone_id, d.zone_id) AS zone_id, p.tc AS pickup_trip_count, d.tc AS dropoff_trip_count,
       p.tc - d.tc AS net_trip_count, CAST(p.pc AS BIGINT) AS pickup_passenger_count,
       CAST(d.pc AS BIGINT) AS dropoff_passenger_count, CAST(p.pc - d.pc AS BIGINT) AS net_passenger_count
FROM p FULL OUTER JOIN d ON p.zone_id = d.zone_id"""
