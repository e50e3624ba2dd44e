"""Spatial joins between the zone and borough shape layers, and trip lines
against borough shapes.

Candidate pairs come from a grid-cell equi-join of the shapes' boxes; the
exact relation of each candidate is computed once and each report keeps the
pairs its predicate selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import spatial as SP
from tripscope.plans.gps_reports import cleaned
from tripscope.plans.shape_reports import borough_features, zone_features
from tripscope.sources.geojson import property_value


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = zone_features(spark, tables_dir).withColumn(
        "location_id", property_value(F.col("properties"), "LocationID", "int"))
    return SP.shapes(z, "feature_no", "location_id")


def _boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = borough_features(spark, tables_dir).withColumns({
        "borough_code": property_value(F.col("properties"), "boroughCode", "int"),
        "borough": property_value(F.col("properties"), "borough", "string")})
    return SP.shapes(b, "feature_no", "borough_code", "borough")


def _outlines(features: DataFrame) -> DataFrame:
    """Three shapes for each feature: all of it, its first outer ring as an open line, and that line's first point."""
    ring = F.expr("geometry.parts[0][0]")
    open_ring = F.when(F.element_at(ring, 1) == F.element_at(ring, -1), F.slice(ring, F.lit(1), F.size(ring) - 1)).otherwise(ring)

    def shape(name: str, kind: str, points) -> Column:
        geometry = F.struct(F.lit(kind).alias("type"), F.col("geometry.srid").alias("srid"), F.array(F.array(points)).alias("parts"))
        return F.struct(F.lit(name).alias("shape"), geometry.alias("geometry"))

    each = F.array(F.struct(F.lit("polygon").alias("shape"), F.col("geometry")),
                   shape("line", "LineString", open_ring), shape("point", "Point", F.slice(ring, 1, 1)))
    return SP.shapes(features.select("feature_no", F.inline(each)), "feature_no", "shape")


def shape_relations(spark: SparkSession, tables_dir: str, max_distance: float = 0.01) -> DataFrame:
    """How zone and borough shapes up to ``max_distance`` apart relate, as areas, as their outlines, and as a corner."""
    zones, boroughs = _outlines(zone_features(spark, tables_dir)), _outlines(borough_features(spark, tables_dir))
    pairs = SP.spatial_join(zones, boroughs, "distance", max_distance=max_distance)
    return pairs.select(
        F.col("a_feature_no").alias("left_no"), F.col("a_shape").alias("left_shape"), F.col("b_feature_no").alias("right_no"),
        F.col("b_shape").alias("right_shape"), SP.relation_name(F.col("rel")).alias("relation"), F.col("rel.distance").alias("distance"))


def zone_borough_relations(spark: SparkSession, tables_dir: str, within: float = 0.0) -> DataFrame:
    """Candidate (zone, borough) pairs with their exact relation ``rel``."""
    return SP.relate_pairs(SP.candidate_pairs(_zones(spark, tables_dir), _boroughs(spark, tables_dir),
                                              within=within))


def borough_contains_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs where the zone lies inside the borough shape (boundary contact allowed)."""
    rel = zone_borough_relations(spark, tables_dir)
    return rel.where(SP.within_pairs(F.col("rel"))).select(
        F.col("b_feature_no").alias("borough_feature_no"), F.col("a_feature_no").alias("zone_feature_no"),
        F.col("b_borough_code").alias("borough_code"), F.col("a_location_id").alias("location_id"))


def zone_within_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs where the zone lies within the borough shape."""
    rel = zone_borough_relations(spark, tables_dir)
    return rel.where(SP.within_pairs(F.col("rel"))).select(
        F.col("a_feature_no").alias("zone_feature_no"), F.col("b_feature_no").alias("borough_feature_no"),
        F.col("a_location_id").alias("location_id"), F.col("b_borough").alias("borough"))


def zone_borough_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing area while neither lies inside the other."""
    rel = zone_borough_relations(spark, tables_dir)
    return rel.where(SP.overlap_pairs(F.col("rel"))).select(
        F.col("a_feature_no").alias("zone_feature_no"), F.col("b_feature_no").alias("borough_feature_no"),
        F.col("a_location_id").alias("location_id"), F.col("b_borough_code").alias("borough_code"))


def zone_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different zones that touch, with whether they share an edge."""
    zones = _zones(spark, tables_dir)
    rel = SP.relate_pairs(SP.candidate_pairs(zones, zones)).where(F.col("a_feature_no") != F.col("b_feature_no"))
    return rel.where(SP.touch_pairs(F.col("rel"))).select(
        F.col("a_location_id").alias("a_location_id"), F.col("b_location_id").alias("b_location_id"),
        (F.col("rel.shared_length") > SP.TOLERANCE).alias("shared_edge"))


def boroughs_disjoint_from_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough shapes sharing no point with any zone shape."""
    boroughs = _boroughs(spark, tables_dir)
    meeting = (SP.relate_pairs(SP.candidate_pairs(boroughs, _zones(spark, tables_dir)))
               .where(F.col("rel.meets")).select(F.col("a_feature_no").alias("feature_no")))
    return boroughs.join(meeting, "feature_no", "left_anti").select("feature_no", "borough_code", "borough")


def zone_borough_distance(spark: SparkSession, tables_dir: str, max_distance: float = 0.01) -> DataFrame:
    """Pairs of zone and borough shapes within ``max_distance``, with the distance."""
    rel = zone_borough_relations(spark, tables_dir, within=max_distance)
    distance = F.when(F.col("rel.distance") < SP.TOLERANCE, F.lit(0.0)).otherwise(F.col("rel.distance"))
    return (rel.withColumn("distance", distance).where(F.col("distance") <= max_distance)
            .select(F.col("a_feature_no").alias("zone_feature_no"),
                    F.col("b_feature_no").alias("borough_feature_no"),
                    F.col("a_location_id").alias("location_id"), "distance"))


def trip_lines_crossing_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough shape: cleaned GPS trips whose pickup-to-dropoff line crosses its boundary."""
    boroughs = _boroughs(spark, tables_dir)
    counts = SP.crossing_counts(cleaned(spark, tables_dir), boroughs, "feature_no")
    return (boroughs.select("feature_no", "borough_code").join(counts, "feature_no", "left")
            .select("feature_no", "borough_code",
                    F.coalesce(F.col("crossings"), F.lit(0)).cast("long").alias("crossing_trips")))
