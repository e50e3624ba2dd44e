"""Shape-layer jobs: reading GeoJSON features, typed properties, areas and
lookup priority, and writing features back as GeoJSON collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import spatial as SP
from tripscope.session import run_dir
from tripscope.sources import geojson as GJ
from tripscope.sources.tables import table_path


def borough_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.read_features(spark, table_path(tables_dir, "borough_features"))


def zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GJ.read_features(spark, table_path(tables_dir, "zone_features"))


def read_borough_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough Feature documents as rows of id, properties and typed geometry."""
    return borough_features(spark, tables_dir)


def borough_feature_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed borough properties; a missing boroughCode or borough fails the query."""
    props = F.col("properties")
    return borough_features(spark, tables_dir).select(
        "feature_no",
        GJ.property_value(props, "boroughCode", "int", required=True).alias("borough_code"),
        GJ.property_value(props, "borough", "string", required=True).alias("borough"),
        GJ.property_value(props, "@source", "string").alias("source"),
        F.map_contains_key(props, F.lit("note")).alias("note_present"))


def feature_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area of each borough shape in squared degrees, holes subtracted."""
    feats = SP.with_area(borough_features(spark, tables_dir))
    return feats.select("feature_no",
                        GJ.property_value(F.col("properties"), "boroughCode", "int").alias("borough_code"),
                        "area")


def borough_feature_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup order of borough shapes: code, then larger area, then file order."""
    code = GJ.property_value(F.col("properties"), "boroughCode", "int", required=True)
    ranked = SP.rank_features(borough_features(spark, tables_dir), code)
    return ranked.select("feature_no", code.alias("borough_code"), "area", "priority")


def _zone_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "zone_features"))
    v = F.parse_json("feature")
    return raw.select("feature_no", "feature",
                      F.variant_get(v, "$.properties.borough", "string").alias("borough"),
                      F.try_variant_get(v, "$.properties.LocationID", "int").alias("location_id"),
                      F.to_json(F.variant_get(v, "$.geometry", "variant")).alias("geometry"))


def write_zone_feature_collections(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """One FeatureCollection per borough, written as one document per borough folder.

    Features keep every member of their source document; an absent id stays absent.
    """
    docs = _zone_docs(spark, tables_dir).select("feature_no", "borough", F.to_json(F.parse_json("feature")).alias("feature"))
    collections = GJ.feature_collections(docs, "borough")
    out_dir = out_dir or run_dir(spark, "zone-collections")
    GJ.write_documents(collections, out_dir, "borough")
    written = spark.read.text(out_dir).select(F.col("value").alias("collection"))
    parsed = F.parse_json("collection")
    counts = F.size(F.variant_get(parsed, "$.features", "array<variant>"))
    # the name as the features have it; a folder name may not keep it
    return written.select(F.try_variant_get(parsed, "$.features[0].properties.borough", "string").alias("borough"), counts.cast("int").alias("feature_count"),
                          "collection")


def build_geometry_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeometryCollection of zone shapes per borough, by LocationID then feature_no."""
    return GJ.geometry_collections(_zone_docs(spark, tables_dir), "borough", "geometry",
                                   ["location_id", "feature_no"])


def explode_geometry_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the per-borough GeometryCollections, one row each with position."""
    collections = build_geometry_collections(spark, tables_dir).select("borough", "collection")
    return GJ.explode_geometry_collections(collections, "collection")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

BOROUGH_FEATURE_PROPERTIES_SQL = """
SELECT feature_no,
  CAST(json_extract(feature, '$.properties.boroughCode') AS INTEGER) AS borough_code,
  json_extract_string(feature, '$.properties.borough') AS borough,
  json_extract_string(feature, '$.properties."@source"') AS source,
  json_exists(feature, '$.properties.note') AS note_present
FROM borough_features"""
