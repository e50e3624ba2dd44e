"""GeoJSON features as DataFrame rows, and back.

A feature row is ``feature_no`` (its position in the source), ``id`` (the
JSON text of the Feature's id: a number as written, a string with its
quotes, null when absent), ``properties`` (property name -> JSON text of the
value, so a JSON null is the text ``null``) and ``geometry``:

    struct<type: string, srid: int, parts: array<array<array<array<double>>>>>

indexed as part, ring, vertex, coordinate.  A Polygon is one part and a
MultiPolygon one part per polygon; points and lines are wrapped to the same
depth so one column holds every simple GeoJSON type.  Parsing goes through
Spark's VARIANT type, so mixed property types survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WGS84 = 4326
#: A member "id" with a number.
NUMBERED = r'"id"\s*:\s*(-?\d[\d.eE+-]*)'

GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])

_A1, _A2 = "array<double>", "array<array<double>>"
_A3, _A4 = "array<array<array<double>>>", "array<array<array<array<double>>>>"


def _coords(v: str, schema: str) -> str:
    return f"variant_get({v}, '$.coordinates', '{schema}')"


def geometry_from_variant(g: str, srid: int = WGS84) -> Column:
    """The geometry struct of a GeoJSON geometry held in VARIANT column ``g``."""
    parts = F.expr(f"""CASE variant_get({g}, '$.type', 'string')
        WHEN 'Point' THEN array(array(array({_coords(g, _A1)})))
        WHEN 'MultiPoint' THEN transform({_coords(g, _A2)}, p -> array(array(p)))
        WHEN 'LineString' THEN array(array({_coords(g, _A2)}))
        WHEN 'MultiLineString' THEN transform({_coords(g, _A3)}, l -> array(l))
        WHEN 'Polygon' THEN array({_coords(g, _A3)})
        WHEN 'MultiPolygon' THEN {_coords(g, _A4)}
        ELSE raise_error(concat('unsupported geometry type: ',
                                coalesce(variant_get({g}, '$.type', 'string'), 'null'))) END""")
    return F.struct(F.variant_get(g, "$.type", "string").alias("type"),
                    F.lit(srid).alias("srid"), parts.alias("parts"))


def features_from(df: DataFrame, doc: str = "feature", ordinal: str = "feature_no",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows from a column of GeoJSON Feature documents.

    ``keep`` names other input columns to carry along.  A feature without
    ``properties`` or ``geometry`` fails the query.
    """
    v = df.select(*keep, F.col(ordinal).alias("feature_no"), F.col(doc).alias("_doc"), F.parse_json(F.col(doc)).alias("_v"))
    # a number's digits stand in the text only; VARIANT keeps its value
    found, value = F.try_variant_get("_v", "$.id", "variant"), F.try_variant_get("_v", "$.id", "double")
    written = F.filter(F.regexp_extract_all("_doc", F.lit(NUMBERED), 1), lambda n: n.try_cast("double") == value)
    v = v.select(
        *keep, "feature_no",
        F.coalesce(F.when(F.schema_of_variant(found) != "STRING", F.get(written, F.lit(0))), F.to_json(found)).alias("id"),
        F.expr("transform_values(variant_get(_v, '$.properties', 'map<string,variant>'),"
               " (k, x) -> to_json(x))").alias("properties"),
        F.variant_get("_v", "$.geometry", "variant").alias("_g"),
    )

    def required(column: str, member: str, dtype: str) -> Column:
        return F.coalesce(F.col(column), F.raise_error(F.concat(
            F.lit(f"feature without {member}: "), F.col("feature_no").cast("string"))).cast(dtype))

    v = v.withColumns({"properties": required("properties", "properties", "map<string,string>"),
                       "_g": required("_g", "geometry", "variant")})
    return v.select(*keep, "feature_no", "id", "properties", geometry_from_variant("_g").alias("geometry"))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows from a Parquet table of (feature_no, feature) documents."""
    return features_from(spark.read.parquet(path))


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows from GeoJSON files holding a Feature or a FeatureCollection each.

    ``source`` is the file and ``feature_no`` the position inside it.  Each
    file is one document read whole, so this suits shape layers; large
    feature sets belong in line-delimited form or a (feature_no, feature) table.
    """
    docs = (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("source"), F.parse_json("value").alias("_d")))
    members = F.when(F.variant_get("_d", "$.type", "string") == "FeatureCollection",
                     F.variant_get("_d", "$.features", "array<variant>")).otherwise(F.array(F.col("_d")))
    rows = docs.select("source", F.posexplode(members).alias("feature_no", "_f"))
    rows = rows.select("source", F.col("feature_no").cast("int").alias("feature_no"),
                       F.to_json("_f").alias("feature"))
    return features_from(rows, keep=("source",))


# ---------------------------------------------------------------------------
# Writing


def geometry_json(geometry: Column) -> Column:
    """GeoJSON text of a geometry struct."""
    t, p = geometry["type"], geometry["parts"]

    def doc(coords: Column) -> Column:
        return F.to_json(F.struct(t.alias("type"), coords.alias("coordinates")))

    return (F.when(t == "Point", doc(p[0][0][0]))
            .when(t == "MultiPoint", doc(F.transform(p, lambda q: q[0][0])))
            .when(t == "LineString", doc(p[0][0]))
            .when(t == "MultiLineString", doc(F.transform(p, lambda q: q[0])))
            .when(t == "Polygon", doc(p[0]))
            .when(t == "MultiPolygon", doc(p)))


def json_object(members: Column) -> Column:
    """JSON object text from a map of names to the JSON texts of their values."""
    def quoted(text: Column) -> Column:
        # JSON string literal of ``text``, escaped by to_json of a one-element array.
        return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)

    return F.concat(F.lit("{"), F.array_join(F.transform(
        F.map_entries(members), lambda e: F.concat(quoted(e["key"]), F.lit(":"), e["value"])), ","), F.lit("}"))


def with_properties(doc: str, values: dict[str, Column]) -> Column:
    """The Feature document in column ``doc`` with these properties added, or replaced; every other member stays as it is.

    Values become JSON numbers or texts, nulls included.
    """
    def members(path: str) -> Column:
        found = f"transform_values(variant_get(parse_json({doc}), '{path}', 'map<string,variant>'), (k, x) -> coalesce(to_json(x), 'null'))"
        return F.coalesce(F.expr(found), F.expr("cast(map() as map<string,string>)"))

    def replaced(old: Column, new: dict[str, Column]) -> Column:
        return F.map_concat(F.map_filter(old, lambda k, _: ~k.isin(*new)), F.create_map(*(x for k, v in new.items() for x in (F.lit(k), v))))

    texts = {k: F.coalesce(F.regexp_extract(F.to_json(F.array(v)), r"(?s)^\[(.*)\]$", 1), F.lit("null")) for k, v in values.items()}
    return json_object(replaced(members("$"), {"properties": json_object(replaced(members("$.properties"), texts))}))


def feature_json(id_json: Column, properties: Column, geometry: Column) -> Column:
    """GeoJSON Feature text from feature-row columns; an absent id is omitted."""
    return F.concat(F.lit('{"type":"Feature"'),
                    F.when(id_json.isNotNull(), F.concat(F.lit(',"id":'), id_json)).otherwise(F.lit("")),
                    F.lit(',"properties":'), json_object(properties),
                    F.lit(',"geometry":'), geometry_json(geometry), F.lit("}"))


def feature_collections(docs: DataFrame, group: str, doc: str = "feature",
                        order: str = "feature_no") -> DataFrame:
    """One FeatureCollection document per group, features in ``order``.

    A collection holds one group's features, so its size is that of a shape
    layer group (a borough), not of any trip table.
    """
    grouped = docs.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("feature_count"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(doc).alias("d")))).alias("_m"))
    return grouped.select(
        group, "feature_count",
        F.concat(F.lit('{"type":"FeatureCollection","features":['),
                 F.array_join(F.transform("_m", lambda m: m["d"]), ","), F.lit("]}")).alias("collection"))


def geometry_collections(rows: DataFrame, group: str, geometry_doc: str, order: list[str]) -> DataFrame:
    """One GeometryCollection document per group, members sorted by ``order``."""
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.col(geometry_doc).alias("g"))
    grouped = rows.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("geometry_count"),
                                      F.array_sort(F.collect_list(key)).alias("_m"))
    return grouped.select(
        group, "geometry_count",
        F.concat(F.lit('{"type":"GeometryCollection","geometries":['),
                 F.array_join(F.transform("_m", lambda m: m["g"]), ","), F.lit("]}")).alias("collection"))


def explode_geometry_collections(df: DataFrame, doc: str) -> DataFrame:
    """One row per member of GeometryCollection documents: ordinal, type and GeoJSON text."""
    members = F.variant_get(F.parse_json(F.col(doc)), "$.geometries", "array<variant>")
    keep = [c for c in df.columns if c != doc]
    out = df.select(*keep, F.posexplode(members).alias("ordinal", "_g"))
    return out.select(*keep, F.col("ordinal").cast("int").alias("ordinal"),
                      F.variant_get("_g", "$.type", "string").alias("geometry_type"),
                      F.to_json("_g").alias("geometry"))


def write_documents(docs: DataFrame, path: str, group: str, doc: str = "collection",
                    mode: str = "errorifexists") -> None:
    """Write one text document per group value into ``path/<group>=<value>/``."""
    (docs.repartition(group).select(group, doc).write.mode(mode)
     .partitionBy(group).text(path))


def property_value(properties: Column, name: str, dtype: str = "string", required: bool = False) -> Column:
    """A property as a typed value; a JSON null or absent key gives null.

    With ``required`` an absent key fails the query instead.
    """
    text = F.element_at(properties, F.lit(name)) if required else F.try_element_at(properties, F.lit(name))
    value = F.try_variant_get(F.parse_json(text), "$", dtype)
    if required:
        missing = F.raise_error(F.lit(f"feature without required property {name}")).cast(dtype)
        return F.when(F.map_contains_key(properties, F.lit(name)), value).otherwise(missing)
    return value


def select_properties(features: DataFrame, types: dict[str, str], required=()) -> DataFrame:
    """Lift properties into typed columns named like the properties.

    A property listed in ``required`` that a feature lacks fails the query;
    any other missing or JSON-null property gives null.
    """
    props = F.col("properties")
    return features.withColumns({name: property_value(props, name, dtype, required=name in required)
                                 for name, dtype in types.items()})


def write_features(features: DataFrame, path: str, group_by: str | None = None,
                   mode: str = "errorifexists") -> None:
    """Write feature rows as GeoJSON.

    Without ``group_by``: one Feature document per line (line-delimited
    GeoJSON), written in parallel.  With it: one FeatureCollection per group
    value, features in ``feature_no`` order.
    """
    docs = features.select("*", feature_json(F.col("id"), F.col("properties"), F.col("geometry")).alias("_doc"))
    if group_by is None:
        docs.select("_doc").write.mode(mode).text(path)
        return
    write_documents(feature_collections(docs, group_by, "_doc"), path, group_by, mode=mode)
