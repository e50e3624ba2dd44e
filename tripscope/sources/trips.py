"""Readers for the two fleets' trip exports and the zone dimension.

Both fleets are read into one canonical trip layout: ``pickup_ts``,
``dropoff_ts``, ``pickup_zone``, ``dropoff_zone`` followed by the other 16
source columns under their source names.  Columns are bound by name and the
source layout is checked before any data is read, so a file of the other
fleet (or any other layout) is rejected instead of being read by position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.sources.attempts import hadoop_path
from tripscope.sources.tables import TRIP_EXPORTS

S, TS, I, D = T.StringType(), T.TimestampType(), T.IntegerType(), T.DoubleType()

# The street-hail export's 20 columns, in source order.
GREEN_LAYOUT = [
    ("vendorid", S), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("ratecodeid", I), ("pulocationid", I), ("dolocationid", I),
    ("passenger_count", I), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", I), ("trip_type", I),
    ("congestion_surcharge", D),
]

# The other fleet's 18 columns, in its own source order.
YELLOW_LAYOUT = [
    ("vendorid", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", I), ("trip_distance", D), ("ratecodeid", I), ("store_and_fwd_flag", S),
    ("pulocationid", I), ("dolocationid", I), ("payment_type", I), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
]

# Canonical trip columns: the four renamed keys, then the rest by source name.
CANONICAL = [
    ("pickup_ts", TS), ("dropoff_ts", TS), ("pickup_zone", I), ("dropoff_zone", I),
    ("vendorid", S), ("store_and_fwd_flag", S), ("ratecodeid", I), ("passenger_count", I),
    ("trip_distance", D), ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("ehail_fee", D), ("improvement_surcharge", D), ("total_amount", D),
    ("payment_type", I), ("trip_type", I), ("congestion_surcharge", D),
]

ZONE_LAYOUT = [("locationid", I), ("borough", S), ("zone", S), ("service_zone", S)]


class LayoutError(ValueError):
    """A source whose columns do not match the expected layout."""


def layout_schema(layout) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in layout])


def check_layout(df: DataFrame, layout, what: str) -> None:
    """Reject a source whose column names or types differ from ``layout``."""
    got = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    want = [(n, t) for n, t in layout]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise LayoutError(f"{what}: expected columns {[n for n, _ in want]}, got {[n for n, _ in got]}")
    bad = [(n, g.simpleString(), w.simpleString()) for (n, g), (_, w) in zip(got, want) if g != w]
    if bad:
        raise LayoutError(f"{what}: column types differ (name, got, expected): {bad}")


def _canonical(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    lower = {f.name.lower(): f.name for f in df.schema.fields}
    source = {"pickup_ts": pickup, "dropoff_ts": dropoff,
              "pickup_zone": "pulocationid", "dropoff_zone": "dolocationid"}
    cols = []
    for name, dtype in CANONICAL:
        src = source.get(name, name)
        if src in lower:
            cols.append(F.col(lower[src]).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_export(spark: SparkSession, path: str, layout) -> DataFrame:
    """An export in its source columns: Parquet, headed CSV where the path ends in ``.csv``, or its share of a folder of exports."""
    if path.endswith(f"/{TRIP_EXPORTS}"):
        return _read_files(spark, export_files(spark, path), layout)
    return _read_csv(spark, path, layout) if path.endswith(".csv") else spark.read.parquet(path)


def green_from(df: DataFrame) -> DataFrame:
    """Canonical trips from a DataFrame in the street-hail layout."""
    check_layout(df, GREEN_LAYOUT, "street-hail export")
    return _canonical(df, "lpep_pickup_datetime", "lpep_dropoff_datetime")


def yellow_from(df: DataFrame) -> DataFrame:
    """Canonical trips from a DataFrame in the other fleet's layout."""
    check_layout(df, YELLOW_LAYOUT, "yellow export")
    return _canonical(df, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def read_green_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a street-hail export into canonical trip columns."""
    return green_from(read_export(spark, path, GREEN_LAYOUT))


def read_yellow_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of the other fleet into canonical trip columns."""
    return yellow_from(read_export(spark, path, YELLOW_LAYOUT))


def _read_csv(spark: SparkSession, path: str | list[str], layout) -> DataFrame:
    # enforceSchema=false makes Spark compare the header with the schema by
    # name, so a file in another layout fails instead of shifting values.
    return (spark.read.schema(layout_schema(layout))
            .option("header", True).option("enforceSchema", False)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC")
            .csv(path))


def read_green_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed street-hail CSV files (a glob or folder) into canonical trips."""
    return green_from(_read_csv(spark, path, GREEN_LAYOUT))


def read_yellow_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files of the other fleet into canonical trips."""
    return yellow_from(_read_csv(spark, path, YELLOW_LAYOUT))


def _header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a CSV file, compressed or not; none in an empty file."""
    jvm, place, files = hadoop_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(files.getConf()).getCodec(place)
    stream = files.open(place)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return [c.strip().strip('"').lower() for c in line.lstrip("\ufeff").split(",")] if line else []


def export_files(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder or glob by the layout that their header names, whatever they are called.

    Only the first line of each file is read here.  A file with any other header is refused.
    """
    found = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: _header(spark, f), found))
    layouts = [tuple(n for n, _ in layout) for layout in (GREEN_LAYOUT, YELLOW_LAYOUT)]
    unknown = [f for f, h in zip(found, headers) if h and tuple(h) not in layouts]
    if unknown:
        raise LayoutError(f"trip exports whose header fits no layout: {unknown[:5]}")
    return {x: [f for f, h in zip(found, headers) if tuple(h) == x] for x in layouts}


def _read_files(spark: SparkSession, files: dict[tuple[str, ...], list[str]], layout) -> DataFrame:
    own = files[tuple(n for n, _ in layout)]
    return _read_csv(spark, own, layout) if own else spark.createDataFrame([], layout_schema(layout))


def read_trip_exports(spark: SparkSession, path: str) -> DataFrame:
    """Canonical trips of both fleets, with ``fleet``, from a folder or glob of headed CSV files of either layout.

    How the exports are cut into files makes no difference.
    """
    files = export_files(spark, path)
    green, yellow = (_read_files(spark, files, x) for x in (GREEN_LAYOUT, YELLOW_LAYOUT))
    return green_from(green).withColumn("fleet", F.lit("green")).unionByName(yellow_from(yellow).withColumn("fleet", F.lit("yellow")))


def zones_from(df: DataFrame) -> DataFrame:
    """Canonical zone columns; placeholder names such as 'NA' stay text."""
    check_layout(df, ZONE_LAYOUT, "zone lookup")
    lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(F.col(lower["locationid"]).alias("zone_id"),
                     F.col(lower["borough"]).alias("borough"),
                     F.col(lower["zone"]).alias("zone"),
                     F.col(lower["service_zone"]).alias("service_zone"))


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone dimension."""
    return read_zone_lookup_csv(spark, path) if path.endswith(".csv") else zones_from(spark.read.parquet(path))


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the quoted CSV zone dimension; 'NA' and 'N/A' are not null markers."""
    # Only empty fields are null; 'NA', 'NV' and 'N/A' stay text.
    df = (spark.read.schema(layout_schema(ZONE_LAYOUT)).option("header", True)
          .option("enforceSchema", False).csv(path))
    return zones_from(df)
