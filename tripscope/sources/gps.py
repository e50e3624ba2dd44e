"""The raw GPS trip feed: every field arrives as text from headed CSV.

``classify`` types the seven fields the jobs use and names the first
malformed one, in one pass; ``parse_gps_trips`` keeps the good rows and
``quarantine_gps_rows`` keeps the bad rows unchanged with their reason, so
the two together account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.parsing import strict_double, strict_utc_timestamp, well_formed

RAW_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude",
]

# Parsed field, raw field and kind, in the order failures are reported.
FIELDS = [
    ("pickup_ts", "pickup_datetime", "time"),
    ("dropoff_ts", "dropoff_datetime", "time"),
    ("pickup_x", "pickup_longitude", "coord"),
    ("pickup_y", "pickup_latitude", "coord"),
    ("dropoff_x", "dropoff_longitude", "coord"),
    ("dropoff_y", "dropoff_latitude", "coord"),
]

TRIP_COLUMNS = ["license", "pickup_ts", "dropoff_ts", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]


def _epoch():
    return F.timestamp_seconds(F.lit(0))


def read_gps_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed GPS CSV files with every column as text."""
    return spark.read.option("header", True).csv(path)


def read_gps_table(spark: SparkSession, path: str) -> DataFrame:
    """The GPS feed as text columns, from Parquet, or from CSV where the path ends in ``.csv``."""
    return read_gps_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def classify(raw: DataFrame) -> DataFrame:
    """Raw rows plus typed trip columns and ``error``, the first malformed field.

    A missing time becomes 1970-01-01 00:00:00 UTC and a missing coordinate
    0.0; ``error`` is null for a row whose fields are all missing or well formed.
    """
    typed, error = {}, None
    for name, source, kind in reversed(FIELDS):
        text = F.col(source)
        parsed = strict_utc_timestamp(text) if kind == "time" else strict_double(text)
        typed[name] = F.coalesce(parsed, _epoch() if kind == "time" else F.lit(0.0))
        bad = ~well_formed(text, parsed)
        error = F.when(bad, F.lit(source)) if error is None else F.when(bad, F.lit(source)).otherwise(error)
    typed["license"] = F.col("hack_license")
    return raw.withColumns({**typed, "error": error})


def _keep(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``, in one operator.

    A plain filter on ``error`` would be pushed below the projection and
    every field parsed twice (once to test, once to output); emitting the
    kept row from a generator evaluates each parse once per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    none = F.array().cast(T.ArrayType(df.select(row.alias("r")).schema["r"].dataType))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(none)))


def parse_gps_trips(raw: DataFrame) -> DataFrame:
    """Typed trips from the well-formed rows."""
    return _keep(classify(raw), F.col("error").isNull(), TRIP_COLUMNS)


def quarantine_gps_rows(raw: DataFrame) -> DataFrame:
    """The unparseable rows, all 14 raw fields unchanged, with ``error``."""
    return _keep(classify(raw), F.col("error").isNotNull(), RAW_COLUMNS + ["error"])
