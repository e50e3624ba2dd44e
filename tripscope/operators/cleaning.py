"""Cleaning and profiling of parsed GPS trips.

The duration rule truncates toward zero, as the whole-hour function does, so
"0 to 3 hours" admits durations strictly between -1 h and 4 h.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.time import whole_hours

COORDS = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")

# SQL form of the whole-hour duration, registered as trip_hours(pickup, dropoff).
TRIP_HOURS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION trip_hours(pickup TIMESTAMP, dropoff TIMESTAMP)
RETURNS BIGINT
RETURN (unix_millis(dropoff) - unix_millis(pickup)) div 3600000
"""


def trip_hours(trips: DataFrame) -> DataFrame:
    return trips.withColumn("hours", whole_hours(F.col("pickup_ts"), F.col("dropoff_ts")))


def filter_valid_duration(trips: DataFrame, lo: int = 0, hi: int = 3) -> DataFrame:
    """Keep trips whose whole-hour duration (truncated toward zero) is in [lo, hi]."""
    return trips.where(whole_hours(F.col("pickup_ts"), F.col("dropoff_ts")).between(lo, hi))


def nonzero_coords() -> Column:
    """True when all four coordinates differ from 0."""
    cond = None
    for c in COORDS:
        term = F.col(c) != 0
        cond = term if cond is None else cond & term
    return cond


def filter_nonzero_coords(trips: DataFrame) -> DataFrame:
    """Drop trips with any coordinate equal to 0."""
    return trips.where(nonzero_coords())


def filter_bbox(trips: DataFrame, xmin=-75.0, xmax=-65.0, ymin=35.0, ymax=45.0,
                x: str = "pickup_x", y: str = "pickup_y") -> DataFrame:
    """Keep rows whose point lies strictly inside the box."""
    return trips.where((F.col(x) > xmin) & (F.col(x) < xmax) & (F.col(y) > ymin) & (F.col(y) < ymax))


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Row count per whole-hour duration."""
    return (trips.groupBy(whole_hours(F.col("pickup_ts"), F.col("dropoff_ts")).alias("hours"))
            .agg(F.count(F.lit(1)).alias("trips")))


def register_trip_hours(spark: SparkSession) -> None:
    """Make ``trip_hours(pickup, dropoff)`` available to SQL in this session."""
    spark.sql(TRIP_HOURS_FUNCTION)


def trips_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over the given DataFrames, registered as temporary views by name,
    with ``trip_hours`` available."""
    register_trip_hours(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def exact_quantiles(df: DataFrame, columns, probs, parts: int = 4096) -> dict[tuple[str, float], float | None]:
    """The exact lower quantile of each (column, prob), or None for a column without numbers.

    Counts the values in ``parts`` equal parts of their range, then in parts of
    the part that holds the wanted rank, until all values there are equal.  Each
    round reads ``df`` once and keeps ``parts`` counts for each quantile, however
    many rows or distinct values there are.  Nulls, NaN, infinities and numbers
    of 2^1022 or more don't count.
    """
    values = df.select(*[F.when(F.abs(F.col(c).cast("double")) < 2.0 ** 1022, F.col(c).cast("double")).alias(f"v{i}")
                         for i, c in enumerate(columns)])
    ends = values.agg(*[F.struct(F.count(v), F.min(v), F.max(v)) for v in values.columns]).first()
    # for each quantile: the ends of its range, and its rank in there
    wanted = {(c, p): (f"v{i}", low, high, max(1, math.ceil(p * n)))
              for i, (c, (n, low, high)) in enumerate(zip(columns, ends)) if n for p in probs}
    while ranges := sorted({(v, low, high) for v, low, high, _ in wanted.values() if low < high}):
        inside = [F.when(F.col(v).between(low, high), F.struct(F.lit(k).alias("range"), F.col(v).alias("value"), F.least(
            F.floor((F.col(v) - low) / (high - low) * parts), F.lit(parts - 1)).alias("part"))) for k, (v, low, high) in enumerate(ranges)]
        counts = (values.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("range", "part")
                  .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
        found = {r: [] for r in ranges}
        for row in sorted(counts):
            found[ranges[row.range]].append(row)
        for key, (v, low, high, rank) in wanted.items():
            for row in found.get((v, low, high), ()):
                if rank <= row.n:
                    wanted[key] = (v, row.low, row.high, rank)
                    break
                rank -= row.n
    return {(c, p): wanted[c, p][1] if (c, p) in wanted else None for c in columns for p in probs}


def coordinate_quantiles(df: DataFrame, columns=("pickup_x", "pickup_y"),
                         probs=(0.025, 0.975), rel_error: float = 0.01) -> DataFrame:
    """Quantiles of each column, one row per (column, prob).

    With ``rel_error > 0`` a mergeable sketch (``percentile_approx`` with
    accuracy 1/rel_error) keeps the job one pass with bounded memory; with 0
    the exact lower quantile is selected at once, in a few passes over ``df``.
    """
    probs = [float(p) for p in probs]
    if rel_error == 0:
        found = exact_quantiles(df, columns, probs)
        return df.sparkSession.createDataFrame([(*key, value) for key, value in found.items()], "column string, prob double, value double")
    accuracy = max(1, int(round(1.0 / rel_error)))
    wide = df.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(p).alias("prob"),
                              F.col(f"q{i}")[j].cast("double").alias("value"))
                     for i, c in enumerate(columns) for j, p in enumerate(probs)])
    return wide.select(F.inline(rows))
