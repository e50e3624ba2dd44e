"""The trip metrics every report shares, defined once.

* ``trip_count``       rows with a non-null fare (rows with a null fare still
                       feed the other metrics);
* ``passenger_count``  sum of passengers, null when every value is null;
* ``fare_amount``, ``tip_amount``, ``total_amount``
                       money sums, exact to the cent;
* ``avg_duration``     mean trip duration in whole seconds.

Money is summed as whole cents in a ``long``: exact, independent of the
partitioning and cheaper than decimal arithmetic.  Rollups work on the
additive partial columns (``*_cents``, ``duration_sum``, ``row_count``) and
turn them into the published metrics only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = ("fare_amount", "tip_amount", "total_amount")
ADDITIVE = ("trip_count", "passenger_count") + MONEY
SIX = ADDITIVE + ("avg_duration",)


def cents(value: Column) -> Column:
    """Money in whole cents."""
    return F.round(value * 100).cast("long")


def partial_aggs(when: Column | None = None) -> list[Column]:
    """Additive partial aggregates of the six metrics, optionally conditional.

    With ``when`` every aggregate only sees rows where it holds, so a group
    with no such rows gets null for every partial.
    """
    def only(value: Column) -> Column:
        return value if when is None else F.when(when, value)

    return [
        F.sum(only(F.col("fare_amount").isNotNull().cast("long"))).alias("trip_count"),
        F.sum(only(F.col("passenger_count").cast("long"))).alias("passenger_count"),
        F.sum(only(cents(F.col("fare_amount")))).alias("fare_cents"),
        F.sum(only(cents(F.col("tip_amount")))).alias("tip_cents"),
        F.sum(only(cents(F.col("total_amount")))).alias("total_cents"),
        F.sum(only(F.col("duration"))).alias("duration_sum"),
        F.sum(only(F.lit(1).cast("long"))).alias("row_count"),
    ]


def rollup_aggs(weighted: bool) -> list[Column]:
    """Aggregates that roll a partial table up to coarser keys.

    The duration is the unweighted mean of the finer groups' means unless
    ``weighted``, which keeps the true per-trip mean.
    """
    aggs = [F.sum(c).alias(c) for c in
            ("trip_count", "passenger_count", "fare_cents", "tip_cents", "total_cents")]
    if weighted:
        aggs += [F.sum("duration_sum").alias("duration_sum"), F.sum("row_count").alias("row_count")]
    else:
        aggs += [F.avg(F.col("duration_sum") / F.col("row_count")).alias("avg_duration")]
    return aggs


def finish(df: DataFrame, keys: list[str], prefix: str = "", with_duration: bool = True) -> DataFrame:
    """Turn partial columns into the published metrics, keeping ``keys`` first."""
    cols = [F.col(k) for k in keys] + [
        F.col("trip_count").cast("long").alias(prefix + "trip_count"),
        F.col("passenger_count").cast("long").alias(prefix + "passenger_count"),
        (F.col("fare_cents") / 100).alias(prefix + "fare_amount"),
        (F.col("tip_cents") / 100).alias(prefix + "tip_amount"),
        (F.col("total_cents") / 100).alias(prefix + "total_amount"),
    ]
    if with_duration:
        if "avg_duration" in df.columns:
            cols.append(F.col("avg_duration").alias(prefix + "avg_duration"))
        else:
            cols.append((F.col("duration_sum") / F.col("row_count")).alias(prefix + "avg_duration"))
    return df.select(*cols)
