"""Pickup-minus-dropoff flow per zone, per band and zone, and per fleet.

Instead of aggregating pickups and dropoffs separately and full-outer-joining
the two results (two scans of the trips and a join), each trip is expanded
into its two endpoints and aggregated once with side-conditional sums.  The
trips are read once, the expansion happens inside the scan's stage, and map
side partial aggregation leaves one row per zone and task for the shuffle.
Conditional sums keep the join's semantics: a side with no rows gets null
metrics, so a pickup-only zone gets null differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import metrics as M
from tripscope.operators.enrich import add_duration, with_bands

PICKUP, DROPOFF = "pickup", "dropoff"


def endpoints(trips: DataFrame) -> DataFrame:
    """One row per trip end: ``side`` ('pickup' or 'dropoff') and ``zone_id``."""
    ends = F.array(
        F.struct(F.lit(PICKUP).alias("side"), F.col("pickup_zone").alias("zone_id")),
        F.struct(F.lit(DROPOFF).alias("side"), F.col("dropoff_zone").alias("zone_id")),
    )
    return trips.withColumn("_end", F.explode(ends)).select("*", "_end.side", "_end.zone_id").drop("_end")


def _side_partials(prefix: str, side: str) -> list:
    names = ("trip_count", "passenger_count", "fare_cents", "tip_cents", "total_cents",
             "duration_sum", "row_count")
    return [agg.alias(prefix + name)
            for agg, name in zip(M.partial_aggs(F.col("side") == side), names)]


def _finish_flow(df: DataFrame, keys: list[str], with_duration: bool,
                 metrics=M.ADDITIVE) -> DataFrame:
    cols = [F.col(k) for k in keys]
    for p in ("pickup_", "dropoff_"):
        for name in metrics:
            cols.append(_metric(p, name))
        if with_duration:
            cols.append((F.col(p + "duration_sum") / F.col(p + "row_count")).alias(p + "avg_duration"))
    for name in metrics:
        cols.append(_net(name))
    return df.select(*cols)


_CENTS = {"fare_amount": "fare_cents", "tip_amount": "tip_cents", "total_amount": "total_cents"}


def _metric(prefix: str, name: str):
    if name in _CENTS:
        return (F.col(prefix + _CENTS[name]) / 100).alias(prefix + name)
    return F.col(prefix + name).cast("long").alias(prefix + name)


def _net(name: str):
    # Differences are taken on exact integers (cents for money).
    if name in _CENTS:
        c = _CENTS[name]
        return ((F.col("pickup_" + c) - F.col("dropoff_" + c)) / 100).alias("net_" + name)
    return (F.col("pickup_" + name) - F.col("dropoff_" + name)).cast("long").alias("net_" + name)


def zone_net_flow(trips: DataFrame, metrics=M.ADDITIVE) -> DataFrame:
    """Per zone seen on either side: pickup_*, dropoff_* and net_* metrics."""
    grouped = (endpoints(add_duration(trips)).groupBy("zone_id")
               .agg(*_side_partials("pickup_", PICKUP), *_side_partials("dropoff_", DROPOFF)))
    return _finish_flow(grouped, ["zone_id"], with_duration=False, metrics=metrics)


def band_net_flow(trips: DataFrame, bands=None) -> DataFrame:
    """Per pickup-hour band and zone: six metrics per side and five differences."""
    grouped = (endpoints(with_bands(add_duration(trips), bands)).groupBy("band", "zone_id")
               .agg(*_side_partials("pickup_", PICKUP), *_side_partials("dropoff_", DROPOFF)))
    return _finish_flow(grouped, ["band", "zone_id"], with_duration=True)


def fleet_zone_net_flow(*fleets: DataFrame) -> DataFrame:
    """Zone trip and passenger flow of several fleets' canonical trips combined."""
    cols = ["pickup_zone", "dropoff_zone", "fare_amount", "passenger_count",
            "tip_amount", "total_amount", "pickup_ts", "dropoff_ts"]
    combined = fleets[0].select(*cols)
    for other in fleets[1:]:
        combined = combined.unionByName(other.select(*cols))
    flow = zone_net_flow(combined, metrics=("trip_count", "passenger_count"))
    return flow.select("zone_id", "pickup_trip_count", "dropoff_trip_count", "net_trip_count",
                       "pickup_passenger_count", "dropoff_passenger_count", "net_passenger_count")


def attach_zones(metrics: DataFrame, zones: DataFrame, zone_columns=("borough", "zone", "service_zone")) -> DataFrame:
    """Full outer join of zone-level metrics to zone attributes on ``zone_id``.

    Zones without metrics and metric ids without a lookup row both survive.
    Both sides are zone-level tables, so the join is small whatever the trips.
    """
    return zones.select("zone_id", *zone_columns).join(metrics, "zone_id", "full")


def zone_intensity(zone_metrics: DataFrame, column: str) -> DataFrame:
    """Scale ``column`` to 0-1 across zones: (value - min) / (max - min).

    Null values and a constant column give null.  The window has no
    partition key, so it runs on one task: it is meant for zone-level tables
    whose size is the number of zones, never for trips.
    """
    every = Window.partitionBy()
    lo, hi = F.min(column).over(every), F.max(column).over(every)
    return zone_metrics.withColumns({
        "value": F.col(column),
        "intensity": F.when(hi != lo, (F.col(column) - lo) / (hi - lo)),
    })


def zone_quantile_classes(zone_metrics: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Class 1..k: one plus the number of quantile breaks strictly below the value.

    Breaks are the continuous quantiles at i/k of the non-null values, so
    equal values always share a class (unlike ``ntile``).  Zone-level only,
    like ``zone_intensity``.
    """
    probs = [i / k for i in range(1, k)]
    breaks = F.percentile(F.col(column), F.array(*[F.lit(p) for p in probs])).over(Window.partitionBy())
    return (zone_metrics.withColumn("_breaks", breaks)
            .withColumn("class", F.when(F.col(column).isNotNull(),
                                        (F.size(F.filter("_breaks", lambda b: b < F.col(column))) + 1)
                                        .cast("int")))
            .drop("_breaks"))
