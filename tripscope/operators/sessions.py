"""Driver sessions: each driver's trips in pickup order, and the wait from
one dropoff to the driver's next pickup.

A plain ``Window.partitionBy(driver)`` puts all of one driver's trips in one
task, and a placeholder licence (or the null licence, which counts as one
driver) can hold a large share of all rows.  So the window is split: rows are
partitioned by (driver, time bucket of the pickup), numbered and paired
inside each bucket, and only the bucket edges are stitched together through
a per-(driver, bucket) table, whose size is the number of busy driver-hours,
at most the number of trips and usually far fewer.  With hour buckets a
licence holding a third of all rows is spread over all of its hours.
Because the bucket is a monotone function of the first sort key, the result
equals the unsplit window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_ORDER = ("pickup_ts", "dropoff_ts", "dropoff_x", "dropoff_y", "pickup_x", "pickup_y")
GAP_ORDER = ("pickup_ts", "dropoff_ts", "dropoff_x", "dropoff_y")
HOUR = 3600


def _keyed(trips: DataFrame, bucket_seconds: int, stage_to: str | None) -> DataFrame:
    # A non-null driver key: every null licence maps to one driver, and the
    # prefixes keep a real licence from colliding with the null marker.
    driver = F.coalesce(F.concat(F.lit("L"), F.col("license")), F.lit("N"))
    bucket = F.floor(F.unix_seconds(F.col("pickup_ts")) / bucket_seconds)
    keyed = trips.withColumns({"_driver": driver, "_bucket": bucket})
    if stage_to:
        # Both the row window and the bucket table read this typed copy, so
        # the source is scanned and parsed once and the lineage is cut here.
        keyed.write.mode("errorifexists").parquet(stage_to)
        keyed = trips.sparkSession.read.parquet(stage_to)
    return keyed


def driver_sequence(trips: DataFrame, order=SEQUENCE_ORDER, bucket_seconds: int = HOUR,
                    stage_to: str | None = None) -> DataFrame:
    """Add ``trip_seq``: 1, 2, ... within each driver in ``order``.

    ``stage_to`` names a new folder in shared storage where the input is
    written once before the two passes over it.
    """
    keyed = _keyed(trips, bucket_seconds, stage_to)
    part = Window.partitionBy("_driver", "_bucket")
    local = keyed.withColumns({
        "_local": F.row_number().over(part.orderBy(*order)),
        "_n": F.count(F.lit(1)).over(part),
    })
    per_bucket = local.where(F.col("_local") == 1).select("_driver", "_bucket", "_n")
    earlier = Window.partitionBy("_driver").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_driver", "_bucket",
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_driver", "_bucket"])
            .withColumn("trip_seq", (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_driver", "_bucket", "_local", "_n", "_offset"))


def driver_gaps(trips: DataFrame, order=GAP_ORDER, bucket_seconds: int = HOUR,
                stage_to: str | None = None) -> DataFrame:
    """Pair each trip with the driver's next trip in ``order``.

    Adds ``next_pickup_ts`` and ``seconds`` (next pickup minus this dropoff,
    whole seconds, zero and negative kept); a driver's last trip has no next
    trip and is dropped.  ``stage_to`` works as in ``driver_sequence``.
    """
    keyed = _keyed(trips, bucket_seconds, stage_to)
    part = Window.partitionBy("_driver", "_bucket")
    ordered = part.orderBy(*order)
    local = keyed.withColumns({"_next": F.lead("pickup_ts").over(ordered),
                               "_rank": F.row_number().over(ordered)})
    # The first pickup of each (driver, bucket), a table of driver-days; with
    # ``stage_to`` both branches read the one staged copy of the trips.
    per_bucket = local.where(F.col("_rank") == 1).select("_driver", "_bucket", F.col("pickup_ts").alias("_first"))
    following = Window.partitionBy("_driver").orderBy("_bucket")
    bridges = per_bucket.select("_driver", "_bucket", F.lead("_first").over(following).alias("_bridge"))
    paired = (local.join(bridges, ["_driver", "_bucket"])
              .withColumn("next_pickup_ts", F.coalesce("_next", "_bridge"))
              .where(F.col("next_pickup_ts").isNotNull()))
    return (paired.withColumn("seconds", F.unix_seconds("next_pickup_ts") - F.unix_seconds("dropoff_ts"))
            .drop("_driver", "_bucket", "_next", "_rank", "_bridge"))


def driver_shifts(trips: DataFrame, max_wait: int = 4 * HOUR, bucket_seconds: int = HOUR, stage_to: str | None = None) -> DataFrame:
    """One row per shift of each driver: a shift ends where all trips so far have ended ``max_wait`` seconds before the next pickup.

    A trip lasts from pickup to dropoff, or ends at its pickup if the dropoff
    is earlier.  ``occupied_seconds`` counts time with several trips once: each trip adds
    what lies after the latest end before it.  That end, and the start of the
    shift, come from the trip's own (driver, bucket) or from the table of
    earlier buckets.  ``stage_to`` works as in ``driver_sequence``.
    """
    ended = F.greatest(F.unix_seconds("pickup_ts"), F.unix_seconds("dropoff_ts"))
    keyed = _keyed(trips.select("license", "pickup_ts", "dropoff_ts"), bucket_seconds, stage_to).withColumns(
        {"_start": F.unix_seconds("pickup_ts"), "_end": ended})

    here = Window.partitionBy("_driver", "_bucket")

    def so_far(rows: DataFrame, column: str, name: str, order: Window) -> DataFrame:
        """Adds the greatest ``column`` among the driver's trips up to this one, as ``order`` has them."""
        earlier = Window.partitionBy("_driver").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = rows.groupBy("_driver", "_bucket").agg(F.max(column).alias("_most")).select(
            "_driver", "_bucket", F.max("_most").over(earlier).alias("_most"))
        return (rows.join(before, ["_driver", "_bucket"])
                .withColumn(name, F.greatest(F.max(column).over(order), "_most")).drop("_most"))

    rows = so_far(keyed, "_end", "_before", here.orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_before").isNull() | (F.col("_start") - F.col("_before") >= max_wait)
    rows = so_far(rows.withColumn("_first", F.when(first, F.col("_start"))), "_first", "_shift", here.orderBy("_start"))
    gained = F.greatest(F.lit(0), F.col("_end") - F.greatest("_start", "_before"))
    shifts = rows.groupBy("license", "_shift").agg(
        F.max("_end").alias("_end"), F.count("*").alias("trips"), F.sum(gained).alias("occupied_seconds"))
    return shifts.select(
        "license", F.timestamp_seconds("_shift").alias("shift_start"), F.timestamp_seconds("_end").alias("shift_end"), "trips",
        "occupied_seconds", F.try_divide("occupied_seconds", F.col("_end") - F.col("_shift")).alias("occupied_share"))


def idle_stats(gaps: DataFrame, key: str = "borough") -> DataFrame:
    """Mean and sample standard deviation of strictly positive gaps per key."""
    return (gaps.where(F.col("seconds") > 0).groupBy(key)
            .agg(F.avg("seconds").alias("mean_seconds"),
                 F.stddev_samp("seconds").alias("stddev_seconds")))
