"""How cabs are used: how many at once, and which trips could have shared one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.time import SECONDS_PER_DAY

MICROS, HOUR = 1_000_000, 3600


def cabs_in_use(trips: DataFrame, key: str, longest_hours: int = 4) -> DataFrame:
    """Per ``key`` and UTC date: the most trips under way at one moment, the first such moment, and the mean over the day.

    A trip is under way from its pickup up to its dropoff.  Trips that take no
    time, or ``longest_hours`` or more, are left out.  Starts and ends are added
    up per moment and hour; a day is put together from its hours, so that no
    task holds more than one hour of one key.
    """
    day = SECONDS_PER_DAY * MICROS
    times = trips.select(key, F.unix_micros("pickup_ts").alias("a"), F.unix_micros("dropoff_ts").alias("b"))
    times = times.where((F.col("b") > F.col("a")) & (F.col("b") - F.col("a") < longest_hours * HOUR * MICROS))
    dates = F.sequence(F.floor(F.col("a") / day), F.floor((F.col("b") - 1) / day))
    parts = times.withColumn("date", F.explode(dates)).select(
        key, "date", F.greatest("a", F.col("date") * day).alias("a"), F.least("b", (F.col("date") + 1) * day).alias("b"))
    ends = parts.select(key, "date", F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("step"), (F.col("b") - F.col("a")).alias("used")),
        F.struct(F.col("b").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("used")))))
    moments = ends.groupBy(key, "date", "at").agg(F.sum("step").alias("step"), F.sum("used").alias("used"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / (HOUR * MICROS)))
    so_far = F.sum("step").over(Window.partitionBy(key, "date", "hour").orderBy("at"))
    hours = moments.withColumn("level", so_far).groupBy(key, "date", "hour").agg(
        F.max(F.struct("level", (-F.col("at")).alias("back"))).alias("top"), F.sum("step").alias("step"), F.sum("used").alias("used"))
    earlier = F.sum("step").over(Window.partitionBy(key, "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    level = F.col("top.level") + F.coalesce(earlier, F.lit(0))
    days = hours.select(key, "date", "used", F.struct(level.alias("level"), F.col("top.back").alias("back")).alias("top"))
    days = days.groupBy(key, "date").agg(F.max("top").alias("top"), F.sum("used").alias("used"))
    return days.select(key, F.date_from_unix_date(F.col("date").cast("int")).alias("use_date"), F.col("top.level").alias("peak_cabs"),
                       F.timestamp_micros(-F.col("top.back")).alias("peak_start"), (F.col("used") / day).alias("mean_cabs"))


def shared_rides(trips: DataFrame, max_wait: int = 600) -> DataFrame:
    """Per pickup zone: its trips, and how many cabs sharing could have saved.

    Two trips with the same two zones can share a cab if their pickups are at
    most ``max_wait`` seconds apart, and each trip shares once.  In a chain of
    pickups with no wider gap, neighbours pair up, so a chain of n saves half of
    n, rounded down.  Trips are first counted per ``max_wait`` seconds: those
    always belong to one chain, and a busy pair of zones shrinks to few rows.
    """
    at, wait = F.unix_micros("pickup_ts"), max_wait * MICROS
    pair = ["pickup_zone", "dropoff_zone"]
    pieces = trips.groupBy(*pair, F.floor(at / wait).alias("piece")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    order = Window.partitionBy(*pair).orderBy("piece")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > wait, F.lit(True))
    chains = (pieces.withColumn("begins", begins.cast("int")).withColumn("chain", F.sum("begins").over(order))
              .groupBy(*pair, "chain").agg(F.sum("n").alias("n")))
    zones = chains.groupBy(F.col("pickup_zone").alias("zone_id")).agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("saved_trips"))
    return zones.withColumn("saved_share", F.col("saved_trips") / F.col("trips"))
