"""Drivers' waits between fares, kept current while GPS trips stream in.

State is kept per (driver, UTC pickup day): that day's cleaned trips.  When
a batch brings trips for a day, the day's trips are re-sorted (so a late
trip slots into its place) and the day's gaps and its first pickup and last
dropoff are emitted; the sink logs them under the batch, and readers keep
each day's rows from the latest batch that touched it.  Gaps that cross a
day edge come from the per-day summaries: the last dropoff of one busy day
pairs with the first pickup of the driver's next busy day.  One state entry
thus holds at most one driver-day, however busy a licence is.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tripscope.operators import cleaning as CL
from tripscope.operators import spatial as SP
from tripscope.session import run_dir
from tripscope.sources import gps as G
from tripscope.streaming.common import append_batch, compact_log, read_latest, run_to_end, stream_table

DAY = 86400
TRIP_FIELDS = ["license", "pickup_s", "dropoff_s", "dropoff_x", "dropoff_y", "borough"]

OUTPUT = ("_driver string, _bucket long, kind string, license string, borough string, seconds long, "
          "first_pickup long, last_dropoff long, last_borough string")
COLUMNS = pd.Index([c.split()[0] for c in OUTPUT.split(", ")])
STATE = ("license string, pickup_s array<long>, dropoff_s array<long>, dropoff_x array<double>, "
         "dropoff_y array<double>, borough array<string>")


def _watermark_ms(state):
    # Only queries started with a lateness bound have a watermark.
    try:
        return state.getCurrentWatermarkMs()
    except Exception:
        return None


def _by_field(batches):
    for batch in batches:
        yield dict(zip(TRIP_FIELDS, zip(*(trip.values() for trip in batch["trip"]))))


def _day_update(key, batches, state):
    """``batches`` have the day's new trips by field."""
    driver, bucket = key
    if state.hasTimedOut:
        # The watermark has passed the end of this day: its rows are already
        # in the result log, so only the state is dropped.
        state.remove()
        return
    watermark = _watermark_ms(state)
    day_end_ms = (int(bucket) + 1) * DAY * 1000
    past = watermark is not None and day_end_ms <= watermark
    if past and not state.exists:
        # Trips for a day already behind the watermark whose state is gone:
        # later than the lateness bound, so they are ignored.
        return
    cols = {f: [] for f in TRIP_FIELDS}
    for trips in batches:
        for f in TRIP_FIELDS:
            cols[f].append(trips[f])
    license_ = None
    if state.exists:
        license_, pickups, dropoffs, xs, ys, boroughs = state.get
        for f, values in zip(TRIP_FIELDS[1:], (pickups, dropoffs, xs, ys, boroughs)):
            cols[f].append(np.asarray(values))
    pickup = np.concatenate(cols["pickup_s"]).astype(np.int64)
    dropoff = np.concatenate(cols["dropoff_s"]).astype(np.int64)
    x = np.concatenate(cols["dropoff_x"]).astype(float)
    y = np.concatenate(cols["dropoff_y"]).astype(float)
    borough = np.concatenate([np.asarray(b, dtype=object) for b in cols["borough"]])
    if cols["license"]:
        first = cols["license"][0][0]
        license_ = None if pd.isna(first) else str(first)
    # Day order: pickup, then dropoff, then the dropoff point; the last key is primary.
    order = np.lexsort((y, x, dropoff, pickup))
    pickup, dropoff, x, y, borough = pickup[order], dropoff[order], x[order], y[order], borough[order]
    if past:
        # The last update this day will get: emit it and drop the state.
        state.remove()
    else:
        state.update((license_, pickup.tolist(), dropoff.tolist(), x.tolist(), y.tolist(), borough.tolist()))
        if watermark is not None:
            state.setTimeoutTimestamp(day_end_ms)
    n = len(pickup)
    gaps = max(n - 1, 0)
    # one block of objects: most driver-days are short, and a frame of typed columns costs more than its rows
    rows = np.full((gaps + 1, len(COLUMNS)), None, object)
    rows[:, 0], rows[:, 1], rows[:, 3] = driver, bucket, license_
    rows[:gaps, 2], rows[:gaps, 4], rows[:gaps, 5] = "gap", borough[:-1], pickup[1:] - dropoff[:-1]
    rows[gaps, 2], rows[gaps, 6:] = "day", (int(pickup[0]), int(dropoff[-1]), borough[-1])
    yield pd.DataFrame(rows, columns=COLUMNS)


def _driver_days(located: DataFrame) -> DataFrame:
    """Trips with the driver and UTC pickup day whose state they belong to.

    A trip is one column: each group is turned into pandas column by column,
    which for a driver-day of a few trips costs far more than their values.
    """
    seconds = {"pickup_s": F.unix_seconds("pickup_ts"), "dropoff_s": F.unix_seconds("dropoff_ts")}
    return located.select(
        F.coalesce(F.concat(F.lit("L"), F.col("license")), F.lit("N")).alias("_driver"),
        F.floor(F.unix_seconds("pickup_ts") / DAY).alias("_bucket"),
        F.struct(*(seconds.get(f, F.col(f)).alias(f) for f in TRIP_FIELDS)).alias("trip"))


def start_driver_idle_gaps(spark: SparkSession, tables_dir: str, out_dir: str, trigger=None,
                           lateness: str | None = None, max_files: int | None = None):
    """Start the idle-gap stream; ``trigger`` as for ``DataStreamWriter.trigger``,
    by default available-now; ``max_files`` bounds the files of one micro-batch.
    Read the result with ``driver_idle_gaps_result``.

    Without ``lateness`` every trip counts however late it arrives, and the
    state keeps every driver-day.  With a bound such as ``"14 days"`` a
    watermark trails the latest pickup by that much; a driver-day's state
    is dropped once the watermark passes the end of the day (its rows stay
    in the result), and trips arriving later than the bound are ignored.
    """
    from tripscope.plans.gps_reports import ranked_boroughs

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    trips = CL.filter_nonzero_coords(CL.filter_valid_duration(
        G.parse_gps_trips(stream_table(spark, tables_dir, "gps_trips", max_files))))
    located = SP.locate_points(trips, "dropoff_x", "dropoff_y", ranked_boroughs(spark, tables_dir),
                               F.col("borough"), out="borough")
    keyed = _driver_days(located)
    timeout = GroupStateTimeout.NoTimeout
    if lateness:
        keyed = keyed.withColumn("_event_ts", F.timestamp_seconds("trip.pickup_s")).withWatermark("_event_ts", lateness)
        timeout = GroupStateTimeout.EventTimeTimeout
    days = keyed.groupBy("_driver", "_bucket").applyInPandasWithState(
        lambda key, batches, state: _day_update(key, _by_field(batches), state), OUTPUT, STATE, "update", timeout)
    store = f"{out_dir}/result"
    return (days.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: append_batch(batch, store, batch_id))
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def driver_idle_gaps_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current gaps of a stream started in ``out_dir``: within-day pairs
    plus the pairs bridging a driver's consecutive busy days."""
    result = read_latest(spark, f"{out_dir}/result", ["_driver", "_bucket"], spark.createDataFrame([], OUTPUT))
    within = result.where(F.col("kind") == "gap").select("license", "borough", "seconds")
    per_day = result.where(F.col("kind") == "day")
    following = Window.partitionBy("_driver").orderBy("_bucket")
    bridges = (per_day.select("license", F.col("last_borough").alias("borough"),
                              (F.lead("first_pickup").over(following) - F.col("last_dropoff")).alias("seconds"))
               .where(F.col("seconds").isNotNull()))
    return within.unionByName(bridges)


def compact_driver_idle_gaps(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the idle-gap result log of a stream in ``out_dir`` (safe while it runs)."""
    return compact_log(spark, f"{out_dir}/result", ["_driver", "_bucket"], spark.createDataFrame([], OUTPUT))


def streaming_driver_idle_gaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per pair of a driver's consecutive cleaned trips: licence, dropoff borough of the earlier trip, wait."""
    out_dir = out_dir or run_dir(spark, "stream-idle-gaps")
    run_to_end(start_driver_idle_gaps(spark, tables_dir, out_dir))
    return driver_idle_gaps_result(spark, out_dir)
