"""Time and zone aggregations of the six trip metrics.

The hourly table is kept in additive partial form (cents, duration sums and
row counts) so that the daily and hour-of-day rollups stay exact and can
offer both the mean of hourly means and the true per-trip mean.  Each
aggregate runs as partial (map-side) plus final hash aggregation, so only
one row per group and task crosses the shuffle; a busy zone or hour costs
no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import metrics as M
from tripscope.functions.time import utc_date, utc_hour
from tripscope.operators.enrich import add_duration, with_bands

SIDES = {
    "pickup": {"ts": "pickup_ts", "zone": "pickup_zone", "date": "pick_date", "hour": "pick_hour"},
    "dropoff": {"ts": "dropoff_ts", "zone": "dropoff_zone", "date": "drop_date", "hour": "drop_hour"},
}


def _with_duration(trips: DataFrame) -> DataFrame:
    return trips if "duration" in trips.columns else add_duration(trips)


def hourly_partials(trips: DataFrame, side: str = "pickup") -> DataFrame:
    """Additive partial metrics per UTC (date, hour) of the side's time."""
    s = SIDES[side]
    ts = F.col(s["ts"])
    return (_with_duration(trips)
            .groupBy(utc_date(ts).alias(s["date"]), utc_hour(ts).alias(s["hour"]))
            .agg(*M.partial_aggs()))


def hourly(trips: DataFrame, side: str = "pickup") -> DataFrame:
    """Six metrics per (date, hour) of pickups or dropoffs; empty hours have no row."""
    s = SIDES[side]
    return M.finish(hourly_partials(trips, side), [s["date"], s["hour"]])


def daily(hourly_table: DataFrame, side: str = "pickup", weighted: bool = False) -> DataFrame:
    """Roll an hourly partial table up to the date.

    ``avg_duration`` is the unweighted mean of hourly means, or with
    ``weighted`` the true per-trip mean.
    """
    key = SIDES[side]["date"]
    return M.finish(hourly_table.groupBy(key).agg(*M.rollup_aggs(weighted)), [key])


def hour_profile(hourly_table: DataFrame, side: str = "pickup", weighted: bool = False) -> DataFrame:
    """Roll an hourly partial table up to the hour of day across all dates."""
    key = SIDES[side]["hour"]
    return M.finish(hourly_table.groupBy(key).agg(*M.rollup_aggs(weighted)), [key])


def by_zone(trips: DataFrame, side: str = "pickup") -> DataFrame:
    """Six metrics per pickup or dropoff zone, as ``zone_id``."""
    zone = SIDES[side]["zone"]
    grouped = (_with_duration(trips).groupBy(F.col(zone).alias("zone_id"))
               .agg(*M.partial_aggs()))
    return M.finish(grouped, ["zone_id"])


def by_band_zone(trips: DataFrame, side: str = "pickup", bands=None) -> DataFrame:
    """Six metrics per pickup-hour band and pickup or dropoff zone."""
    zone = SIDES[side]["zone"]
    grouped = (with_bands(_with_duration(trips), bands)
               .groupBy("band", F.col(zone).alias("zone_id"))
               .agg(*M.partial_aggs()))
    return M.finish(grouped, ["band", "zone_id"])


def by_zone_pair(trips: DataFrame) -> DataFrame:
    """Six metrics per (pickup zone, dropoff zone): the origin-destination matrix.

    Groups are bounded by the number of zone pairs, so partial aggregation
    leaves at most one row per pair and task for the shuffle.
    """
    grouped = (_with_duration(trips)
               .groupBy(F.col("pickup_zone"), F.col("dropoff_zone"))
               .agg(*M.partial_aggs()))
    return M.finish(grouped, ["pickup_zone", "dropoff_zone"])


def record_count(df: DataFrame) -> DataFrame:
    """One row holding the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("record_count"))


def ordered_report(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """A report sorted ascending by ``keys``; with ``limit``, only its first rows.

    With a limit Spark plans a top-k (each task keeps its first rows), so no
    full sort of the report is needed.
    """
    ordered = df.orderBy(*keys)
    return ordered.limit(limit) if limit is not None else ordered
