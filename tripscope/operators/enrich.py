"""Row-level projections and filters over canonical trips.

All of these are narrow transformations: no shuffle, and every predicate is
a native comparison that Catalyst pushes into the Parquet scan where the
column comes straight from the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.time import duration_seconds, utc_date, utc_hour, utc_instant

DEFAULT_CUTOFF = "2020-01-01 00:00:00"
# Named pickup-hour bands of the hour-band report, both ends inclusive.
DEFAULT_BANDS = {"morning": (6, 9), "afternoon": (15, 18)}


def add_time_parts(trips: DataFrame) -> DataFrame:
    """Add ``pick_date``, ``pick_hour``, ``drop_date`` and ``drop_hour`` (UTC)."""
    return trips.withColumns({
        "pick_date": utc_date(F.col("pickup_ts")),
        "pick_hour": utc_hour(F.col("pickup_ts")),
        "drop_date": utc_date(F.col("dropoff_ts")),
        "drop_hour": utc_hour(F.col("dropoff_ts")),
    })


def add_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration``: dropoff minus pickup in whole seconds, may be negative."""
    return trips.withColumn("duration", duration_seconds(F.col("pickup_ts"), F.col("dropoff_ts")))


def filter_after(trips: DataFrame, cutoff=DEFAULT_CUTOFF, column: str = "pickup_ts") -> DataFrame:
    """Keep rows whose pickup is strictly after ``cutoff`` (UTC); no upper bound."""
    return trips.where(F.col(column) > utc_instant(cutoff))


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Inclusive slice of a dated table."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_hour_band(trips: DataFrame, lo: int, hi: int) -> DataFrame:
    """Keep trips whose UTC pickup hour lies in ``[lo, hi]``, and add ``pick_hour``."""
    return (trips.withColumn("pick_hour", utc_hour(F.col("pickup_ts")))
            .where(F.col("pick_hour").between(lo, hi)))


def with_bands(trips: DataFrame, bands=None) -> DataFrame:
    """One row per trip and pickup-hour band it falls in, with a ``band`` column.

    A trip in several bands appears once per band; a trip in none is dropped.
    The band is always chosen by pickup hour, also for dropoff reports.
    """
    bands = bands or DEFAULT_BANDS
    hour = utc_hour(F.col("pickup_ts"))
    names = F.array(*[F.when(hour.between(lo, hi), F.lit(name)) for name, (lo, hi) in bands.items()])
    return trips.withColumn("band", F.explode(F.array_compact(names)))


def sample_trips(trips: DataFrame, fraction: float = 0.001, seed: int | None = None,
                 key: list[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``.

    With ``key`` the decision is a function of the key columns alone: a row
    is kept when the first 32 bits of the MD5 of its key text, as a fraction
    of 2^32, fall below ``fraction``.  The same rows come back whatever the
    partitioning, and other engines can reproduce the sample.

    With only a ``seed``, the decision is a function of the row's place in its
    file, so the same seed gives the same rows however the files are split;
    ``trips`` must be read from files.
    """
    if key is None:
        if seed is None:
            return trips.sample(withReplacement=False, fraction=fraction)
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
        return trips.where(F.pmod(place, F.lit(1 << 40)) < fraction * (1 << 40))
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    position = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)
    return trips.where(position < fraction)
