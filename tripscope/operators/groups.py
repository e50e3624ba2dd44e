"""Groups of rows with similar profiles.

Each row joins the group with the nearest centre, and each centre moves to the
mean of its rows, until nothing moves.  Only the centres, ``k`` short arrays,
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTLED = 1e-9


def _distances(profile: str, centres: list[list[float]]) -> Column:
    """Squared distance of the profile from each centre."""
    return F.array(*(F.aggregate(F.zip_with(profile, F.array(*map(F.lit, c)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
                     for c in centres))


def settled_groups(rows: DataFrame, profile: str, k: int, stage_to: str) -> DataFrame:
    """Adds ``group_no``, 1 to ``k``: no row is nearer to the mean of another group than to that of its own.

    Rows with equal profiles share a group, and none is empty if there are at
    least ``k`` distinct profiles.  ``profile`` is an array of doubles without
    nulls.  The rows are read once for each round, from a copy in the new folder ``stage_to``.
    """
    rows.write.parquet(stage_to)
    rows = rows.sparkSession.read.parquet(stage_to)

    def farthest(centres: list[list[float]]) -> list[float] | None:
        """The profile farthest from all centres; None if each is one."""
        far = F.array_min(_distances(profile, centres)) if centres else F.lit(1.0)
        found = rows.select(F.max(F.struct(far.alias("far"), F.col(profile).alias("p"))).alias("m")).first().m
        return list(found.p) if found and found.far > 0 else None

    centres: list[list[float]] = []
    while len(centres) < k and (more := farthest(centres)):
        centres.append(more)
    if not centres:
        return rows.withColumn("group_no", F.lit(1))
    while True:
        found = _distances(profile, centres)
        grouped = rows.withColumn("group_no", F.array_position(found, F.array_min(found)).cast("int"))
        means = {}
        for r in (grouped.select("group_no", F.posexplode(profile).alias("place", "x"))
                  .groupBy("group_no", "place").agg(F.avg("x").alias("x")).orderBy("group_no", "place").collect()):
            means.setdefault(r.group_no, []).append(r.x)
        moved = [means.get(n + 1) for n in range(len(centres))]
        for n, c in enumerate(moved):
            if c is None:  # a group that has lost all its rows starts anew
                moved[n] = farthest([c for c in moved if c]) or centres[n]
        if max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new)) <= SETTLED:
            return grouped
        centres = moved
