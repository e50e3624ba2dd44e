"""Hot spots: cells of space and time with far more events around them than an even spread would give."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.parsing import strict_double, strict_utc_timestamp
from tripscope.functions.time import as_date, utc_date

#: Coordinates are compared as decimals, so that a lower edge belongs to its cell.
EXACT = "decimal(28,24)"


def cell_counts(raw: DataFrame, x: tuple[str, str, str], y: tuple[str, str, str], time: str, first: date, last: date, size: str) -> DataFrame:
    """Rows per cell of ``size`` by ``size`` by one day inside a box.

    ``x`` and ``y`` are a text column, the lower bound (in the box) and the upper
    bound (outside), as decimal text.  Malformed fields leave a row out.
    """
    cells = {}
    for name, (column, low, high) in {"cell_x": x, "cell_y": y}.items():
        text = F.trim(column)
        value = F.when(strict_double(text).isNotNull(), text.try_cast(EXACT))
        inside = (value >= F.lit(low).cast(EXACT)) & (value < F.lit(high).cast(EXACT))
        offset, step = F.when(inside, value) - F.lit(low).cast(EXACT), F.lit(size).cast("decimal(6,4)")
        cells[name] = F.round((offset - offset % step) / step).cast("int")
    day = utc_date(strict_utc_timestamp(F.col(time)))
    return (raw.select(*(c.alias(n) for n, c in cells.items()), F.when(day.between(first, last), day).alias("day"))
            .dropna().groupBy("cell_x", "cell_y", "day").agg(F.count("*").alias("pickups")))


def neighbourhood_scores(cells: DataFrame, columns: int, rows: int, first: date, last: date) -> DataFrame:
    """Adds ``score``: how many deviations the sum over a cell and its up to 26 neighbours lies above an even spread.

    Cells without events count as zeros in the box of ``columns`` by ``rows`` by
    days.  Only the two sums over all cells pass through the driver.
    """
    total = columns * rows * ((last - first).days + 1)
    sums = cells.agg(F.sum("pickups").alias("one"), F.sum(F.col("pickups").cast("decimal(38,0)") * F.col("pickups")).alias("two")).first()
    one, two = int(sums.one or 0), int(sums.two or 0)
    mean, spread = one / total, max(total * two - one * one, 0) ** 0.5 / total
    near = F.array(*map(F.lit, (-1, 0, 1)))
    moved = cells.withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near)).withColumn("dt", F.explode(near)).select(
        (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"),
        F.date_add("day", F.col("dt")).alias("day"), "pickups",
        F.when((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0), F.col("pickups")).alias("own"))
    around = moved.groupBy("cell_x", "cell_y", "day").agg(F.max("own").alias("own"), F.sum("pickups").alias("t")).where("own is not null")

    def width(at, low, high):
        return 1 + (at > low).cast("int") + (at < high).cast("int")

    w = (width(F.col("cell_x"), F.lit(0), F.lit(columns - 1)) * width(F.col("cell_y"), F.lit(0), F.lit(rows - 1))
         * width(F.col("day"), F.lit(first), F.lit(last))).cast("double")
    divisor = F.lit(spread) * F.sqrt((total * w - w * w) / F.lit(max(total - 1, 1)))
    return around.select("cell_x", "cell_y", "day", F.col("own").alias("pickups"), F.try_divide(F.col("t") - mean * w, divisor).alias("score"))


def hot_spots(raw: DataFrame, x: tuple[str, str, str], y: tuple[str, str, str], time: str, first, last, size: str = "0.01") -> DataFrame:
    """Counts and scores of all cells with events; arguments as in ``cell_counts``."""
    first, last = as_date(first), as_date(last)
    columns, rows = (math.ceil((Decimal(high) - Decimal(low)) / Decimal(size)) for _, low, high in (x, y))
    return neighbourhood_scores(cell_counts(raw, x, y, time, first, last, size).checkpoint(), columns, rows, first, last)
