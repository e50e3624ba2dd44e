"""The meter's tariff, learnt from trips: least absolute differences, so that odd fares hardly count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATES = ("base_charge", "per_mile", "per_minute")
#: A fit ends when its mean error is proven to be within this share, plus this amount, of the smallest possible.
SHARE, AMOUNT = 0.01, 0.001
ROUNDS = 200


def metered(rates: tuple[Column, ...]) -> Column:
    base, mile, minute = rates
    return base + mile * F.col("miles") + minute * F.col("minutes")


def learn_rates(fares: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, miles, minutes, fare, trips) -> one row per keys with the rates whose mean absolute error is smallest.

    Each round fits weighted least squares, a trip weighing the less the farther
    off its fare is, and reads the fares once; only sums per group of keys, a
    few numbers each, pass through the driver.  The same sums bound from below
    what any rates could reach, which ends the search.
    """
    spark = fares.sparkSession
    kinds = [f for f in fares.schema.fields if f.name in keys]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kinds] + [f"{p}{n} double" for p in ("", "old_") for n in RATES]
                       + ["width double", "old_width double"])
    x = [F.lit(1.0), F.col("miles"), F.col("minutes")]

    def off(prefix: str) -> Column:
        return F.col("fare") - metered(tuple(F.col(prefix + n) for n in RATES))

    weight = F.col("trips") / F.greatest(F.abs("off"), "width")
    before = 1 / F.greatest(F.abs("old_off"), "old_width")  # these weights led to the present rates
    sums = [F.sum(weight * a * b).alias(f"x{i}{j}") for i, a in enumerate(x) for j, b in enumerate(x) if i <= j]
    sums += [F.sum(weight * a * F.col("fare")).alias(f"y{i}") for i, a in enumerate(x)]
    sums += [F.sum("trips").alias("n"), F.sum(F.col("trips") * F.abs("off")).alias("error"),
             F.sum(F.col("trips") * before * F.col("off") * F.col("off")).alias("pull"), F.max(before * F.abs("off")).alias("strongest")]
    groups = [tuple(r) for r in fares.select(*keys).distinct().collect()]
    state = {g: ([0.0] * 3, [0.0] * 3, 1.0, 1.0) for g in groups}
    done: dict[tuple, list[float]] = {}
    for last in range(ROUNDS):
        if not state:
            break
        table = spark.createDataFrame([(*g, *new, *old, w, v) for g, (new, old, w, v) in state.items()], schema)
        rows = fares.join(F.broadcast(table), keys).withColumns({"off": off(""), "old_off": off("old_")})
        for r in rows.groupBy(*keys).agg(*sums).collect():
            group, error = tuple(r[k] for k in keys), r.error / r.n
            new, _, width, _ = state[group]
            least = r.pull / r.strongest / r.n if r.strongest else 0.0
            if last and (error <= least * (1 + SHARE) + AMOUNT or last == ROUNDS - 1):
                done[group] = new
                del state[group]
                continue
            square = np.array([[r[f"x{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
            fitted = np.linalg.lstsq(square, np.array([r[f"y{i}"] for i in range(3)]), rcond=1e-12)[0]
            # differences below the width count squared; it stays under what the search may be off by
            state[group] = ([float(v) for v in fitted], new, SHARE * error + AMOUNT, width)
    out = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kinds] + [f"{n} double" for n in RATES])
    return spark.createDataFrame([(*g, *rates) for g, rates in done.items()], out)
