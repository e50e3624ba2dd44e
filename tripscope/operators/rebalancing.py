"""Moves of empty cabs from zones where they pile up to zones that run short, with the least driving."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Ways that differ by less are equally long.
TINY = 1e-10


def cheapest_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Whole amounts to move from each source (row) to each sink (column): as many as possible, at the smallest total cost.

    Amounts go along the cheapest free way at a time, which may take back earlier moves.
    """
    moved = np.zeros(cost.shape, np.int64)
    supply, demand = supply.astype(np.int64), demand.astype(np.int64)
    while supply.any() and demand.any():
        # the cheapest way to each source and sink, and where it comes from; equal ways change nothing, so that none runs in a circle
        rows, columns = np.where(supply > 0, 0.0, np.inf), np.full(len(demand), np.inf)
        back, came = np.full(len(supply), -1), np.full(len(demand), -1)
        while True:
            ways = rows[:, None] + cost
            nearer = ways.min(0) < columns - TINY
            came[nearer], columns[nearer] = ways.argmin(0)[nearer], ways.min(0)[nearer]
            returns = np.where(moved > 0, columns - cost, np.inf)
            better = returns.min(1) < rows - TINY
            if not better.any():
                break
            back[better], rows[better] = returns.argmin(1)[better], returns.min(1)[better]
        sink = int(np.where(demand > 0, columns, np.inf).argmin())
        path, at = [], sink
        while True:
            source = int(came[at])
            path.append((source, at))
            if back[source] < 0:
                break
            at = int(back[source])
        amount = min([supply[source], demand[sink]] + [moved[a, back[a]] for a, _ in path[:-1]])
        for a, b in path:
            moved[a, b] += amount
        for a, _ in path[:-1]:
            moved[a, back[a]] -= amount
        supply[source] -= amount
        demand[sink] -= amount
    return moved


def daily_moves(surplus: DataFrame) -> DataFrame:
    """(move_date, zone_id, surplus, x, y) -> move_date, from_zone, to_zone, cabs and distance of the cheapest moves.

    A day's rows are its zones, however many trips lie behind them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this library

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("zone_id")
        out, into = day[day["surplus"] > 0], day[day["surplus"] < 0]
        distance = np.hypot(out["x"].to_numpy()[:, None] - into["x"].to_numpy(), out["y"].to_numpy()[:, None] - into["y"].to_numpy())
        moved = cheapest_moves(out["surplus"].to_numpy(), -into["surplus"].to_numpy(), distance)
        a, b = np.nonzero(moved)
        return pd.DataFrame({"move_date": [day["move_date"].iloc[0]] * len(a), "from_zone": out["zone_id"].to_numpy()[a],
                             "to_zone": into["zone_id"].to_numpy()[b], "cabs": moved[a, b], "distance": distance[a, b]})

    return surplus.where("surplus <> 0").groupBy("move_date").applyInPandas(
        plan, "move_date date, from_zone int, to_zone int, cabs long, distance double")
