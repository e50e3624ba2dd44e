"""Reports on both fleets, slump phases and hot spots: against SQL, and against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tripscope.operators import audit, cabs, tariff
from tripscope.operators.hot_spots import hot_spots
from tripscope.operators.phases import phase_starts
from tripscope.operators.rebalancing import cheapest_moves
from tripscope.plans import fleet_reports as FR
from tripscope.plans import gps_reports as GR
from tripscope.plans.time_reports import read_zones

CASES = [(FR.trip_quality_audit, FR.TRIP_QUALITY_AUDIT_SQL), (FR.peak_cabs_in_use, FR.PEAK_CABS_IN_USE_SQL),
         (FR.ride_sharing_potential, FR.RIDE_SHARING_POTENTIAL_SQL), (GR.gps_hot_spots, GR.GPS_HOT_SPOTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_report_equals_its_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_audit_sets_aside_each_row_once(spark, odd, tmp_path):
    counts = FR.trip_quality_audit(spark, odd, out_dir=str(tmp_path / "audit"))
    rows = spark.read.parquet(str(tmp_path / "audit"))
    broken = {r.rule: r.n for r in rows.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n")).collect()}
    assert broken == {r.rule: r.n for r in counts.groupBy("rule").agg(F.sum("broken").alias("n")).where("n > 0").collect()}
    trips = FR.both_fleets(spark, odd)
    assert broken["repeat"] == trips.count() - trips.distinct().count() and rows.where(F.size("rules") == 0).count() == 0


def at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2020-01-01 {clock}+00:00")


def test_cabs_in_use_over_hours_and_midnight(spark):
    trips = [(None, at("09:00:00"), at("09:30:00")), (None, at("09:30:00"), at("10:10:00")), (None, at("10:00:00"), at("10:05:00")),
             (None, at("12:00:00"), at("12:00:00")), ("x", at("23:30:00"), at("23:30:00") + timedelta(hours=1)), ("x", at("01:00:00"), at("05:00:00"))]
    found = cabs.cabs_in_use(spark.createDataFrame(trips, "key string, pickup_ts timestamp, dropoff_ts timestamp"), "key")
    found = found.withColumn("peak_start", F.unix_seconds("peak_start") - int(at("00:00:00").timestamp())).collect()
    assert sorted((r.key or "", r.use_date.day, r.peak_cabs, r.peak_start, round(r.mean_cabs * 86400)) for r in found) == [
        ("", 1, 2, 36000, 4500), ("x", 1, 1, 84600, 1800), ("x", 2, 1, 86400, 1800)]


def test_rides_in_a_chain_pair_up(spark):
    clocks = ["08:00:00", "08:07:00", "08:14:00", "08:21:00", "08:31:01", "09:00:00", "09:10:00"]
    trips = spark.createDataFrame([(1, 2, at(c)) for c in clocks] + [(1, 3, at("08:00:00"))], "pickup_zone int, dropoff_zone int, pickup_ts timestamp")
    assert [tuple(r) for r in cabs.shared_rides(trips).collect()] == [(1, 8, 3, 3 / 8)]


def test_phases_have_the_smallest_squares():
    rng = random.Random(3)
    for _ in range(200):
        values = [rng.randint(0, 3) for _ in range(rng.randint(6, 11))]

        def price(cuts):
            parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
            return round(sum(sum(v * v for v in p) - sum(p) ** 2 / len(p) for p in parts), 9)

        cuts = [(0, a, b) for a, b in itertools.combinations(range(2, len(values) - 1), 2) if b - a >= 2]
        assert tuple(phase_starts(values, 3, 2)) == min(cuts, key=lambda c: (price(c), c))


def test_moves_are_the_cheapest():
    rng = np.random.default_rng(8)
    for _ in range(60):
        n, m = rng.integers(1, 4, 2)
        supply, demand, cost = rng.integers(1, 3, n), rng.integers(1, 3, m), rng.integers(1, 6, (n, m)).astype(float)
        moved = cheapest_moves(supply, demand, cost)
        a, b = np.repeat(np.arange(n), supply), np.repeat(np.arange(m), demand)
        if len(a) > len(b):
            least = min(sum(cost[x, y] for x, y in zip(p, b)) for p in itertools.permutations(a, len(b)))
        else:
            least = min(sum(cost[x, y] for x, y in zip(a, p)) for p in itertools.permutations(b, len(a)))
        assert moved.sum() == min(len(a), len(b)) and (moved * cost).sum() == least
        assert (moved >= 0).all() and (moved.sum(1) <= supply).all() and (moved.sum(0) <= demand).all()


def test_moves_keep_to_surplus_and_shortage(spark, small):
    moves = FR.cab_rebalancing_plan(spark, small).collect()
    days = {r.move_date for r in moves}
    assert len(days) > 30 and all(r.cabs > 0 and r.from_zone != r.to_zone for r in moves)
    assert all(not {r.from_zone for r in moves if r.move_date == d} & {r.to_zone for r in moves if r.move_date == d} for d in days)


def test_rates_are_as_good_as_any(spark):
    """The best rates fit some three trips exactly, so all threes are tried."""
    rng = np.random.default_rng(2)
    miles, minutes = rng.uniform(0.5, 9, 24), rng.uniform(2, 40, 24)
    fare = 2.5 + 2.5 * miles + 0.3 * minutes + rng.normal(0, 0.5, 24)
    fare[:4] = 52  # flat fares
    rows = [("a", 2020, *map(float, r), 1) for r in zip(miles, minutes, fare)]
    rows += [("b", 2019, 1.0, 6.0, 7.0, 3), ("c", 2019, 2.0, 5.0, 8.0, 1), ("c", 2019, 2.0, 5.0, 9.0, 4)]
    found = {r.fleet: r for r in tariff.learn_rates(spark.createDataFrame(rows, "fleet string, year int, miles double, minutes double, fare double, trips long"), ["fleet", "year"]).collect()}
    x = np.c_[np.ones(24), miles, minutes]
    best = min(np.abs(fare - x @ np.linalg.solve(x[list(t)], fare[list(t)])).mean() for t in itertools.combinations(range(24), 3))

    def rates(fleet):
        return np.array([found[fleet][n] for n in tariff.RATES])

    assert np.abs(fare - x @ rates("a")).mean() <= 1.01 * best + 0.001
    assert rates("b") @ [1, 1, 6] == pytest.approx(7, abs=0.002) and rates("c") @ [1, 2, 5] == pytest.approx(9, abs=0.02)


def test_off_meter_trips_are_written(spark, small, tmp_path):
    report = FR.meter_tariff(spark, small, out_dir=str(tmp_path / "m"))
    off = spark.read.parquet(str(tmp_path / "m" / "off_meter"))
    assert off.count() == report.agg(F.sum("off_meter_trips")).first()[0] > 0
    assert off.where("abs(fare_amount - metered_fare) <= 1").count() == 0


def test_hot_spots_edges_and_even_spread(spark):
    texts = [("0.01", "0", "2013-01-01 00:00:00"), (" 0.0199999 ", "0.0", "2013-01-01 23:59:59"), ("0.03", "0", "2013-01-01 00:00:00"),
             ("0", "1e-3", "2013-01-02 10:00:00"), ("x", "0", "2013-01-01 00:00:00"), ("0", None, "2013-01-01 00:00:00"), ("0", "0", "2013-01-01 0:00:00")]
    raw = spark.createDataFrame(texts, "x string, y string, t string")
    found = hot_spots(raw, ("x", "0", "0.03"), ("y", "0", "0.01"), "t", "2013-01-01", "2013-01-02").collect()
    assert {(r.cell_x, r.cell_y, r.day.day, r.pickups) for r in found} == {(1, 0, 1, 2), (0, 0, 2, 1)}
    assert {r.cell_x: r.score for r in found}[1] is None  # its neighbourhood is the whole box
    assert hot_spots(raw.limit(0), ("x", "0", "0.03"), ("y", "0", "0.01"), "t", "2013-01-01", "2013-01-02").count() == 0


def test_whole_rows_are_dealt_out_before_they_are_compared(spark, small):
    for rows in (FR.single_trips(spark, small), audit.broken_rules(FR.both_fleets(spark, small), read_zones(spark, small))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning(pickup_zone"):].split("BroadcastExchange")[0]
