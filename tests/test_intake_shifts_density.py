"""Folders of mixed trip exports, driver shifts and zone densities against plain computations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tripscope.functions.projection import project
from tripscope.operators.sessions import driver_shifts
from tripscope.plans import gps_reports as GR
from tripscope.plans import jobs as JB
from tripscope.plans import time_reports as TR
from tripscope.plans import zone_reports as ZR
from tripscope.sources import trips as TS


def export(spark, folder, small, parts):
    """Both fleets' tables as CSV in one folder, cut into files at random."""
    for name in ("green_trips", "yellow_trips"):
        (spark.read.parquet(f"{small}/{name}.parquet").repartition(parts).write.mode("append").option("header", True)
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{folder}/trip_exports"))


def test_exports_of_both_fleets_in_one_folder(spark, small, tmp_path):
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    export(spark, tmp_path / "few", small, 1)
    export(spark, tmp_path / "many", small, 7)
    few, many = (TS.read_trip_exports(spark, f"{tmp_path}/{x}/trip_exports") for x in ("few", "many"))
    tables = TR.read_green(spark, small).withColumn("fleet", F.lit("green")).unionByName(
        TR.read_yellow(spark, small).withColumn("fleet", F.lit("yellow")), allowMissingColumns=True)
    columns = [c for c in tables.columns if c in few.columns]
    assert rows(few.select(columns)) == rows(many.select(columns)) == rows(tables.select(columns))
    # reports start from the same folder
    assert rows(JB.daily_trip_report(spark, str(tmp_path / "few"), out_dir=str(tmp_path / "out"))) == rows(TR.daily_pickups(spark, small))
    assert rows(ZR.fleet_zone_net_flow(spark, str(tmp_path / "many"))) == rows(ZR.fleet_zone_net_flow(spark, small))


def test_an_export_with_another_header_is_refused(spark, small, tmp_path):
    export(spark, tmp_path, small, 1)
    (tmp_path / "trip_exports" / "more.csv").write_text("vendorid,when\n1,2020-01-01 00:00:00\n")
    with pytest.raises(TS.LayoutError, match="more.csv"):
        TS.read_trip_exports(spark, f"{tmp_path}/trip_exports")


def plain_shifts(trips, max_wait=4 * 3600):
    """Shifts of (license, pickup, dropoff) in seconds, driver by driver and second by second."""
    by = defaultdict(list)
    for license, start, end in trips:
        by[license].append((start, max(start, end)))
    for license, own in by.items():
        shifts = []
        for start, end in sorted(own):
            if not shifts or start - max(e for _, e in shifts[-1]) >= max_wait:
                shifts.append([])
            shifts[-1].append((start, end))
        for s in shifts:
            first, last = s[0][0], max(e for _, e in s)
            busy = len({t for a, b in s for t in range(a, b)})
            yield license, first, last, len(s), busy, busy / (last - first) if last > first else None


def seconds(rows):
    return sorted(((r[0], int(r[1].timestamp()), int(r[2].timestamp()), *r[3:]) for r in rows), key=repr)


def test_shifts_equal_plain_ones(spark):
    """Made-up trips: one busy licence, nulls, repeats, nested and reversed trips, and waits of exactly four hours."""
    rng, day = random.Random(4), 1_357_000_000
    trips = [(rng.choice(["A", "A", "A", None, "B", "C"]), day + rng.randrange(0, 900_000), rng.randrange(-100, 9000)) for _ in range(400)]
    trips = [(d, a, a + n) for d, a, n in trips] + [("D", day, day + 60), ("D", day + 60 + 14_400, day + 15_000), ("D", day + 15_000 + 14_399, day + 40_000)]
    trips += trips[:30] + [("E", day, day), ("F", day, day + 100), ("F", day, day + 100)]
    at = lambda t: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=t)
    table = spark.createDataFrame([(d, at(a), at(b)) for d, a, b in trips], "license string, pickup_ts timestamp, dropoff_ts timestamp")
    assert seconds(driver_shifts(table).collect()) == sorted(plain_shifts(trips), key=repr)


def test_shift_report_on_the_trip_feed(spark, small):
    trips = [(r[0], int(r[1].timestamp()), int(r[2].timestamp())) for r in GR.cleaned(spark, small).select("license", "pickup_ts", "dropoff_ts").collect()]
    assert seconds(GR.driver_shift_report(spark, small).collect()) == sorted(plain_shifts(trips), key=repr)


def test_projected_point_and_its_system(spark):
    row = spark.range(1).select(project(F.struct(F.lit("Point").alias("type"), F.lit(4326).alias("srid"), F.array(F.array(F.array(
        F.array(F.lit(-73.9), F.lit(40.7))))).alias("parts"))).alias("g")).first().g
    x, y = row.parts[0][0][0]
    assert row.srid == 2263 and abs(x - 1011978.08) < 0.01 and abs(y - 194321.17) < 0.01
    with pytest.raises(Exception, match="not in longitude"):
        spark.range(1).select(project(F.struct(F.lit("Point").alias("type"), F.lit(3857).alias("srid"), F.expr(
            "array(array(array(array(1D, 2D))))").alias("parts")))).collect()


def test_density_covers_every_zone_shape(spark, small):
    rows = {r.zone_id: r for r in ZR.zone_pickup_density(spark, small).collect()}
    trips = {r.zone_id: r.trip_count for r in ZR.zone_pickups(spark, small).collect()}
    assert len(rows) == 263 and all(r.trip_count == trips.get(k, 0) for k, r in rows.items())
    assert all(abs(r.trips_per_square_mile * r.square_miles - r.trip_count) < 1e-6 for r in rows.values())
    # a degree is about 60 * 69 / 60 miles north and the cosine of the latitude of that east
    shapes = ZR.read_features(spark, f"{small}/zone_features.parquet").select(
        ZR.property_value(F.col("properties"), "LocationID", "int").alias("z"), ZR.polygon_area(F.col("geometry")).alias("a")).collect()
    assert all(abs(rows[r.z].square_miles / (r.a * 69.0 * 69.17 * 0.758) - 1) < 0.02 for r in shapes)
