"""GeoJSON files, SQL trip_hours, approximate quantiles and sampling."""

from __future__ import annotations

import json
import math
import random
import shutil

from pyspark.sql import functions as F

from tripscope.operators import cleaning as CL
from tripscope.operators import enrich as E
from tripscope.plans import gps_reports as GR
from tripscope.plans import time_reports as TR
from tripscope.sources import geojson as GJ


def test_geojson_files_feature_and_collection(spark, tmp_path):
    # Made-up GeoJSON files for the test.
    square = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 3, "properties": {"a": 1}, "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"a": None}, "geometry": {"type": "Point", "coordinates": [2, 3]}},
    ]}
    single = {"type": "Feature", "id": "x", "properties": {"b": "t"},
              "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}}
    (tmp_path / "a.geojson").write_text(json.dumps(collection))
    (tmp_path / "b.geojson").write_text(json.dumps(single))
    rows = GJ.read_geojson_files(spark, str(tmp_path)).orderBy("source", "feature_no").collect()
    assert [(r.feature_no, r.id, r.geometry.type) for r in rows] == [
        (0, "3", "Polygon"), (1, None, "Point"), (0, '"x"', "LineString")]
    assert rows[1].properties == {"a": "null"}
    assert rows[1].geometry.parts == [[[[2.0, 3.0]]]]


def test_trip_hours_works_in_where_clauses(spark, small):
    green = spark.read.parquet(f"{small}/green_trips.parquet")
    kept = CL.trips_sql(spark, "SELECT count(*) AS n FROM g WHERE trip_hours(lpep_pickup_datetime,"
                               " lpep_dropoff_datetime) BETWEEN 0 AND 3", g=green).first().n
    hist = {r.hours: r.trips for r in GR.sql_trip_hours(spark, small).collect()}
    assert kept == sum(v for k, v in hist.items() if 0 <= k <= 3)
    assert sum(hist.values()) == green.count()


def test_coordinate_quantiles_within_rank_error(spark, medium):
    e = 0.01
    got = GR.coordinate_quantiles(spark, medium, rel_error=e).collect()
    kept = CL.filter_bbox(GR.parsed(spark, medium))
    for column in ("pickup_x", "pickup_y"):
        values = sorted(r[0] for r in kept.select(column).collect())
        n = len(values)
        for r in got:
            if r.column != column:
                continue
            below = sum(v < r.value for v in values)
            at_or_below = sum(v <= r.value for v in values)
            assert r.value in values
            assert below <= (r.prob + e) * n and at_or_below >= (r.prob - e) * n


def test_exact_quantiles_are_lower_quantiles(spark):
    df = spark.range(1, 101).select(F.col("id").cast("double").alias("v"))
    got = {r.prob: r.value for r in CL.coordinate_quantiles(df, ("v",), (0.025, 0.5), 0).collect()}
    assert got == {0.025: 3.0, 0.5: 50.0}


def test_exact_quantiles_equal_sorting(spark):
    rng = random.Random(4)
    # made-up numbers: ties, a value that half of all rows have, and sizes far apart
    rows = [(rng.choice([7.25, rng.gauss(0, 1), 10.0 ** rng.randint(-300, 300)]), float(k % 3), None) for k in range(4000)]
    rows += [(None, 1.0, None), (float("nan"), None, float("inf"))]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    probs = (0.0, 0.001, 0.25, 0.5, 0.9, 1.0)
    found = CL.exact_quantiles(df, ("a", "b", "c"), probs, parts=64)
    for k, name in enumerate("abc"):
        ordered = sorted(r[k] for r in rows if r[k] is not None and math.isfinite(r[k]))
        for p in probs:
            assert found[name, p] == (ordered[max(1, math.ceil(p * len(ordered))) - 1] if ordered else None)


def test_sample_is_independent_across_folders_and_reads_exports(spark, medium, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "one"))
    part = next((tmp_path / "one").glob("part-*.parquet"))
    for k in range(4):
        (tmp_path / "all" / f"k={k}").mkdir(parents=True)
        shutil.copy(part, tmp_path / "all" / f"k={k}" / part.name)
    kept = {k: set() for k in range(4)}
    for r in E.sample_trips(spark.read.parquet(str(tmp_path / "all")), 0.3, seed=7).collect():
        kept[r.k].add(r.id)
    assert len(set(map(frozenset, kept.values()))) == 4 and all(200 < len(x) < 400 for x in kept.values())

    spark.read.parquet(f"{medium}/green_trips.parquet").write.csv(str(tmp_path / "csv" / "green_trips.csv"), header=True)
    first, again = (sorted(map(str, TR.sample_trips(spark, str(tmp_path / "csv"), 0.05).collect())) for _ in range(2))
    assert first == again and first


def test_sample_is_bernoulli_and_repeatable(spark, medium):
    n = TR.green_trips(spark, medium).count()
    fraction = 0.05
    first = TR.sample_trips(spark, medium, fraction=fraction, seed=5).collect()
    again = TR.sample_trips(spark, medium, fraction=fraction, seed=5).collect()
    bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    assert abs(len(first) - n * fraction) <= bound
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    source = {}
    for r in TR.sample_trips(spark, medium, fraction=1.0, seed=5).collect():
        source[tuple(r)] = source.get(tuple(r), 0) + 1
    seen = {}
    for r in first:
        seen[tuple(r)] = seen.get(tuple(r), 0) + 1
    assert all(source.get(k, 0) >= v for k, v in seen.items())


def test_keyed_sample_matches_md5_rule(spark):
    import hashlib
    from tripscope.operators.enrich import sample_trips
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    got = {r.k for r in sample_trips(df, 0.1, key=["k"]).collect()}
    expected = {str(i) for i in range(2000)
                if int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1}
    assert got == expected and 100 < len(got) < 300


def test_seeded_sample_does_not_depend_on_file_splits(spark, medium):
    found = []
    for size in ("64k", "256k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(str, TR.sample_trips(spark, medium, fraction=0.05, seed=7).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] == found[2] and found[0]
