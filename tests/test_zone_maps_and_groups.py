"""Zone maps that keep their source features, and groups of zones with one rhythm."""

import json
import random

import numpy as np
from conftest import duck
from pyspark.sql import functions as F

from tripscope.operators.groups import settled_groups
from tripscope.plans import zone_reports as ZR
from tripscope.sources import geojson as GJ

FIGURES_SQL = """
WITH t AS (SELECT * FROM green_trips WHERE lpep_pickup_datetime > TIMESTAMPTZ '2020-01-01 00:00:00'),
p AS (SELECT pulocationid AS z, sum(passenger_count) AS n, round(sum(tip_amount), 2) AS tip FROM t GROUP BY 1),
d AS (SELECT dolocationid AS z, sum(passenger_count) AS n, round(sum(tip_amount), 2) AS tip FROM t GROUP BY 1)
SELECT coalesce(p.z, d.z), p.n, p.tip, d.n, d.tip, p.n - d.n FROM p FULL JOIN d ON p.z = d.z
"""


def test_features_keep_their_members_and_gain_the_figures(spark, small, tmp_path):
    rows = ZR.zone_flow_map(spark, small, out_dir=str(tmp_path / "map")).collect()
    figures = {r[0]: r[1:] for r in duck(small).execute(FIGURES_SQL.replace("TIMESTAMPTZ", "TIMESTAMP")).fetchall()}
    source = {r.feature_no: json.loads(r.feature) for r in spark.read.parquet(f"{small}/zone_features.parquet").collect()}
    shaped = {f["properties"]["LocationID"] for f in source.values()}
    assert len(rows) == len(source) + len(figures.keys() - shaped)
    for r in rows:
        expected = figures.get(r.zone_id, (None,) * 5)
        assert tuple(r[2:7]) == expected
        own = source.get(r.feature_no, {"type": "Feature", "geometry": None, "properties": {"LocationID": r.zone_id}})
        own["properties"] |= dict(zip(ZR.FLOW_FIGURES, expected))
        assert json.loads(r.feature) == own
    (part,) = (p for p in (tmp_path / "map" / "map").iterdir() if p.name.startswith("part-") and p.stat().st_size)
    layer = json.loads(part.read_text())
    assert layer["type"] == "FeatureCollection" and len(layer["features"]) == len(rows)


def test_other_members_and_odd_names_survive(spark):
    """A made-up feature with members of its own, quotes in names, and a property that is replaced."""
    doc = {"type": "Feature", "id": 1.5, "bbox": [0, 0, 1, 1], "say \"hi\"": {"a": None}, "geometry": {"type": "Point", "coordinates": [1, 2]},
           "properties": {"n\"x": [1, {"y": "ü\n"}], "n": "old", "none": None}}
    table = spark.createDataFrame([(json.dumps(doc), 3, None, "a\"b\nc")], "doc string, n int, m double, t string")
    found = json.loads(table.select(GJ.with_properties("doc", {c: F.col(c) for c in "nmt"})).first()[0])
    assert found == doc | {"properties": doc["properties"] | {"n": 3, "m": None, "t": "a\"b\nc"}}


def check_settled(rows, k):
    profiles, groups = np.array([r.profile for r in rows]), np.array([r.group_no for r in rows])
    distinct = len({tuple(r.profile) for r in rows})
    assert set(groups) == set(range(1, min(k, distinct) + 1))
    assert len({(tuple(r.profile), r.group_no) for r in rows}) == distinct
    centres = {g: profiles[groups == g].mean(0) for g in set(groups)}
    far = np.array([[np.linalg.norm(p - c) for c in centres.values()] for p in profiles])
    own = np.array([np.linalg.norm(p - centres[g]) for p, g in zip(profiles, groups)])
    assert (own - far.min(1) <= 1e-6).all()


def test_groups_are_settled(spark, tmp_path):
    """Made-up profiles: clouds, repeats, exact ties, and fewer distinct ones than groups."""
    rng = random.Random(2)
    clouds = [[rng.gauss(c, 0.2), rng.gauss(-c, 0.2)] for c in (0, 1, 1.5, 4) for _ in range(40)]
    for n, profiles in enumerate([clouds + clouds[:20], [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [3.0, 0.0]] * 3, [[0.0, 1.0]] * 5, []]):
        table = spark.createDataFrame([(p,) for p in profiles], "profile array<double>")
        for k in (1, 3, 5):
            rows = settled_groups(table, "profile", k, str(tmp_path / f"{n}-{k}")).collect()
            assert len(rows) == len(profiles)
            if rows:
                check_settled(rows, k)


def test_zones_with_one_rhythm(spark, small):
    rows = ZR.zone_rhythm_groups(spark, small).collect()
    counts = {r.zone_id: r.trip_count for r in ZR.zone_pickups(spark, small).collect() if r.trip_count}
    assert {r.zone_id: r.trip_count for r in rows} == counts and {r.group_no for r in rows} == {1, 2, 3, 4}
