"""Point location on the compact cell index against a test of every point with every shape."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripscope.functions import planar
from tripscope.operators import spatial as SP
from tripscope.plans import gps_reports as GR
from tripscope.plans import spatial_reports as SPR


def layer(spark, rings):
    """Made-up polygons, one for each list of rings, in order of priority."""
    rows = [(k, k, ("Polygon", 4326, [[np.vstack([r, r[:1]]).tolist() for r in rs]])) for k, rs in enumerate(rings)]
    return spark.createDataFrame(rows, "priority int, name int, geometry struct<type:string,srid:int,parts:array<array<array<array<double>>>>>")


def star(n, x, y, near, far, seed):
    angle = np.linspace(0, 2 * np.pi, n, endpoint=False)
    size = np.random.default_rng(seed).uniform(near, far, n)
    return np.column_stack([x + size * np.cos(angle), y + size * np.sin(angle)])


def test_random_shapes_with_holes_and_vertices_on_the_grid(spark):
    rng = np.random.default_rng(1)
    square = np.array([[0.0, 0], [0.1, 0], [0.1, 0.1], [0, 0.1]])
    rings = [[square], [square + 0.1, square * 0.5 + 0.12]] + [[star(9, *rng.uniform(0, 0.3, 2), 0.01, 0.08, k)] for k in range(12)]
    points = np.vstack([rng.uniform(-0.05, 0.35, (3000, 2)), np.round(rng.uniform(-0.05, 0.35, (1000, 2)), 2), *(r for rs in rings for r in rs)])
    shapes = [np.concatenate([np.hstack([r, np.roll(r, -1, 0)]) for r in rs]) for rs in rings]
    inside = np.array([planar.locate(*points.T, e) == planar.INSIDE for e in shapes])
    expected = np.where(inside.any(0), inside.argmax(0), -1)
    table = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(points)], "k int, x double, y double")
    for cell in (0.01, 0.037, 1.0):
        found = SP.locate_points(table, "x", "y", layer(spark, rings), F.col("name"), default=None, cell=cell).collect()
        assert [r.label if r.label is not None else -1 for r in sorted(found)] == expected.tolist()


def test_a_layer_of_very_many_edges_is_still_broadcast(spark):
    ring = star(100_000, 0.0, 0.0, 0.2, 0.2001, 2)
    shape = layer(spark, [[ring]])
    assert SP.index_size_bound(shape) < SP.BROADCAST_EDGE_LIMIT
    index = SP.cell_index(shape, F.col("name")).select(F.inline("candidates")).select(F.size("edges").alias("n"), "inside").collect()
    assert sum(r.n for r in index) < 110_000 and sum(r.n == 0 and r.inside for r in index) > 1000
    points = np.random.default_rng(3).uniform(-0.25, 0.25, (500, 2))
    table = spark.createDataFrame(points.tolist(), "x double, y double")
    found = SP.locate_points(table, "x", "y", shape, F.col("name"), default=None).collect()
    e = np.hstack([ring, np.roll(ring, -1, 0)])
    assert all((r.label == 0) == (planar.locate([r.x], [r.y], e)[0] == planar.INSIDE) for r in found)


def test_zone_history_counts_points_and_zone_ids(spark, small):
    rows = {r.zone_id: r for r in GR.first_quarter_zone_history(spark, small).collect()}
    zones = [(z.location_id, planar.as_edges(z.edges)) for z in SPR._zones(spark, small).orderBy("feature_no").collect()]
    points = [(r.pickup_x, r.pickup_y) for r in GR.parsed(spark, small).where("pickup_ts >= '2013-01-01' and pickup_ts < '2013-04-01'").collect()]
    inside = np.array([planar.locate(*np.array(points).T, e) == planar.INSIDE for _, e in zones])
    expected = Counter(zones[k][0] if hit else None for k, hit in zip(inside.argmax(0), inside.any(0)))
    assert {k: r.trips_2013 for k, r in rows.items() if r.trips_2013} == dict(expected)
    yellow = spark.read.parquet(f"{small}/yellow_trips.parquet")
    for year in (2019, 2020):
        own = yellow.where(f"tpep_pickup_datetime >= '{year}-01-01' and tpep_pickup_datetime < '{year}-04-01'").groupBy("pulocationid").count()
        assert {k: r[f"trips_{year}"] for k, r in rows.items() if r[f"trips_{year}"]} == {r.pulocationid: r["count"] for r in own.collect()}
        assert abs(sum(r[f"share_{year}"] for r in rows.values()) - 1) < 1e-9
    assert set(range(1, 266)) <= rows.keys()
