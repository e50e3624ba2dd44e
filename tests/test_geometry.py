"""Geometry: areas, point location, spatial joins and GeoJSON round trips.

Shapes here are small made-up polygons; spatial joins of axis-aligned
rectangles are checked against closed-form box predicates.
"""

from __future__ import annotations

import json
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.functions import planar
from tripscope.operators import spatial as SP
from tripscope.plans import gps_reports as GR
from tripscope.plans import shape_reports as SR
from tripscope.plans import spatial_reports as SPR
from tripscope.sources import geojson as GJ


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def feature_rows(spark, geoms, props=None, ids=None):
    """Made-up GeoJSON features for the test, numbered in order."""
    rows = []
    for i, g in enumerate(geoms):
        f = {"type": "Feature", "properties": (props or [{}] * len(geoms))[i], "geometry": g}
        if ids and ids[i] is not None:
            f["id"] = ids[i]
        rows.append((i, json.dumps(f)))
    return GJ.features_from(spark.createDataFrame(rows, "feature_no int, feature string"))


def test_area_subtracts_holes_and_ignores_direction(spark):
    holed = {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 2, 2)[::-1]]}
    multi = {"type": "MultiPolygon", "coordinates": [[square(0, 0, 1, 1)], [square(5, 5, 7, 6)[:-1]]]}
    line = {"type": "LineString", "coordinates": [[0, 0], [3, 4]]}
    areas = [r.area for r in SP.with_area(feature_rows(spark, [holed, multi, line])).orderBy("feature_no").collect()]
    assert areas == [15.0, 3.0, 0.0]


def test_point_location_boundary_hole_notch_and_priority(spark):
    holed = {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 2, 2)]}
    notch = {"type": "Polygon", "coordinates": [[[10, 0], [14, 0], [14, 4], [12, 2], [10, 4], [10, 0]]]}
    big = {"type": "Polygon", "coordinates": [square(20, 0, 24, 4)]}
    small = {"type": "Polygon", "coordinates": [square(21, 1, 22, 2)]}
    props = [{"code": 1, "name": "holed"}, {"code": 1, "name": "notch"},
             {"code": 2, "name": "big"}, {"code": 2, "name": "small"}]
    feats = feature_rows(spark, [holed, notch, big, small], props)
    code = GJ.property_value(F.col("properties"), "code", "int")
    ranked = SP.rank_features(feats, code).withColumn("name", GJ.property_value(F.col("properties"), "name"))
    pts = spark.createDataFrame([
        (1, 3.0, 3.0), (2, 4.0, 2.0), (3, 4.0, 4.0), (4, 1.5, 1.5), (5, 12.0, 3.0), (6, 12.0, 1.0),
        (7, 21.5, 1.5), (8, 3.0, 4.0 + 5e-10), (9, 50.0, 50.0)], "id int, x double, y double")
    got = {r.id: r.label for r in SP.locate_points(pts, "x", "y", ranked, F.col("name"), cell=1.5).collect()}
    assert got == {1: "holed", 2: "NA", 3: "NA", 4: "NA", 5: "NA", 6: "notch", 7: "big", 8: "NA", 9: "NA"}


def test_point_location_agrees_with_brute_force(spark, small):
    located = GR.dropoff_borough_lookup(spark, small).collect()
    boroughs = GR.ranked_boroughs(spark, small).withColumn("edges", SP._flat_edges(F.col("geometry"))) \
        .orderBy("priority").select("borough", "edges").collect()
    layers = [(b.borough, planar.as_edges(b.edges)) for b in boroughs]
    xs = np.array([r.dropoff_x for r in located])
    ys = np.array([r.dropoff_y for r in located])
    expected = np.array(["NA"] * len(located), dtype=object)
    for name, e in reversed(layers):
        inside = planar.locate(xs, ys, e) == planar.INSIDE
        expected[inside] = name
    assert [r.dropoff_borough for r in located] == list(expected)
    assert len(located) == GR.parse_gps_trips(spark, small).count()


def rect(x0, y0, x1, y1):
    return {"type": "Polygon", "coordinates": [square(x0, y0, x1, y1)]}


def test_rectangle_joins_match_box_predicates(spark):
    random.seed(3)
    zones = [(i % 4, i // 4, i % 4 + 1, i // 4 + 1) for i in range(12)]
    shapes = []
    for _ in range(40):
        x0, y0 = random.randint(-2, 8) / 2, random.randint(-2, 6) / 2
        shapes.append((x0, y0, x0 + random.randint(1, 4) / 2, y0 + random.randint(1, 4) / 2))
    a = SP.shapes(feature_rows(spark, [rect(*z) for z in zones]), "feature_no")
    b = SP.shapes(feature_rows(spark, [rect(*s) for s in shapes]), "feature_no")
    rel = SP.relate_pairs(SP.candidate_pairs(a, b, cell=1.0, within=0.75)).collect()
    got = {(r.a_feature_no, r.b_feature_no): r.rel for r in rel}
    for i, (ax0, ay0, ax1, ay1) in enumerate(zones):
        for j, (x0, y0, x1, y1) in enumerate(shapes):
            meet = x0 <= ax1 and x1 >= ax0 and y0 <= ay1 and y1 >= ay0
            interior = x0 < ax1 and x1 > ax0 and y0 < ay1 and y1 > ay0
            shape_in = x0 >= ax0 and x1 <= ax1 and y0 >= ay0 and y1 <= ay1
            zone_in = x0 <= ax0 and x1 >= ax1 and y0 <= ay0 and y1 >= ay1
            gap = np.hypot(max(x0 - ax1, ax0 - x1, 0), max(y0 - ay1, ay0 - y1, 0))
            r = got.get((i, j))
            if gap > 0.75:
                assert r is None
                continue
            assert r is not None
            assert r.meets == meet
            assert (r.interiors and not r.b_outside) == (interior and shape_in)
            assert (r.interiors and not r.a_outside) == zone_in
            assert (r.interiors and r.a_outside and r.b_outside) == (interior and not shape_in and not zone_in)
            assert (r.meets and not r.interiors) == (meet and not interior)
            assert abs(r.distance - gap) < 1e-12


def test_distance_inside_hole_is_to_the_hole_edge(spark):
    holed = {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 3, 3)]}
    a = SP.shapes(feature_rows(spark, [holed]), "feature_no").first()
    dot = [2.0, 2.5, 2.0, 2.5]
    rel = planar.relate(a.edges, [1.5, 1.5, 2.5, 1.5, 2.5, 1.5, 2.5, 2.5, 2.5, 2.5, 1.5, 2.5, 1.5, 2.5, 1.5, 1.5])
    assert rel["meets"] is False and rel["distance"] == pytest.approx(0.5)
    assert planar.locate([dot[0]], [dot[1]], planar.as_edges(a.edges))[0] == planar.OUTSIDE


def test_distance_is_five(spark):
    assert planar.segment_distance(np.array([[0, 0, 0, 0.5]]), np.array([[3, 4.5, 3, 5]])) == pytest.approx(5.0)


def test_contains_and_within_are_the_same_pairs(spark, small):
    contains = {(r.zone_feature_no, r.borough_feature_no) for r in SPR.borough_contains_zone(spark, small).collect()}
    within = {(r.zone_feature_no, r.borough_feature_no) for r in SPR.zone_within_borough(spark, small).collect()}
    overlaps = {(r.zone_feature_no, r.borough_feature_no) for r in SPR.zone_borough_overlaps(spark, small).collect()}
    assert contains == within and not (overlaps & within)


def test_adjacency_is_symmetric(spark, small):
    pairs = {(r.a_location_id, r.b_location_id, r.shared_edge) for r in SPR.zone_adjacency(spark, small).collect()}
    assert pairs and all((b, a, s) in pairs for a, b, s in pairs) and all(a != b for a, b, _ in pairs)


def test_disjoint_boroughs_have_positive_distance(spark, small):
    disjoint = {r.feature_no for r in SPR.boroughs_disjoint_from_zones(spark, small).collect()}
    near = {r.borough_feature_no for r in SPR.zone_borough_distance(spark, small, max_distance=0.0).collect()}
    assert disjoint and not (disjoint & near)


def test_line_crossings_match_per_trip_check(spark, small):
    counts = {r.feature_no: r.crossing_trips for r in SPR.trip_lines_crossing_boroughs(spark, small).collect()}
    segs = np.array([[r.pickup_x, r.pickup_y, r.dropoff_x, r.dropoff_y]
                     for r in GR.cleaned(spark, small).collect()], dtype=float)
    layer = SPR._boroughs(spark, small).collect()
    for b in layer:
        e = planar.as_edges(b.edges)
        expected = 0
        for s in segs:
            pieces = planar.locate(*planar.pieces(np.array([s]), e)[1].T, e) if np.hypot(s[2] - s[0], s[3] - s[1]) > 0 else []
            expected += int(len(pieces) > 0 and (pieces == planar.INSIDE).any() and (pieces == planar.OUTSIDE).any())
        assert counts[b.feature_no] == expected


def test_feature_round_trip_keeps_ids(spark, tmp_path):
    geom = rect(0, 0, 1, 1)
    feats = feature_rows(spark, [geom] * 3, [{"borough": "B", "n": i, "note": None} for i in range(3)],
                         ids=[7, "seven", None])
    docs = feats.select("feature_no", F.lit("B").alias("borough"),
                        GJ.feature_json(F.col("id"), F.col("properties"), F.col("geometry")).alias("feature"))
    coll = GJ.feature_collections(docs, "borough")
    GJ.write_documents(coll, str(tmp_path / "out"), "borough")
    text = spark.read.text(str(tmp_path / "out")).first().value
    parsed = json.loads(text)["features"]
    assert [f.get("id", "absent") for f in parsed] == [7, "seven", "absent"]
    assert parsed[0]["properties"] == {"borough": "B", "n": 0, "note": None}
    assert parsed[0]["geometry"] == {"type": "Polygon", "coordinates": geom["coordinates"]}


def test_geometry_collections_round_trip(spark, small):
    built = SR.build_geometry_collections(spark, small)
    exploded = SR.explode_geometry_collections(spark, small)
    assert exploded.count() == spark.read.parquet(f"{small}/zone_features.parquet").count()
    assert built.agg(F.sum("geometry_count")).first()[0] == exploded.count()
    first = exploded.where("ordinal = 0").collect()
    assert all(json.loads(r.geometry)["type"] == r.geometry_type for r in first)


def test_missing_required_property_fails(spark):
    feats = feature_rows(spark, [rect(0, 0, 1, 1)], [{"borough": "B"}])
    with pytest.raises(Exception):
        feats.select(GJ.property_value(F.col("properties"), "boroughCode", "int", required=True)).collect()


def test_crossing_pairs_agree_with_counts(spark):
    layer = SP.shapes(feature_rows(spark, [rect(0, 0, 4, 4), rect(10, 0, 12, 2)]), "feature_no")
    # Made-up segments: through the first square, inside it, along its edge, through both, far away.
    segs = spark.createDataFrame([(1, -1.0, 2.0, 5.0, 2.0), (2, 1.0, 1.0, 3.0, 3.0), (3, 0.0, 0.0, 4.0, 0.0),
                                  (4, -1.0, 1.0, 13.0, 1.0), (5, 20.0, 20.0, 21.0, 21.0)],
                                 "trip int, pickup_x double, pickup_y double, dropoff_x double, dropoff_y double")
    pairs = sorted((r.trip, r.feature_no) for r in SP.crossing_pairs(segs, ["trip"], layer, "feature_no").collect())
    assert pairs == [(1, 0), (4, 0), (4, 1)]
    counts = {r.feature_no: r.crossings for r in SP.crossing_counts(segs, layer, "feature_no").collect()}
    assert counts == {0: 2, 1: 1}


def test_select_properties_and_line_delimited_features(spark, tmp_path):
    feats = feature_rows(spark, [rect(0, 0, 1, 1)] * 2, [{"code": 1, "name": "a"}, {"code": 2}], ids=[1, None])
    typed = GJ.select_properties(feats, {"code": "int", "name": "string"}, required=("code",))
    assert sorted((r.code, r.name) for r in typed.collect()) == [(1, "a"), (2, None)]
    GJ.write_features(feats, str(tmp_path / "lines"))
    docs = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert sorted(d.get("id", 0) for d in docs) == [0, 1]


def test_crossing_join_path_equals_broadcast_path(spark, small, monkeypatch):
    cleaned = GR.cleaned(spark, small).withColumn("trip", F.monotonically_increasing_id())
    layer = SPR._boroughs(spark, small)
    broadcast = sorted((r.trip, r.feature_no) for r in SP.crossing_pairs(cleaned, ["trip"], layer, "feature_no").collect())
    monkeypatch.setattr(SP, "BROADCAST_SHAPE_EDGE_LIMIT", 0)
    joined = sorted((r.trip, r.feature_no) for r in SP.crossing_pairs(cleaned, ["trip"], layer, "feature_no").collect())
    counts = {r.feature_no: r.crossings for r in SP.crossing_counts(cleaned, layer, "feature_no").collect()}
    assert broadcast == joined and len(joined) == sum(counts.values())


def test_generic_spatial_join_predicates(spark):
    a = SP.shapes(feature_rows(spark, [rect(0, 0, 4, 4)]), "feature_no")
    b = SP.shapes(feature_rows(spark, [rect(1, 1, 2, 2), rect(3, 3, 5, 5), rect(4, 0, 5, 1), rect(6, 0, 7, 1)]),
                  "feature_no")

    def hits(predicate, **kw):
        return sorted(r.b_feature_no for r in SP.spatial_join(a, b, predicate, **kw).collect())

    assert hits("contains") == [0]
    assert hits("overlaps") == [1]
    assert hits("touches") == [2]
    assert hits("intersects") == [0, 1, 2]
    assert hits("distance", max_distance=2.0) == [0, 1, 2, 3]
    assert sorted(r.a_feature_no for r in SP.spatial_join(b, a, "within").collect()) == [0]


def test_lines_cross_polygons(spark):
    holed = {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 3, 3)]}
    lines = [
        {"type": "LineString", "coordinates": [[-1, 0.5], [2, 0.5]]},         # enters from outside
        {"type": "LineString", "coordinates": [[0.5, 0.5], [0.5, 3.5]]},       # inside only
        {"type": "LineString", "coordinates": [[0.5, 2], [2, 2]]},             # into the hole
        {"type": "LineString", "coordinates": [[0, 0], [4, 0]]},               # along the boundary
        {"type": "LineString", "coordinates": [[5, 5], [6, 6], [7, 5]]},       # far away
        {"type": "LineString", "coordinates": [[0.5, 5], [0.5, 3], [5, 3]]},   # bends through
    ]
    a = SP.shapes(feature_rows(spark, lines), "feature_no")
    b = SP.shapes(feature_rows(spark, [holed]), "feature_no")
    got = sorted(r.a_feature_no for r in SP.spatial_join(a, b, "crosses").collect())
    assert got == [0, 2, 5]


def test_lines_cross_lines(spark):
    def line(*pts):
        return {"type": "LineString", "coordinates": [list(p) for p in pts]}

    base = [line((0, 0), (4, 4))]
    others = [line((0, 4), (4, 0)),            # X through the middle
              line((4, 4), (6, 0)),            # meets at an end point only
              line((1, 1), (3, 3)),            # runs along it
              line((0, 1), (1, 2)),            # parallel, apart
              line((2, 0), (2, 2), (5, 2))]    # touches at (2, 2) on a vertex of its own path, crossing through
    a = SP.shapes(feature_rows(spark, base), "feature_no")
    b = SP.shapes(feature_rows(spark, others), "feature_no")
    got = sorted(r.b_feature_no for r in SP.spatial_join(a, b, "crosses").collect())
    assert got == [0, 4]


def test_a_line_around_a_square_does_not_meet_it(spark):
    around = {"type": "LineString", "coordinates": [[-1, 5], [-1, -1], [5, -1], [5, 5]]}
    inside = {"type": "LineString", "coordinates": [[1, 1], [2, 3], [3, 1]]}
    lines = SP.shapes(feature_rows(spark, [around, inside]), "feature_no")
    areas = SP.shapes(feature_rows(spark, [rect(0, 0, 4, 4)]), "feature_no")

    def hits(predicate):
        return sorted(r.a_feature_no for r in SP.spatial_join(lines, areas, predicate).collect())

    assert hits("crosses") == [] and hits("overlaps") == []
    assert hits("intersects") == [1] and hits("within") == [1]


# Made-up shapes, and how each relates to the next in the row.
SQUARE = {"type": "Polygon", "coordinates": [square(0, 0, 4, 4)]}
LINE = {"type": "LineString", "coordinates": [[0, 0], [4, 0]]}
RING = {"type": "LineString", "coordinates": square(0, 0, 4, 4)}
NAMED_RELATIONS = [
    (SQUARE, {"type": "Polygon", "coordinates": [square(1, 1, 2, 2)]}, "contains"),
    (SQUARE, {"type": "Polygon", "coordinates": [square(3, 3, 5, 5)]}, "overlaps"),
    (SQUARE, {"type": "Polygon", "coordinates": [square(4, 4, 5, 5)]}, "touches"),
    (SQUARE, SQUARE, "within"),
    (SQUARE, LINE, "touches"),
    (SQUARE, RING, "touches"),
    (SQUARE, {"type": "LineString", "coordinates": [[0, 2], [3, 2]]}, "contains"),
    (SQUARE, {"type": "LineString", "coordinates": [[0, 2], [5, 2]]}, "crosses"),
    (LINE, {"type": "LineString", "coordinates": [[2, -1], [2, 1]]}, "crosses"),
    (LINE, {"type": "LineString", "coordinates": [[2, 0], [2, 1]]}, "touches"),
    (LINE, {"type": "LineString", "coordinates": [[1, 0], [2, 0]]}, "contains"),
    (LINE, {"type": "LineString", "coordinates": [[3, 0], [6, 0]]}, "overlaps"),
    (LINE, {"type": "LineString", "coordinates": [[4, 0], [6, 0]]}, "touches"),
    (LINE, RING, "within"),
    (LINE, {"type": "LineString", "coordinates": [[0, 1e-10], [4, 1e-10]]}, "within"),
    (LINE, {"type": "LineString", "coordinates": [[0, 0.5], [4, 0.5]]}, "disjoint"),
    (RING, {"type": "Point", "coordinates": [2, 2]}, "disjoint"),
    (RING, {"type": "Point", "coordinates": [0, 0]}, "contains"),
    (LINE, {"type": "Point", "coordinates": [0, 0]}, "touches"),
    (LINE, {"type": "Point", "coordinates": [1, 0]}, "contains"),
    (SQUARE, {"type": "Point", "coordinates": [0, 0]}, "touches"),
    ({"type": "Point", "coordinates": [1, 1]}, SQUARE, "within"),
    ({"type": "Point", "coordinates": [1, 1]}, {"type": "Point", "coordinates": [1, 1]}, "within"),
    ({"type": "MultiPoint", "coordinates": [[1, 1], [2, 2]]}, {"type": "MultiPoint", "coordinates": [[1, 1], [3, 3]]}, "overlaps"),
]


def test_each_pair_of_dimensions_has_its_relation(spark):
    left, right, names = zip(*NAMED_RELATIONS)
    a, b = (SP.shapes(feature_rows(spark, list(x)), "feature_no") for x in (left, right))
    pairs = SP.spatial_join(a, b, "distance", max_distance=9.0, cell=20.0).where("a_feature_no = b_feature_no")
    got = {r.a_feature_no: r.name for r in pairs.select("a_feature_no", SP.relation_name(F.col("rel")).alias("name")).collect()}
    assert [got[k] for k in range(len(names))] == list(names)
    turned = {"within": "contains", "contains": "within"}
    back = SP.spatial_join(b, a, "distance", max_distance=9.0, cell=20.0).where("a_feature_no = b_feature_no")
    for r in back.select("a_feature_no", SP.relation_name(F.col("rel")).alias("name"), "rel").collect():
        equal = not r.rel.a_outside and not r.rel.b_outside
        assert r.name == ("within" if equal else turned.get(names[r.a_feature_no], names[r.a_feature_no]))


def test_layers_in_different_coordinate_systems_are_refused(spark):
    a = SP.shapes(feature_rows(spark, [SQUARE]), "feature_no")
    with pytest.raises(ValueError, match="coordinate systems"):
        SP.spatial_join(a, a.withColumn("srid", F.lit(2263)), "within")


def test_shapes_of_many_edges_relate_in_bounded_memory():
    """Two rings of 20,000 edges around one centre: all pairs of edges at once would take tens of gigabytes."""
    def ring(radius):
        angle = np.linspace(0, 2 * np.pi, 20_001)
        at = np.column_stack([np.cos(angle), np.sin(angle)]) * radius
        at[-1] = at[0]
        return np.hstack([at[:-1], at[1:]]).ravel()

    tracemalloc.start()
    rel = planar.relate(ring(1.0), ring(2.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rel["interiors"] and not rel["a_outside"] and rel["b_outside"] and peak < 500e6


def test_outlines_and_corners_of_rectangles_relate_as_boxes(spark, small):
    """Zone corners and outlines against boroughs: distances and relations from plain formulas."""
    rows = SPR.shape_relations(spark, small).collect()
    assert len({(r.left_no, r.left_shape, r.right_no, r.right_shape) for r in rows}) == len(rows)
    assert all(r.distance <= 0.01 and (r.relation == "disjoint") == (r.distance > 0) for r in rows)
    kinds = {(r.left_shape, r.right_shape, r.relation) for r in rows}
    assert {("point", "point", "within"), ("polygon", "polygon", "within"), ("line", "line", "overlaps"), ("polygon", "point", "touches")} <= kinds
    corner = lambda f: f.select("feature_no", F.expr("geometry.parts[0][0][0]").alias("p")).collect()
    found = {(r.left_no, r.right_no): r.distance for r in rows if r.left_shape == r.right_shape == "point"}
    zones, boroughs = corner(SR.zone_features(spark, small)), corner(SR.borough_features(spark, small))
    expected = {(z.feature_no, b.feature_no): d for z in zones for b in boroughs
                if (d := float(np.hypot(z.p[0] - b.p[0], z.p[1] - b.p[1]))) <= 0.01}
    assert found.keys() == expected.keys() and all(abs(found[k] - d) < 1e-9 for k, d in expected.items())


def test_points_lines_and_areas_relate(spark):
    """Made-up shapes: one square against points inside, on, beside and around it, and a line through it."""
    others = [{"type": "Point", "coordinates": [1, 1]}, {"type": "Point", "coordinates": [4, 2]},
              {"type": "Point", "coordinates": [7, 4]}, {"type": "MultiPoint", "coordinates": [[1, 1], [9, 9]]},
              {"type": "LineString", "coordinates": [[-1, 2], [5, 2]]}]
    areas = SP.shapes(feature_rows(spark, [rect(0, 0, 4, 4)]), "feature_no")
    rest = SP.shapes(feature_rows(spark, others), "feature_no")

    def hits(a, b, predicate, **kw):
        return sorted((r.a_feature_no, r.b_feature_no) for r in SP.spatial_join(a, b, predicate, cell=1.0, **kw).collect())

    assert hits(areas, rest, "contains") == [(0, 0)]
    assert hits(areas, rest, "touches") == [(0, 1)]
    assert hits(areas, rest, "intersects") == [(0, 0), (0, 1), (0, 3), (0, 4)]
    assert hits(areas, rest, "overlaps") == []
    assert hits(areas, rest, "crosses") == [(0, 4)]
    assert hits(areas, rest, "distance", max_distance=3.0) == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4)]
    assert hits(areas, rest, "distance", max_distance=2.9) == [(0, 0), (0, 1), (0, 3), (0, 4)]
    assert hits(rest, areas, "within") == [(0, 0)]
    assert hits(rest.where("feature_no in (0, 3)"), rest.where("feature_no in (0, 3)"), "within") == [(0, 0), (0, 3), (3, 3)]
