"""Shape-layer reports against plain-Python computations over the raw
GeoJSON documents, and the cell load against an exact round trip."""

from __future__ import annotations

import json
import math

from conftest import rows_of
from tripscope.functions import planar
from tripscope.plans import jobs as JB
from tripscope.plans import shape_reports as SR
from tripscope.plans import spatial_reports as SPR
from tripscope.plans import zone_reports as ZR
from tripscope.sources import geojson as GJ
from tripscope.sources import sinks as SK


def documents(spark, folder, name):
    return {r.feature_no: json.loads(r.feature) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}


def polygons(geometry):
    if geometry["type"] == "Polygon":
        return [geometry["coordinates"]]
    if geometry["type"] == "MultiPolygon":
        return geometry["coordinates"]
    return []


def shoelace(ring):
    x0, y0 = ring[0]
    total = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        total += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return abs(total) / 2


def area(geometry):
    return sum(shoelace(p[0]) - sum(shoelace(h) for h in p[1:]) for p in polygons(geometry))


def flat_edges(geometry):
    out = []
    for p in polygons(geometry):
        for ring in p:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                out += [a[0], a[1], b[0], b[1]]
    return out


def test_read_features_keeps_ids_properties_and_coordinates(spark, small):
    docs = documents(spark, small, "borough_features")
    for r in SR.read_borough_features(spark, small).collect():
        doc = docs[r.feature_no]
        assert (json.loads(r.id) if r.id is not None else None) == doc.get("id")
        assert {k: json.loads(v) for k, v in r.properties.items()} == doc["properties"]
        assert r.geometry.type == doc["geometry"]["type"] and r.geometry.srid == 4326
        assert r.geometry.parts == polygons(doc["geometry"])


def test_areas_and_priority_match_python(spark, small):
    docs = documents(spark, small, "borough_features")
    got = {r.feature_no: r for r in SR.borough_feature_priority(spark, small).collect()}
    order = sorted(docs, key=lambda n: (docs[n]["properties"]["boroughCode"], -area(docs[n]["geometry"]), n))
    for rank, n in enumerate(order, start=1):
        assert math.isclose(got[n].area, area(docs[n]["geometry"]), rel_tol=1e-9, abs_tol=1e-15)
        assert got[n].priority == rank
    areas = {r.feature_no: r.area for r in SR.feature_areas(spark, small).collect()}
    assert areas == {n: r.area for n, r in got.items()}


def test_feature_collections_round_trip(spark, small):
    docs = documents(spark, small, "zone_features")
    seen = 0
    for r in SR.write_zone_feature_collections(spark, small).collect():
        features = json.loads(r.collection)["features"]
        expected = [docs[n] for n in sorted(docs) if docs[n]["properties"]["borough"] == r.borough]
        assert features == expected and r.feature_count == len(expected)
        seen += len(features)
    assert seen == len(docs)


def test_geometry_collections_match_python_grouping(spark, small):
    docs = documents(spark, small, "zone_features")
    for r in SR.build_geometry_collections(spark, small).collect():
        members = sorted((d["properties"]["LocationID"], n) for n, d in docs.items()
                         if d["properties"]["borough"] == r.borough)
        assert json.loads(r.collection)["geometries"] == [docs[n]["geometry"] for _, n in members]
    exploded = SR.explode_geometry_collections(spark, small).collect()
    assert len(exploded) == len(docs)


def test_zone_borough_distance_matches_all_pairs(spark, small):
    zones, boroughs = documents(spark, small, "zone_features"), documents(spark, small, "borough_features")
    expected = {}
    for zn, z in zones.items():
        for bn, b in boroughs.items():
            d = planar.relate(flat_edges(z["geometry"]), flat_edges(b["geometry"]))["distance"]
            d = 0.0 if d < 1e-9 else d
            if d <= 0.01:
                expected[(zn, bn)] = d
    got = {(r.zone_feature_no, r.borough_feature_no): r.distance
           for r in SPR.zone_borough_distance(spark, small).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-12) for k in got)


def test_zone_flow_cells_round_trip(spark, small):
    cells = JB.zone_flow_cells_load(spark, small)
    flow = ZR.zone_net_flow(spark, small)
    back = SK.scan_cells(cells, flow.schema, "zone_id")
    assert rows_of(back.collect()) == rows_of(flow.collect())
    assert cells.count() == sum(v is not None for r in flow.collect() for v in list(r)[1:])


def test_zone_flow_features_carry_shape_and_metrics(spark, small):
    flow = {r.zone_id: r.asDict() for r in ZR.zone_net_flow(spark, small).collect()}
    source = documents(spark, small, "zone_features")
    rows = ZR.zone_flow_features(spark, small).collect()
    assert len(rows) == len(source)
    for row in rows:
        made, given = json.loads(row.feature), source[row.feature_no]
        metrics = {k: v for k, v in flow.get(row.zone_id, dict.fromkeys(flow[next(iter(flow))])).items() if k != "zone_id"}
        assert made["geometry"] == given["geometry"]
        assert made["properties"] == given["properties"] | metrics


def test_ids_are_kept_as_written(spark):
    ids = ["1.50", "1e3", '"a\\"b"', "12345678901234567890123", "null", "7", '"1.50"', None]
    docs = [(k, '{"type":"Feature",%s"properties":{"id":%d},"geometry":{"type":"Point","coordinates":[1,2]}}' % (f'"id": {i},' if i else "", k))
            for k, i in enumerate(ids)]
    rows = GJ.features_from(spark.createDataFrame(docs, "feature_no int, feature string")).orderBy("feature_no").collect()
    assert [r.id for r in rows] == ids
