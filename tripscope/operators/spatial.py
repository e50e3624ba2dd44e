"""Spatial operators: feature ranking, point location, shape-to-shape joins
and lines crossing shapes.

Point location is a grid-cell equi-join.  Per cell we keep, for every polygon
that reaches it, the edges that touch the cell and whether one reference point
of the cell lies in the polygon; a point is inside if the way from there to it
passes an even number of edges, or an odd one from outside.  The index grows
with the length of the outlines and the number of cells, so layers of very many
edges stay small; it is broadcast only when a size bound computed from the layer
is below a limit, and joined with a shuffle otherwise.  Points join on their cell
with a left join, so the point rows never move between tasks and every point is
kept; the first candidate, in priority order, whose interior holds the point
gives the label.

Shape-to-shape joins find candidate pairs with a grid-cell equi-join of the
two layers' boxes and test each pair exactly in an Arrow UDF.  Lines are
tested against a broadcast shape layer inside ``mapInPandas``, or through a
grid-cell candidate join when the layer is too large to broadcast.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import planar
from tripscope.functions.geometry import TOLERANCE, bbox, edges, on_boundary, path_crossings, polygon_area
from tripscope.functions.planar import relate, segments_cross

DEFAULT_CELL = 0.01
# Largest cell index, in rows times edges, that is broadcast to every task.
BROADCAST_EDGE_LIMIT = 2_000_000


def with_area(features: DataFrame) -> DataFrame:
    """Add the planar ``area`` of each feature's geometry."""
    return features.withColumn("area", polygon_area(F.col("geometry")))


def rank_features(features: DataFrame, code: Column) -> DataFrame:
    """Add ``priority``: 1-based rank by code, then larger area, then feature_no.

    The window has no partition key: it ranks a shape layer (tens to
    thousands of features), never trips.
    """
    ranked = with_area(features).withColumn("_code", code)
    order = Window.orderBy(F.col("_code").asc_nulls_last(), F.col("area").desc(), F.col("feature_no").asc())
    return ranked.withColumn("priority", F.row_number().over(order).cast("int")).drop("_code")


#: Where in its cell the reference point lies: off any regular grid that shapes may follow.
_AT_X, _AT_Y = 0.381966011, 0.618033989


def cell_index(features: DataFrame, label: Column, cell: float = DEFAULT_CELL,
               tol: float = TOLERANCE) -> DataFrame:
    """``(cx, cy, candidates)`` for every grid cell that some polygon reaches.

    ``features`` needs ``priority`` and ``geometry``; ``candidates`` is the
    priority-sorted array of (priority, label, inside, edges): whether the
    cell's reference point lies in the polygon, and the edges that touch the
    cell.  Cells wholly inside a polygon have no edges, and so cost no test.
    """
    # Only areas can contain a point: points and lines in the layer are skipped.
    areal = features.where(F.col("geometry.type").isin("Polygon", "MultiPolygon"))
    e = areal.select("priority", label.alias("label"), F.explode(edges(F.col("geometry"))).alias("e")).select("priority", "label", "e", "e.*")
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    e = e.withColumn("cy", F.explode(F.sequence(F.floor((low - tol) / cell), F.floor((high + tol) / cell))))

    def x_at(y: Column) -> Column:
        return F.when(high > low, F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))

    # the part of the edge in this row of cells, and where it passes the row's reference line
    ends = [x_at(F.greatest(low, F.col("cy") * cell - tol)), x_at(F.least(high, (F.col("cy") + 1) * cell + tol))]
    ends = [F.coalesce(x, F.col(c)) for x, c in zip(ends, ("x1", "x2"))]
    line = (F.col("cy") + _AT_Y) * cell
    passed = F.when((F.col("y1") > line) != (F.col("y2") > line), x_at(line) / cell)
    e = e.withColumn("_x", passed).withColumn("cx", F.explode(F.sequence(
        F.floor((F.least(*ends) - tol) / cell), F.floor((F.greatest(*ends) + tol) / cell))))
    here = F.floor("_x") == F.col("cx")
    cells = e.groupBy("priority", "label", "cy", "cx").agg(
        F.collect_list("e").alias("edges"), F.count_if(here).alias("_all"), F.count_if(here & (F.col("_x") < F.col("cx") + _AT_X)).alias("_left"))
    row = Window.partitionBy("priority", "cy").orderBy("cx")
    cells = cells.withColumns({"_after": F.sum("_all").over(row), "_next": F.lead("cx").over(row)})
    touched = cells.select("cx", "cy", "priority", "label", ((F.col("_after") - F.col("_all") + F.col("_left")) % 2 == 1).alias("inside"), "edges")
    whole = cells.where("_after % 2 = 1 and _next > cx + 1").select(
        F.explode(F.sequence(F.col("cx") + 1, F.col("_next") - 1)).alias("cx"), "cy", "priority", "label",
        F.lit(True).alias("inside"), F.slice("edges", 1, 0).alias("edges"))
    return touched.unionByName(whole).groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list(F.struct("priority", "label", "inside", "edges"))).alias("candidates"))


def index_size_bound(features: DataFrame, cell: float = DEFAULT_CELL, tol: float = TOLERANCE) -> int:
    """An upper bound on the cell index size, in candidate entries plus edges.

    Each feature enters at most every cell of its box, and each edge the cells
    along it; the bound is computed from the shape layer alone, in one
    small aggregation, before the index itself is built.
    """
    box = bbox(F.col("geometry"))
    cells = ((F.floor((box["xmax"] + tol) / cell) - F.floor((box["xmin"] - tol) / cell) + 1)
             * (F.floor((box["ymax"] + tol) / cell) - F.floor((box["ymin"] - tol) / cell) + 1))
    along = F.aggregate(edges(F.col("geometry")), F.lit(0.0), lambda n, e: n + 5 + (
        F.abs(e["x2"] - e["x1"]) + F.abs(e["y2"] - e["y1"])) / cell)
    return int(features.agg(F.sum(cells + along)).first()[0] or 0)


def locate_points(points: DataFrame, x: str, y: str, features: DataFrame, label: Column,
                  out: str = "label", default: str | None = "NA", cell: float = DEFAULT_CELL,
                  tol: float = TOLERANCE) -> DataFrame:
    """Left point-in-polygon join: ``out`` is the label of the first feature
    (lowest ``priority``) whose interior holds (x, y), else ``default``.

    Boundary points (within ``tol``) and points in holes are not contained.
    The row count is unchanged.
    """
    fits = index_size_bound(features, cell, tol) <= BROADCAST_EDGE_LIMIT
    index = cell_index(features, label, cell, tol)
    if fits:
        index = F.broadcast(index)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumns({"_cx": F.floor(px / cell), "_cy": F.floor(py / cell)})
    joined = keyed.join(index, (F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy")), "left")
    reference = (F.col("cx") + _AT_X) * cell, (F.col("cy") + _AT_Y) * cell

    def holds(c: Column) -> Column:
        inside = c["inside"] != (path_crossings(c["edges"], *reference, px, py) % 2 == 1)
        return inside & ~on_boundary(c["edges"], px, py, tol)

    hit = F.try_element_at(F.filter("candidates", holds), F.lit(1))
    label_or_default = hit["label"] if default is None else F.coalesce(hit["label"], F.lit(default))
    return joined.withColumn(out, label_or_default).drop("_cx", "_cy", "cx", "cy", "candidates")


# ---------------------------------------------------------------------------
# Shape-to-shape joins

RELATION = ["meets", "interiors", "a_outside", "b_outside", "shared", "shared_length", "distance"]
RELATION_TYPE = f"struct<{', '.join(f'{c}:boolean' for c in RELATION[:5])}, shared_length:double, distance:double>"


_POINTS = ("Point", "MultiPoint")
_LINES = ("LineString", "MultiLineString")


def _flat_edges(geometry: Column) -> Column:
    points = F.flatten(F.transform(F.flatten(F.flatten(geometry["parts"])), lambda p: F.array(p[0], p[1], p[0], p[1])))
    return F.when(geometry["type"].isin(*_POINTS), points).otherwise(F.flatten(F.transform(edges(geometry), lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"]))))


def shapes(features: DataFrame, *keep: str) -> DataFrame:
    """Feature rows reduced to ``keep`` columns, ``type``, ``srid``, flat ``edges`` and ``box``."""
    return features.select(*keep, F.col("geometry.type").alias("type"), F.col("geometry.srid").alias("srid"),
                           _flat_edges(F.col("geometry")).alias("edges"), bbox(F.col("geometry")).alias("box"))


def check_same_system(*layers: DataFrame) -> None:
    """Fails unless all shapes of the layers (``shapes()`` tables) are in one coordinate system."""
    systems = reduce(DataFrame.union, [x.select("srid") for x in layers]).distinct().limit(2).collect()
    if len(systems) > 1:
        raise ValueError(f"shapes in different coordinate systems: {', '.join(str(r.srid) for r in systems)}")


def _cells(df: DataFrame, prefix: str, cell: float, grow: float) -> DataFrame:
    box = F.col(f"{prefix}box")
    xs = F.sequence(F.floor((box["xmin"] - grow) / cell), F.floor((box["xmax"] + grow) / cell))
    ys = F.sequence(F.floor((box["ymin"] - grow) / cell), F.floor((box["ymax"] + grow) / cell))
    return (df.withColumn("cx", F.explode(xs)).withColumn("cy", F.explode(ys)))


def candidate_pairs(left: DataFrame, right: DataFrame, cell: float = 0.02, within: float = 0.0,
                    tol: float = TOLERANCE) -> DataFrame:
    """Pairs of shapes whose boxes, grown by ``within`` + tolerance, overlap.

    Both sides are cut into grid cells and equi-joined on the cell, so no
    pair is formed between shapes that are far apart.  A pair is kept only
    in the one cell holding the lower-left corner of the two boxes'
    overlap, so it appears once without a ``distinct``.  Columns of
    ``left`` get the prefix ``a_`` and those of ``right`` ``b_``.
    """
    grow = within + tol
    a = left.select(*[F.col(c).alias("a_" + c) for c in left.columns])
    b = right.select(*[F.col(c).alias("b_" + c) for c in right.columns])
    pairs = _cells(a, "a_", cell, grow).join(_cells(b, "b_", cell, 0.0), ["cx", "cy"])
    ab, bb = F.col("a_box"), F.col("b_box")
    overlap = ((ab["xmin"] - grow <= bb["xmax"]) & (bb["xmin"] <= ab["xmax"] + grow)
               & (ab["ymin"] - grow <= bb["ymax"]) & (bb["ymin"] <= ab["ymax"] + grow))
    corner_x = F.floor(F.greatest(ab["xmin"] - grow, bb["xmin"]) / cell)
    corner_y = F.floor(F.greatest(ab["ymin"] - grow, bb["ymin"]) / cell)
    return pairs.where(overlap & (F.col("cx") == corner_x) & (F.col("cy") == corner_y)).drop("cx", "cy")


def ship_by_value() -> None:
    """Serialise this module's task code, and the planar helpers, by value,
    so executors run it without the library being installed there."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(planar)


def _relate_edges(a, b, a_dim, b_dim):
    return pd.DataFrame([relate(*row) for row in zip(a, b, a_dim, b_dim)], columns=RELATION)


_relate_edges.__annotations__ = {"a": pd.Series, "b": pd.Series, "a_dim": pd.Series, "b_dim": pd.Series, "return": pd.DataFrame}


def relate_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``rel``, the exact relation of each candidate pair's shapes.

    ``rel.meets``: the closed shapes share a point; ``rel.interiors``: the
    interiors share a point; ``rel.a_outside`` / ``rel.b_outside``: that
    side's interior reaches the other's exterior (holes are exterior);
    ``rel.shared``: the interiors share a piece of both shapes' dimension;
    ``rel.shared_length``: length of edges in common; ``rel.distance``.
    """
    # Candidate pairs are small but each costs real work: use all task slots.
    slots = pairs.sparkSession.sparkContext.defaultParallelism
    ship_by_value()
    rel = F.pandas_udf(_relate_edges, RELATION_TYPE)("a_edges", "b_edges", _dimension("a_type"), _dimension("b_type"))
    return pairs.repartition(slots).withColumn("rel", rel)


def relation_name(rel: Column) -> Column:
    """The first of disjoint, touches, within, contains, overlaps and crosses that holds for side a and side b."""
    return (F.when(~rel["meets"], "disjoint").when(~rel["interiors"], "touches").when(~rel["a_outside"], "within")
            .when(~rel["b_outside"], "contains").when(rel["shared"], "overlaps").otherwise("crosses"))


def within_pairs(rel: Column) -> Column:
    """Side a lies within side b (and their interiors meet)."""
    return rel["interiors"] & ~rel["a_outside"]


def overlap_pairs(rel: Column) -> Column:
    return rel["interiors"] & rel["a_outside"] & rel["b_outside"]


def touch_pairs(rel: Column) -> Column:
    return rel["meets"] & ~rel["interiors"]


PREDICATES = ("intersects", "contains", "within", "overlaps", "touches", "distance", "crosses")


def _dimension(kind: str) -> Column:
    return F.when(F.col(kind).isin(*_POINTS), 0).when(F.col(kind).isin(*_LINES), 1).otherwise(2)


def spatial_join(left: DataFrame, right: DataFrame, predicate: str, max_distance: float = 0.0,
                 cell: float = 0.02) -> DataFrame:
    """Pairs of shapes (``shapes()`` tables) satisfying ``predicate``.

    ``contains``: right lies in left and the interiors meet; ``within``: left
    lies in right; ``overlaps``: two areas, two lines or two sets of points
    share interior and each has interior outside the other; ``touches``: they meet but the interiors do not;
    ``intersects``: they share a point; ``distance``: within
    ``max_distance``, with the distance; ``crosses``: a line runs both
    inside and outside a polygon, or two lines meet in isolated points that
    end neither of them.
    Columns are prefixed ``a_`` (left) and ``b_`` (right), plus ``rel``.  Layers in
    different coordinate systems are refused.  Shapes disjoint from a whole layer are
    ``left.join(spatial_join(left, right, "intersects"), ..., "left_anti")``.
    """
    if predicate not in PREDICATES:
        raise ValueError(f"predicate must be one of {PREDICATES}")
    check_same_system(left, right)
    within = max_distance if predicate == "distance" else 0.0
    candidates = candidate_pairs(left, right, cell=cell, within=within)
    pairs = relate_pairs(candidates)
    rel = F.col("rel")
    keep = {
        "intersects": rel["meets"],
        "contains": rel["interiors"] & ~rel["b_outside"],
        "within": within_pairs(rel),
        "overlaps": overlap_pairs(rel) & rel["shared"],
        "crosses": overlap_pairs(rel) & ~rel["shared"] & (_dimension("a_type") > 0) & (_dimension("b_type") > 0),
        "touches": touch_pairs(rel),
        "distance": rel["distance"] <= max_distance,
    }[predicate]
    return pairs.where(keep)


# ---------------------------------------------------------------------------
# Lines against a polygon layer

BROADCAST_SHAPE_EDGE_LIMIT = 1_000_000


def _layer_edges(layer: DataFrame) -> int:
    return int(layer.agg(F.sum(F.size("edges"))).first()[0] or 0) // 4


def _broadcast_layer(layer: DataFrame, key: str):
    """The layer's (key, edges, box) as a broadcast variable: sent once per
    executor, not with every task.  Only called under the edge limit."""
    rows = layer.select(key, "edges", "box").collect()
    shapes_ = [(r[key], planar.as_edges(r["edges"]),
                (r["box"]["xmin"], r["box"]["ymin"], r["box"]["xmax"], r["box"]["ymax"])) for r in rows]
    return layer.sparkSession.sparkContext.broadcast(shapes_)


def _crossing_batches(layer_bc, ids, coords, tol, pairs):
    x1, y1, x2, y2 = coords

    def run(batches):
        shapes_ = layer_bc.value
        for pdf in batches:
            segs = pdf[[x1, y1, x2, y2]].to_numpy(dtype=float)
            lo_x, hi_x = np.minimum(segs[:, 0], segs[:, 2]), np.maximum(segs[:, 0], segs[:, 2])
            lo_y, hi_y = np.minimum(segs[:, 1], segs[:, 3]), np.maximum(segs[:, 1], segs[:, 3])
            out = []
            for k, e, (bx0, by0, bx1, by1) in shapes_:
                near = np.nonzero((lo_x <= bx1 + tol) & (hi_x >= bx0 - tol)
                                  & (lo_y <= by1 + tol) & (hi_y >= by0 - tol))[0]
                if len(near) == 0:
                    continue
                hit = near[segments_cross(segs[near], e, tol)]
                if pairs:
                    part = pdf.iloc[hit][ids].copy()
                    part["_key"] = k
                    out.append(part)
                elif len(hit):
                    out.append(pd.DataFrame({"_key": [k], "n": pd.array([len(hit)], dtype="int64")}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def _segment_cross_flags(x1, y1, x2, y2, e):
    flags = [bool(segments_cross(np.array([[a, b, c, d]], float), planar.as_edges(edges))[0])
             for a, b, c, d, edges in zip(x1, y1, x2, y2, e)]
    return pd.Series(flags, dtype=bool)


_segment_cross_flags.__annotations__ = {"x1": pd.Series, "y1": pd.Series, "x2": pd.Series, "y2": pd.Series,
                                        "e": pd.Series, "return": pd.Series}


def _crossing_candidates(segments: DataFrame, layer: DataFrame, key: str, coords, cell: float,
                         tol: float) -> DataFrame:
    """(segment, shape) pairs whose boxes meet, from a grid-cell equi-join.

    Segment boxes are clipped to the layer's extent first, so a segment
    reaching far outside the mapped area enters only the cells it can share
    with a shape.  Each pair is kept in the one cell holding the lower-left
    corner of the two boxes' overlap.
    """
    x1, y1, x2, y2 = coords
    ext = layer.agg(F.min("box.xmin").alias("x0"), F.min("box.ymin").alias("y0"),
                    F.max("box.xmax").alias("x1"), F.max("box.ymax").alias("y1")).first()
    seg_box = F.struct(F.least(x1, x2).alias("xmin"), F.least(y1, y2).alias("ymin"),
                       F.greatest(x1, x2).alias("xmax"), F.greatest(y1, y2).alias("ymax"))
    segs = segments.withColumn("a_box", seg_box).where(
        (F.col("a_box.xmax") >= ext["x0"] - tol) & (F.col("a_box.xmin") <= ext["x1"] + tol)
        & (F.col("a_box.ymax") >= ext["y0"] - tol) & (F.col("a_box.ymin") <= ext["y1"] + tol))
    clipped = F.struct(F.greatest(F.col("a_box.xmin"), F.lit(ext["x0"] - tol)).alias("xmin"),
                       F.greatest(F.col("a_box.ymin"), F.lit(ext["y0"] - tol)).alias("ymin"),
                       F.least(F.col("a_box.xmax"), F.lit(ext["x1"] + tol)).alias("xmax"),
                       F.least(F.col("a_box.ymax"), F.lit(ext["y1"] + tol)).alias("ymax"))
    segs = _cells(segs.withColumn("a_box", clipped), "a_", cell, tol)
    shapes_ = layer.select(F.col(key).alias("b_key"), F.col("edges").alias("b_edges"), F.col("box").alias("b_box"))
    pairs = segs.join(_cells(shapes_, "b_", cell, 0.0), ["cx", "cy"])
    ab, bb = F.col("a_box"), F.col("b_box")
    overlap = ((ab["xmin"] <= bb["xmax"] + tol) & (bb["xmin"] - tol <= ab["xmax"])
               & (ab["ymin"] <= bb["ymax"] + tol) & (bb["ymin"] - tol <= ab["ymax"]))
    corner_x = F.floor(F.greatest(ab["xmin"], bb["xmin"] - tol) / cell)
    corner_y = F.floor(F.greatest(ab["ymin"], bb["ymin"] - tol) / cell)
    return pairs.where(overlap & (F.col("cx") == corner_x) & (F.col("cy") == corner_y)).drop("cx", "cy", "a_box")


def _crossing_pairs_by_join(segments: DataFrame, ids: list[str], layer: DataFrame, key: str,
                            coords, cell: float, tol: float) -> DataFrame:
    ship_by_value()
    flag = F.pandas_udf(_segment_cross_flags, "boolean")
    cands = _crossing_candidates(segments.select(*ids, *coords), layer, key, coords, cell, tol)
    return (cands.where(flag(*[F.col(c) for c in coords], F.col("b_edges")))
            .select(*ids, F.col("b_key").alias(key)))


def crossing_counts(segments: DataFrame, layer: DataFrame, key: str,
                    x1="pickup_x", y1="pickup_y", x2="dropoff_x", y2="dropoff_y",
                    tol: float = TOLERANCE, cell: float = 0.05) -> DataFrame:
    """Per layer shape ``key``: how many segments cross its boundary.

    A segment crosses a shape when its interior meets both the shape's
    interior and its exterior.  The layer (``key``, flat ``edges``, ``box``)
    is measured first.  Under the edge limit it is broadcast once per
    executor and the segments never move: each task tests its Arrow batches
    against every shape whose box meets a segment's box and emits one
    partial count per shape, which a small aggregation sums.  Above the limit
    candidate (segment, shape) pairs come from a grid-cell join and each is
    tested on its own.
    """
    coords = (x1, y1, x2, y2)
    if _layer_edges(layer) > BROADCAST_SHAPE_EDGE_LIMIT:
        pairs = _crossing_pairs_by_join(segments, [], layer, key, coords, cell, tol)
        return pairs.groupBy(key).agg(F.count(F.lit(1)).alias("crossings"))
    layer_bc = _broadcast_layer(layer, key)
    ship_by_value()
    key_type = layer.schema[key].dataType.simpleString()
    run = _crossing_batches(layer_bc, [], coords, tol, pairs=False)
    partial = segments.select(*coords).mapInPandas(run, f"_key {key_type}, n long")
    return partial.groupBy(F.col("_key").alias(key)).agg(F.sum("n").alias("crossings"))


def crossing_pairs(segments: DataFrame, ids: list[str], layer: DataFrame, key: str,
                   x1="pickup_x", y1="pickup_y", x2="dropoff_x", y2="dropoff_y",
                   tol: float = TOLERANCE, cell: float = 0.05) -> DataFrame:
    """One row per (segment, shape) where the segment crosses the shape: the
    segment's ``ids`` columns and the shape's ``key``.  Same strategy as
    ``crossing_counts``."""
    coords = (x1, y1, x2, y2)
    if _layer_edges(layer) > BROADCAST_SHAPE_EDGE_LIMIT:
        return _crossing_pairs_by_join(segments, ids, layer, key, coords, cell, tol)
    layer_bc = _broadcast_layer(layer, key)
    ship_by_value()
    key_type = layer.schema[key].dataType.simpleString()
    id_schema = ", ".join(f"`{c}` {segments.schema[c].dataType.simpleString()}" for c in ids)
    run = _crossing_batches(layer_bc, ids, coords, tol, pairs=True)
    out = segments.select(*ids, *coords).mapInPandas(run, f"{id_schema}, _key {key_type}")
    return out.withColumnRenamed("_key", key)
