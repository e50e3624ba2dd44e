"""Planar geometry as native column expressions over the geometry struct.

Coordinates are treated as plane coordinates (no reprojection).  The
expressions use Spark's higher-order array functions, so they run in the
JVM next to the data with no Python round trip.

Boundary rule: a point within ``TOLERANCE`` of an edge or vertex is on the
boundary, and the boundary belongs to neither the interior nor the exterior.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a ring, closed or not.

    Vertices are taken relative to the first one to limit cancellation, and
    the wrap-around term makes a repeated closing vertex irrelevant.
    """
    n = F.size(ring)
    x0, y0 = ring[0][0], ring[0][1]

    def term(acc: Column, i: Column) -> Column:
        a, b = ring[i], ring[(i + 1) % n]
        return acc + (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)

    return F.when(n < 3, F.lit(0.0)).otherwise(
        F.abs(F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)) / 2)


def polygon_area(geometry: Column) -> Column:
    """Planar area: each part's outer ring minus its holes, summed over parts.

    Points and lines have area 0.
    """
    def part_area(part: Column) -> Column:
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + ring_area(r))
        return ring_area(part[0]) - holes

    areal = geometry["type"].isin("Polygon", "MultiPolygon")
    return F.when(areal, F.aggregate(geometry["parts"], F.lit(0.0),
                                     lambda acc, p: acc + part_area(p))).otherwise(F.lit(0.0))


def edges(geometry: Column) -> Column:
    """All ring edges as ``array<struct<x1, y1, x2, y2>>``, zero-length edges dropped.

    An unclosed ring of a polygon is closed implicitly; a line is not.
    """
    closed = geometry["type"].isin("Polygon", "MultiPolygon")

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.slice(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            ring[i][0].alias("x1"), ring[i][1].alias("y1"),
            ring[(i + 1) % n][0].alias("x2"), ring[(i + 1) % n][1].alias("y2"))), 1, F.when(closed, n).otherwise(n - 1))

    all_edges = F.flatten(F.flatten(F.transform(geometry["parts"],
                                                lambda part: F.transform(part, ring_edges))))
    return F.filter(all_edges, lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))


def bbox(geometry: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` of every vertex."""
    pts = F.flatten(F.flatten(geometry["parts"]))
    xs, ys = F.transform(pts, lambda p: p[0]), F.transform(pts, lambda p: p[1])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def _near_edge(e: Column, x: Column, y: Column, tol: float) -> Column:
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                                       ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / (dx * dx + dy * dy)))
    px, py = e["x1"] + t * dx, e["y1"] + t * dy
    return (x - px) * (x - px) + (y - py) * (y - py) <= F.lit(tol * tol)


def on_boundary(edge_list: Column, x: Column, y: Column, tol: float = TOLERANCE) -> Column:
    """True when the point lies within ``tol`` of any edge."""
    return F.exists(edge_list, lambda e: _near_edge(e, x, y, tol))


def path_crossings(edge_list: Column, x0: Column, y0: Column, x: Column, y: Column) -> Column:
    """Number of edges passed on the way from (x0, y0) up or down to height y, and from there across to (x, y).

    An end that lies level with the way counts as below or left of it, so a
    vertex is passed once.
    """
    def hit(e: Column) -> Column:
        y_at = e["y1"] + (x0 - e["x1"]) * (e["y2"] - e["y1"]) / (e["x2"] - e["x1"])
        x_at = e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        up = F.when((e["x1"] > x0) != (e["x2"] > x0), ((y_at > y0) != (y_at > y)).cast("int")).otherwise(0)
        across = F.when((e["y1"] > y) != (e["y2"] > y), ((x_at > x0) != (x_at > x)).cast("int")).otherwise(0)
        return up + across

    return F.aggregate(edge_list, F.lit(0), lambda n, e: n + hit(e))
