"""Exact planar relations between shapes, for use inside Arrow-batched UDFs.

Shapes arrive as flat edge arrays ``[x1, y1, x2, y2, ...]``.  Each shape's
edges are split where they meet the other shape's boundary, and every piece
is classified by its midpoint as inside, on the boundary of, or outside the
other shape.  Pieces lying on the other boundary are further classified by
the side where their own shape's interior lies.  From these few facts follow
all the relations the spatial joins need (meets, interiors intersect,
interior reaches the other's exterior, shared boundary length, distance).

Shapes have a dimension: 0 for points, 1 for lines and 2 for areas.  A line's
interior is all but its ends, a point is its own interior.  A point within
``TOLERANCE`` of an edge counts as on it.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-9
INSIDE, BOUNDARY, OUTSIDE = 1, 0, -1
#: Neighbouring edges or points of a shape that are compared at once, with those edges of the other that can matter.
BLOCK = 256


def _blocks(n: int) -> list[slice]:
    return [slice(k, k + BLOCK) for k in range(0, n, BLOCK)]


def _boxes(e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower left and upper right corner of each edge's box."""
    return np.minimum(e[:, :2], e[:, 2:]), np.maximum(e[:, :2], e[:, 2:])


def _near(points: np.ndarray, e: np.ndarray, far: float) -> np.ndarray:
    """The edges whose boxes come as near as ``far`` to the box of the points."""
    low, high = _boxes(e)
    gap = np.maximum(0, np.maximum(low - points.max(0), points.min(0) - high))
    return e[np.hypot(*gap.T) <= far]


def as_edges(flat) -> np.ndarray:
    e = np.asarray(flat, dtype=float).reshape(-1, 4)
    return e[(e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])]


def point_segment_d2(px, py, e: np.ndarray) -> np.ndarray:
    """Squared distances, shape (points, edges)."""
    px, py = np.asarray(px, float)[:, None], np.asarray(py, float)[:, None]
    x1, y1, x2, y2 = (e[:, i][None, :] for i in range(4))
    dx, dy = x2 - x1, y2 - y1
    t = np.clip(((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy), 0.0, 1.0)
    qx, qy = x1 + t * dx - px, y1 + t * dy - py
    return qx * qx + qy * qy


def locate(px, py, e: np.ndarray, tol: float = TOLERANCE) -> np.ndarray:
    """INSIDE, BOUNDARY or OUTSIDE for each point against a shape's edges."""
    px, py = np.asarray(px, float), np.asarray(py, float)
    if len(e) == 0:
        return np.full(px.shape, OUTSIDE)
    return np.concatenate([np.zeros(0, int), *(_locate(np.column_stack([px[k], py[k]]), e, tol) for k in _blocks(len(px)))])


def _locate(points: np.ndarray, e: np.ndarray, tol: float) -> np.ndarray:
    near = _near(points, e, 2 * tol)
    on = (point_segment_d2(*points.T, near) <= tol * tol).any(axis=1)
    low, high = _boxes(e)
    e = e[(low[:, 1] <= points[:, 1].max()) & (high[:, 1] >= points[:, 1].min()) & (high[:, 0] >= points[:, 0].min())]
    x1, y1, x2, y2 = (e[:, i][None, :] for i in range(4))
    X, Y = points[:, :1], points[:, 1:]
    spans = (y1 > Y) != (y2 > Y)
    safe = np.where(y2 != y1, y2 - y1, 1.0)
    x_at = x1 + (Y - y1) * (x2 - x1) / safe
    odd = (np.count_nonzero(spans & (X < x_at), axis=1) % 2) == 1
    return np.where(on, BOUNDARY, np.where(odd, INSIDE, OUTSIDE))


def _split_points(own: np.ndarray, other: np.ndarray, tol: float) -> np.ndarray:
    """Parameters along each edge of ``own`` where it meets ``other``'s boundary.

    Shape (edges, 2 + 3 * other edges), NaN where there is no meeting; the
    columns hold the two ends, proper crossings and the projections of the
    other shape's vertices lying within ``tol`` of the edge.
    """
    p, r = own[:, None, :2], (own[:, 2:] - own[:, :2])[:, None, :]
    ends = np.tile([0.0, 1.0], (len(own), 1))
    if len(other) == 0:
        return ends
    q, s = other[None, :, :2], (other[:, 2:] - other[:, :2])[None, :, :]
    denom = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[..., 0] * s[..., 1] - qp[..., 1] * s[..., 0]) / denom
        u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / denom
    t = np.where((denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1), t, np.nan)
    verts = np.vstack([other[:, :2], other[:, 2:]])[None, :, :]
    rr = r[..., 0] ** 2 + r[..., 1] ** 2
    vp = verts - p
    tv = (vp[..., 0] * r[..., 0] + vp[..., 1] * r[..., 1]) / rr
    dx = p[..., 0] + np.clip(tv, 0, 1) * r[..., 0] - verts[..., 0]
    dy = p[..., 1] + np.clip(tv, 0, 1) * r[..., 1] - verts[..., 1]
    tv = np.where((tv > 0) & (tv < 1) & (dx * dx + dy * dy <= tol * tol), tv, np.nan)
    return np.concatenate([ends, t, tv], axis=1)


def pieces(own: np.ndarray, other: np.ndarray, tol: float = TOLERANCE):
    """``own``'s edges cut where they meet ``other``'s: the edge, middle and length of each piece."""
    found = [(np.zeros(0, int), np.zeros((0, 2)), np.zeros(0))]
    for part in _blocks(len(own)):
        ts = np.sort(_split_points(own[part], _near(own[part].reshape(-1, 2), other, 2 * tol), tol), axis=1)
        d = own[part, 2:] - own[part, :2]
        size = np.diff(ts, axis=1) * np.hypot(d[:, 0], d[:, 1])[:, None]
        rows, cols = np.nonzero(~np.isnan(size) & (size > tol))
        middle = (ts[rows, cols] + ts[rows, cols + 1]) / 2
        found.append((rows + part.start, own[part][rows, :2] + d[rows] * middle[:, None], size[rows, cols]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _own_side(own: np.ndarray, edge: np.ndarray, middle: np.ndarray, size: np.ndarray, other: np.ndarray, tol: float) -> np.ndarray:
    """Where in area ``other`` the interior of area ``own`` lies, just beside pieces of its boundary."""
    d = own[edge, 2:] - own[edge, :2]
    normal = np.column_stack([-d[:, 1], d[:, 0]]) / np.hypot(d[:, 0], d[:, 1])[:, None]
    off = np.maximum(np.minimum(1e-7, size / 4), 2 * tol)[:, None] * normal
    left, right = middle + off, middle - off
    left_in, right_in = (locate(*x.T, own, tol) == INSIDE for x in (left, right))
    side = locate(*np.where(left_in[:, None], left, right).T, other, tol)
    return np.where(left_in | right_in, side, BOUNDARY)


def _nearest(points: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Distance of each point from the nearest edge."""
    found = [np.zeros(0)]
    for part in _blocks(len(points)):
        p = points[part]
        # no point of the block is farther from an edge than this
        reach = np.sqrt(point_segment_d2(*p[:1].T, e).min()) + np.hypot(*np.ptp(p, axis=0))
        found.append(np.sqrt(point_segment_d2(*p.T, _near(p, e, reach * (1 + 1e-9))).min(1)))
    return np.concatenate(found)


def segment_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Smallest distance between two edge sets (0 when any edges cross)."""
    if len(a) == 0 or len(b) == 0:
        return float("inf")
    for part in _blocks(len(a)):
        if not np.isnan(_split_points(a[part], _near(a[part].reshape(-1, 2), b, 0.0), 0.0)[:, 2:]).all():
            return 0.0
    return float(min(_nearest(x, e).min() for x, e in ((a[:, :2], b), (a[:, 2:], b), (b[:, :2], a), (b[:, 2:], a))))


def line_ends(e: np.ndarray) -> np.ndarray:
    """The points where a line ends; a closed line has none."""
    points, times = np.unique(np.vstack([e[:, :2], e[:, 2:]]), axis=0, return_counts=True)
    return points[times % 2 == 1]


def _apart(points: np.ndarray, others: np.ndarray, tol: float) -> np.ndarray:
    return (np.hypot(*(points[:, None] - others[None]).transpose(2, 0, 1)) > tol).all(1)


def _relate_points(points: np.ndarray, other_flat, dim: int, tol: float) -> dict:
    if dim == 0:
        others = np.asarray(other_flat, dtype=float).reshape(-1, 4)[:, :2]
        far = np.hypot(*(points[:, None] - others[None]).transpose(2, 0, 1))
        inside = met = far.min(1) <= tol
        rest, distance = bool((far.min(0) > tol).any()), float(far.min())
    else:
        e = as_edges(other_flat)
        distance, rest = float(_nearest(points, e).min()), True
        loc = locate(*points.T, e, tol)
        met = loc != OUTSIDE if dim == 2 else loc == BOUNDARY
        inside = loc == INSIDE if dim == 2 else met & _apart(points, line_ends(e), tol)
    return {"meets": bool(met.any()), "interiors": bool(inside.any()), "a_outside": bool((~met).any()), "b_outside": rest,
            "shared": dim == 0 and bool(inside.any()), "shared_length": 0.0, "distance": 0.0 if met.any() else distance}


def _swapped(rel: dict) -> dict:
    return rel | {"a_outside": rel["b_outside"], "b_outside": rel["a_outside"]}


def relate(a_flat, b_flat, a_dim: int = 2, b_dim: int = 2, tol: float = TOLERANCE) -> dict:
    """How two shapes relate, each given as flat edges (points as edges without length) and its dimension.

    meets: they share a point; interiors: their interiors do; shared: these
    have a piece of both shapes' dimension in common; a_outside, b_outside: a
    part of that shape lies outside the other; shared_length: of edges in
    common; distance: 0 if they meet.
    """
    if a_dim == 0:
        return _relate_points(np.asarray(a_flat, dtype=float).reshape(-1, 4)[:, :2], b_flat, b_dim, tol)
    if a_dim > b_dim:
        return _swapped(relate(b_flat, a_flat, b_dim, a_dim, tol))
    a, b = as_edges(a_flat), as_edges(b_flat)
    edge, middle, size = pieces(a, b, tol)
    loc, distance = locate(*middle.T, b, tol), segment_distance(a, b)
    if a_dim == 1:
        on = loc == BOUNDARY
        if b_dim == 2:
            shared, interiors, outside, rest = False, loc == INSIDE, loc == OUTSIDE, True
        else:
            shared, outside = bool(on.any()), ~on
            rest = (locate(*pieces(b, a, tol)[1].T, a, tol) != BOUNDARY).any()
            interiors = on if shared else _crossing_points(a, b, tol)
        interiors, outside = bool(interiors.any()), bool(outside.any())
        meets = bool(distance <= tol or interiors)
    else:
        other_edge, other_middle, other_size = pieces(b, a, tol)
        other_loc = locate(*other_middle.T, a, tol)
        side, other_side = (_own_side(x, e[l == BOUNDARY], m[l == BOUNDARY], n[l == BOUNDARY], y, tol) for x, y, e, m, n, l in (
            (a, b, edge, middle, size, loc), (b, a, other_edge, other_middle, other_size, other_loc)))
        a_in, b_in = (loc == INSIDE).any(), (other_loc == INSIDE).any()
        interiors = shared = bool(a_in or b_in or (side == INSIDE).any() or (other_side == INSIDE).any())
        outside = bool((loc == OUTSIDE).any() or (side == OUTSIDE).any() or b_in)
        rest = (other_loc == OUTSIDE).any() or (other_side == OUTSIDE).any() or a_in
        meets = bool(distance <= tol or interiors)
    return {"meets": meets, "interiors": interiors, "a_outside": outside, "b_outside": bool(rest), "shared": shared,
            "shared_length": float(size[loc == BOUNDARY].sum()), "distance": 0.0 if meets else distance}


def _crossing_points(a: np.ndarray, b: np.ndarray, tol: float) -> np.ndarray:
    """Marks the meeting points of two lines that are an end of neither."""
    ends, found = np.vstack([line_ends(a), line_ends(b)]), [np.zeros(0, bool)]
    for part in _blocks(len(a)):
        ts = _split_points(a[part], _near(a[part].reshape(-1, 2), b, 2 * tol), tol)
        rows, cols = np.nonzero(~np.isnan(ts))
        points = a[part][rows, :2] + (a[part, 2:] - a[part, :2])[rows] * ts[rows, cols][:, None]
        found.append((_nearest(points, b) <= tol) & _apart(points, ends, tol))
    return np.concatenate(found)


def segments_cross(segs: np.ndarray, e: np.ndarray, tol: float = TOLERANCE, chunk: int = 512) -> np.ndarray:
    """For each segment (x1, y1, x2, y2): does its interior meet both the
    interior and the exterior of the shape with edges ``e``?"""
    out = np.zeros(len(segs), dtype=bool)
    if len(e) == 0 or len(segs) == 0:
        return out
    verts = np.vstack([e[:, :2], e[:, 2:]])
    for lo in range(0, len(segs), chunk):
        s = segs[lo:lo + chunk]
        p, r = s[:, None, :2], (s[:, 2:] - s[:, :2])[:, None, :]
        length = np.hypot(r[:, 0, 0], r[:, 0, 1])
        q, w = e[None, :, :2], (e[:, 2:] - e[:, :2])[None, :, :]
        denom = r[..., 0] * w[..., 1] - r[..., 1] * w[..., 0]
        qp = q - p
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (qp[..., 0] * w[..., 1] - qp[..., 1] * w[..., 0]) / denom
            u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / denom
            t = np.where((denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1), t, np.nan)
            rr = (r[..., 0] ** 2 + r[..., 1] ** 2)
            vp = verts[None, :, :] - p
            tv = (vp[..., 0] * r[..., 0] + vp[..., 1] * r[..., 1]) / rr
            vx = p[..., 0] + np.clip(tv, 0, 1) * r[..., 0] - verts[None, :, 0]
            vy = p[..., 1] + np.clip(tv, 0, 1) * r[..., 1] - verts[None, :, 1]
            tv = np.where((tv > 0) & (tv < 1) & (vx * vx + vy * vy <= tol * tol), tv, np.nan)
        ends = np.column_stack([np.zeros(len(s)), np.ones(len(s))])
        ts = np.sort(np.concatenate([ends, t, tv], axis=1), axis=1)
        a, b = ts[:, :-1], ts[:, 1:]
        valid = ~np.isnan(a) & ~np.isnan(b) & ((b - a) * length[:, None] > tol)
        mid = (a + b) / 2
        mx = s[:, 0:1] + mid * (s[:, 2:3] - s[:, 0:1])
        my = s[:, 1:2] + mid * (s[:, 3:4] - s[:, 1:2])
        loc = np.full(mx.shape, BOUNDARY)
        idx = np.nonzero(valid)
        if len(idx[0]):
            loc[idx] = locate(mx[idx], my[idx], e, tol)
        crossing = ((loc == INSIDE) & valid).any(axis=1) & ((loc == OUTSIDE) & valid).any(axis=1)
        out[lo:lo + chunk] = crossing & (length > tol)
    return out
