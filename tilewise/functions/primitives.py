"""Vectorised planar primitives shared by the geometry kernels.

Everything works on flat numpy arrays so that one call handles a whole
Arrow batch.  Orientation tests use a small relative tolerance, so that
points that are collinear in the decimal coordinates of the input stay
collinear after rounding to doubles.
"""

from __future__ import annotations

import numpy as np

# Relative tolerance under which an orientation determinant counts as zero.
ORIENT_EPS = 1e-12


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``arange(s, s + c)`` for every (s, c); return (owner, index)."""
    counts = np.asarray(counts, dtype=np.int64)
    total = int(counts.sum())
    if total == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    owner = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    first = np.cumsum(counts) - counts
    idx = np.arange(total, dtype=np.int64) - first[owner] + np.asarray(starts, dtype=np.int64)[owner]
    return owner, idx


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign (-1, 0, 1) of the turn a -> b -> c, with a tolerance for collinearity."""
    ux, uy = bx - ax, by - ay
    vx, vy = cx - ax, cy - ay
    det = ux * vy - uy * vx
    scale = (np.abs(ux) + np.abs(uy)) * (np.abs(vx) + np.abs(vy))
    out = np.sign(det)
    out[np.abs(det) <= ORIENT_EPS * scale] = 0.0
    return out


def on_segment_box(ax, ay, bx, by, px, py) -> np.ndarray:
    """p lies in the closed bounding box of segment a-b."""
    return (
        (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))
    )


def segments_meet(ax, ay, bx, by, cx, cy, dx, dy) -> np.ndarray:
    """Closed segments a-b and c-d share at least one point."""
    o1 = orient(ax, ay, bx, by, cx, cy)
    o2 = orient(ax, ay, bx, by, dx, dy)
    o3 = orient(cx, cy, dx, dy, ax, ay)
    o4 = orient(cx, cy, dx, dy, bx, by)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    touch = (
        ((o1 == 0) & on_segment_box(ax, ay, bx, by, cx, cy))
        | ((o2 == 0) & on_segment_box(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & on_segment_box(cx, cy, dx, dy, ax, ay))
        | ((o4 == 0) & on_segment_box(cx, cy, dx, dy, bx, by))
    )
    return proper | touch


def point_segment_distance(px, py, ax, ay, bx, by) -> np.ndarray:
    """Euclidean distance from points p to closed segments a-b."""
    ux, uy = bx - ax, by - ay
    ll = ux * ux + uy * uy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = ((px - ax) * ux + (py - ay) * uy) / ll
    t = np.where(ll > 0, np.clip(t, 0.0, 1.0), 0.0)
    qx = ax + t * ux
    qy = ay + t * uy
    return np.hypot(px - qx, py - qy)


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> np.ndarray:
    """Euclidean distance between closed segments a-b and c-d."""
    d = np.minimum(
        np.minimum(point_segment_distance(ax, ay, cx, cy, dx, dy),
                   point_segment_distance(bx, by, cx, cy, dx, dy)),
        np.minimum(point_segment_distance(cx, cy, ax, ay, bx, by),
                   point_segment_distance(dx, dy, ax, ay, bx, by)),
    )
    return np.where(segments_meet(ax, ay, bx, by, cx, cy, dx, dy), 0.0, d)


def integral_of_min(lo, hi, e_lo, e_hi, f_lo, f_hi) -> np.ndarray:
    """Integral over [lo, hi] of min(e, f) for two linear functions.

    e_lo, e_hi (f_lo, f_hi) are the values of e (f) at lo and hi.
    Uses min = (e + f) / 2 - |e - f| / 2 and integrates |e - f| exactly,
    including when the two lines cross inside the interval.
    """
    w = hi - lo
    d_lo = e_lo - f_lo
    d_hi = e_hi - f_hi
    same = d_lo * d_hi >= 0
    denom = np.abs(d_lo) + np.abs(d_hi)
    with np.errstate(invalid="ignore", divide="ignore"):
        crossing = (d_lo * d_lo + d_hi * d_hi) / (2.0 * denom)
    abs_int = np.where(same, np.abs(d_lo + d_hi) / 2.0, np.where(denom > 0, crossing, 0.0))
    return w * ((e_lo + e_hi + f_lo + f_hi) / 4.0 - abs_int / 2.0)


def line_at(x0, y0, x1, y1, x) -> np.ndarray:
    """y of the line through (x0, y0)-(x1, y1) at x; x0 != x1 is required."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return y0 + (x - x0) * ((y1 - y0) / (x1 - x0))
