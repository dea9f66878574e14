"""How line paths run against their partner: through it, along it or outside it.

Every segment is cut where the partner's edges meet it.  Each piece between two
cuts then lies wholly in the partner's interior, on its edges or outside, and
its midpoint tells which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tilewise.functions.primitives import line_at, on_segment_box, orient, ranges

# Segment-edge pairs handled at once; bounds the memory of one step.
BLOCK = 1 << 19
# Cuts closer than this share of a segment are one cut.
SAME_CUT = 1e-12


def blocks(counts: np.ndarray, most: int = BLOCK) -> Iterator[slice]:
    """Slices of ``counts`` that each sum to about ``most`` at most."""
    total = np.cumsum(counts)
    start = 0
    while start < len(counts):
        done = total[start - 1] if start else 0
        stop = max(int(np.searchsorted(total, done + most, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def end_points(g) -> tuple[np.ndarray, np.ndarray]:
    """Whether each edge's first and second vertex is an end point of its geometry.

    A point where an even number of paths end, as on a closed path, is none.
    """
    paths = np.nonzero((g.rcode == 1) & (g.rlen >= 2))[0]
    first, last = g.rstart[paths], g.rstart[paths] + g.rlen[paths] - 1
    owner = np.concatenate([g.ring_geom[paths], g.ring_geom[paths], g.e_geom, g.e_geom])
    x = np.concatenate([g.x[first], g.x[last], g.ex0, g.ex1])
    y = np.concatenate([g.y[first], g.y[last], g.ey0, g.ey1])
    _, point = np.unique(np.column_stack([owner, x, y]), axis=0, return_inverse=True)
    point = point.ravel()
    ends = 2 * len(paths)
    odd = np.bincount(point[:ends], minlength=len(point) + 1) % 2 == 1
    flags = odd[point[ends:]]
    return flags[:len(g.ex0)], flags[len(g.ex0):]


def run_against(lines, other, pick: np.ndarray) -> dict[str, np.ndarray]:
    """Where the picked ``lines[i]`` run relative to ``other[i]``, a polygon or a line.

    Returns one flag per pair for pieces ``inside`` its interior, ``along`` its
    edges and ``outside`` it, and for a point where the two ``cross`` that is an
    end point of neither (of use between lines only).  Segments without length
    have no pieces.
    """
    out = {k: np.zeros(lines.n, dtype=bool) for k in ("inside", "along", "outside", "cross")}
    long = (lines.ex0 != lines.ex1) | (lines.ey0 != lines.ey1)
    segments = np.nonzero(pick[lines.e_geom] & long)[0]
    if not len(segments):
        return out
    l_ends, o_ends = end_points(lines), end_points(other)
    n_edges = np.diff(other.eoff)[lines.e_geom[segments]]
    for part in blocks(n_edges):
        _cut(lines, other, segments[part], n_edges[part], l_ends, o_ends, out)
    return out


def _cut(lines, other, seg, n_edges, l_ends, o_ends, out) -> None:
    pair = lines.e_geom[seg]
    own, e = ranges(other.eoff[pair], n_edges)
    s = seg[own]
    near = (other.exmax[e] >= lines.exmin[s]) & (other.exmin[e] <= lines.exmax[s])
    own, e, s = own[near], e[near], s[near]
    ax, ay, bx, by = lines.ex0[s], lines.ey0[s], lines.ex1[s], lines.ey1[s]
    cx, cy, dx, dy = other.ex0[e], other.ey0[e], other.ex1[e], other.ey1[e]
    a_side, b_side = orient(cx, cy, dx, dy, ax, ay), orient(cx, cy, dx, dy, bx, by)
    c_side, d_side = orient(ax, ay, bx, by, cx, cy), orient(ax, ay, bx, by, dx, dy)
    proper = (a_side * b_side < 0) & (c_side * d_side < 0)

    ux, uy = bx - ax, by - ay
    square = ux * ux + uy * uy
    at_c = ((cx - ax) * ux + (cy - ay) * uy) / square
    at_d = ((dx - ax) * ux + (dy - ay) * uy) / square
    with np.errstate(invalid="ignore", divide="ignore"):
        at_edge = (((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx))
                   / (ux * (dy - cy) - uy * (dx - cx)))

    # points met that are an end point of neither line
    l0, l1, o0, o1 = l_ends[0][s], l_ends[1][s], o_ends[0][e], o_ends[1][e]
    meets = proper.copy()
    for side, px, py, is_end in ((a_side, ax, ay, l0), (b_side, bx, by, l1)):
        theirs = ((px == cx) & (py == cy) & o0) | ((px == dx) & (py == dy) & o1)
        meets |= (side == 0) & on_segment_box(cx, cy, dx, dy, px, py) & ~is_end & ~theirs
    for side, px, py, is_end in ((c_side, cx, cy, o0), (d_side, dx, dy, o1)):
        ours = ((px == ax) & (py == ay) & l0) | ((px == bx) & (py == by) & l1)
        meets |= (side == 0) & on_segment_box(ax, ay, bx, by, px, py) & ~is_end & ~ours
    out["cross"][pair[own[meets]]] = True

    # the cuts of every segment, its two ends included
    every = np.arange(len(seg))
    on_c = (c_side == 0) & (at_c > 0) & (at_c < 1)
    on_d = (d_side == 0) & (at_d > 0) & (at_d < 1)
    which = np.concatenate([every, every, own[proper], own[on_c], own[on_d]])
    where = np.concatenate([np.zeros(len(seg)), np.ones(len(seg)), at_edge[proper], at_c[on_c], at_d[on_d]])
    order = np.lexsort((where, which))
    which, where = which[order], where[order]
    piece = np.nonzero((which[1:] == which[:-1]) & (where[1:] - where[:-1] > SAME_CUT))[0]
    owner, middle = which[piece], (where[piece] + where[piece + 1]) / 2
    mx = lines.ex0[seg[owner]] + middle * (lines.ex1[seg[owner]] - lines.ex0[seg[owner]])
    my = lines.ey0[seg[owner]] + middle * (lines.ey1[seg[owner]] - lines.ey0[seg[owner]])

    # the midpoint of each piece against the edges near its segment
    level = (c_side == 0) & (d_side == 0)
    lo, hi = np.minimum(at_c, at_d), np.maximum(at_c, at_d)
    count = np.bincount(own, minlength=len(seg))
    start = np.cumsum(count) - count
    for part in blocks(count[owner]):
        q, k = ranges(start[owner[part]], count[owner[part]])
        px, py, m = mx[part][q], my[part][q], middle[part][q]
        covered = level[k] & (lo[k] <= m) & (m <= hi[k])
        above = (((cx[k] <= px) != (dx[k] <= px)) & (other.ew[e[k]] != 0)
                 & (line_at(cx[k], cy[k], dx[k], dy[k], px) > py))
        size = part.stop - part.start
        along = np.bincount(q, weights=covered, minlength=size) > 0
        inside = ~along & (np.bincount(q, weights=above, minlength=size) % 2 == 1)
        p = pair[owner[part]]
        out["along"][p[along]] = True
        out["inside"][p[inside]] = True
        out["outside"][p[~along & ~inside]] = True
