"""Batch geometry kernels over Arrow columns.

A geometry travels through Spark as the struct described by
:data:`tilewise.functions.columns.GEOM` (kind, xs, ys, rlen, rcode): all
vertices of all rings in written order, the vertex count of each ring and
the ring code (0 point, 1 line path, 2 polygon shell, 3 polygon hole).  The
kernels here read whole Arrow batches of such structs into flat numpy
arrays and answer, for every row (or pair of rows), with numpy operations
over all edges of the batch at once.

Areas use signed edge weights: with shells turned counter-clockwise and
holes clockwise, the indicator of a polygon is the sum over its edges of
``w_e * [y < e(x)]`` with ``w_e = +1`` for edges running towards -x and
``-1`` towards +x.  The area shared by two polygons is then the sum over
edge pairs of ``w_e * w_f * integral(min(e, f))`` over their common x range,
which handles concave shapes, holes and shared edges without building the
intersection polygon.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewise.functions.lines import run_against
from tilewise.functions.primitives import (
    integral_of_min,
    line_at,
    on_segment_box,
    orient,
    point_segment_distance,
    ranges,
    segment_distance,
    segments_meet,
)

POINT, LINE, SHELL, HOLE = 0, 1, 2, 3
# A polygon reduced to some of its edges (see tilewise.operators.join.trim):
# every edge is a two-vertex run whose code carries its ring's orientation.
EDGE_POS, EDGE_NEG, EDGE_FLAT = 4, 5, 6

# Edge pairs handled per numpy block; bounds the memory of one block, which should fit a core's cache.
BLOCK = 1 << 16


def _np(arr) -> np.ndarray:
    return arr.to_numpy(zero_copy_only=False)


def _list(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lens = pc.list_value_length(arr).fill_null(0)
    vals = pc.list_flatten(arr)
    return _np(lens).astype(np.int64), _np(vals)


def _offsets(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


@dataclass
class Geoms:
    """A batch of geometries as flat arrays."""

    n: int
    x: np.ndarray
    y: np.ndarray
    voff: np.ndarray
    rlen: np.ndarray
    rcode: np.ndarray
    roff: np.ndarray

    @classmethod
    def from_arrow(cls, geom: pa.Array) -> "Geoms":
        if isinstance(geom, pa.ChunkedArray):
            geom = geom.combine_chunks()
        kids = {f.name: c for f, c in zip(geom.type, geom.flatten())}
        nv, x = _list(kids["xs"])
        _, y = _list(kids["ys"])
        nr, rlen = _list(kids["rlen"])
        _, rcode = _list(kids["rcode"])
        return cls(len(geom), x.astype(np.float64), y.astype(np.float64), _offsets(nv),
                   rlen.astype(np.int64), rcode.astype(np.int64), _offsets(nr))

    @classmethod
    def from_rings(cls, geoms: list) -> "Geoms":
        """Build from a list of ring lists [(code, xs, ys), ...] (None = empty)."""
        xs, ys, rl, rc, nv, nr = [], [], [], [], [], []
        for rings in geoms:
            rings = rings or []
            nv.append(sum(len(r[1]) for r in rings))
            nr.append(len(rings))
            for code, a, b in rings:
                xs.append(np.asarray(a, dtype=np.float64))
                ys.append(np.asarray(b, dtype=np.float64))
                rl.append(len(a))
                rc.append(code)
        cat = (lambda v: np.concatenate(v) if v else np.zeros(0))
        return cls(len(geoms), cat(xs), cat(ys), _offsets(np.array(nv, dtype=np.int64)),
                   np.array(rl, dtype=np.int64), np.array(rc, dtype=np.int64),
                   _offsets(np.array(nr, dtype=np.int64)))

    # ---- derived arrays, computed once per batch -------------------------
    def prepare(self) -> "Geoms":
        n = self.n
        nrings = np.diff(self.roff)
        self.ring_geom = np.repeat(np.arange(n, dtype=np.int64), nrings)
        self.rstart = _offsets(self.rlen)[:-1]
        nverts = np.diff(self.voff)
        self.nverts = nverts
        self.nonempty = nverts > 0
        # dimension: -1 empty, 0 points, 1 lines, 2 polygons
        rdim = np.minimum(self.rcode, 2)
        dim = np.full(n, -1, dtype=np.int64)
        if len(rdim):
            np.maximum.at(dim, self.ring_geom, rdim)
        self.dim = dim
        # envelopes
        self.xmin = np.full(n, np.nan)
        self.xmax = np.full(n, np.nan)
        self.ymin = np.full(n, np.nan)
        self.ymax = np.full(n, np.nan)
        ne = np.nonzero(self.nonempty)[0]
        if len(ne):
            st = self.voff[ne]
            self.xmin[ne] = np.minimum.reduceat(self.x, st)
            self.xmax[ne] = np.maximum.reduceat(self.x, st)
            self.ymin[ne] = np.minimum.reduceat(self.y, st)
            self.ymax[ne] = np.maximum.reduceat(self.y, st)
        # edges of line paths and polygon rings
        er = np.nonzero((self.rcode >= LINE) & (self.rlen >= 2))[0]
        owner, v = ranges(self.rstart[er], self.rlen[er] - 1)
        ering = er[owner]
        self.e_geom = self.ring_geom[ering]
        self.ex0, self.ey0 = self.x[v], self.y[v]
        self.ex1, self.ey1 = self.x[v + 1], self.y[v + 1]
        self.exmin = np.minimum(self.ex0, self.ex1)
        self.exmax = np.maximum(self.ex0, self.ex1)
        self.eymin = np.minimum(self.ey0, self.ey1)
        self.eymax = np.maximum(self.ey0, self.ey1)
        self.eoff = _offsets(np.bincount(self.e_geom, minlength=n))
        # ring orientation: shells counter-clockwise, holes clockwise
        rx = self.x[self.rstart[ering]] if len(ering) else np.zeros(0)
        ry = self.y[self.rstart[ering]] if len(ering) else np.zeros(0)
        cross = (self.ex0 - rx) * (self.ey1 - ry) - (self.ex1 - rx) * (self.ey0 - ry)
        ring_area = np.bincount(ering, weights=cross, minlength=len(self.rlen)) / 2.0
        mult = np.where(self.rcode == SHELL, np.sign(ring_area),
                        np.where(self.rcode == HOLE, -np.sign(ring_area), 0.0))
        mult = np.where(self.rcode == EDGE_POS, 1.0, np.where(self.rcode == EDGE_NEG, -1.0, mult))
        self.area = np.bincount(self.ring_geom, weights=mult * ring_area, minlength=n) \
            if len(self.rlen) else np.zeros(n)
        self.emult = mult[ering]
        self.ering = ering
        self.ew = -np.sign(self.ex1 - self.ex0) * self.emult
        # points of point geometries
        pr = np.nonzero(self.rcode == POINT)[0]
        self.p_geom = self.ring_geom[pr]
        self.px = self.x[self.rstart[pr]]
        self.py = self.y[self.rstart[pr]]
        self.poff = _offsets(np.bincount(self.p_geom, minlength=n))
        return self


def _min_into(out: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
    """out[k] = min(out[k], values of key k); ``keys`` must be non-decreasing."""
    if not len(keys):
        return
    starts = np.r_[0, np.nonzero(np.diff(keys))[0] + 1]
    k = keys[starts]
    out[k] = np.minimum(out[k], np.minimum.reduceat(values, starts))


def _filtered_edges(g: Geoms, other: Geoms, pad: np.ndarray):
    """Edges of g[p] whose x range meets other[p]'s x range, for every pair p."""
    owner, e = ranges(g.eoff[:-1], np.diff(g.eoff))
    keep = (g.exmax[e] >= other.xmin[owner] - pad[owner]) & (g.exmin[e] <= other.xmax[owner] + pad[owner])
    owner, e = owner[keep], e[keep]
    count = np.bincount(owner, minlength=g.n)
    return owner, e, _offsets(count)[:-1], count


def _classify(px, py, probe_pair, other: Geoms, f_edge, f_start, f_count, ox, oy, want_dist):
    """Status of probe points against the other geometry of their pair.

    Returns (status, distance): status 2 interior, 1 boundary, 0 exterior;
    distance from the probe to the other's filtered edges or points.
    """
    m = len(px)
    status = np.zeros(m, dtype=np.int64)
    dist = np.full(m, np.inf)
    if m == 0:
        return status, dist
    dim = other.dim[probe_pair]
    # against edges (lines and polygons)
    sel = np.nonzero(dim >= 1)[0]
    if len(sel):
        own, pos = ranges(f_start[probe_pair[sel]], f_count[probe_pair[sel]])
        ei = f_edge[pos]
        q = sel[own]
        pp = probe_pair[q]
        x0 = other.ex0[ei] - ox[pp]
        y0 = other.ey0[ei] - oy[pp]
        x1 = other.ex1[ei] - ox[pp]
        y1 = other.ey1[ei] - oy[pp]
        qx = px[q] - ox[pp]
        qy = py[q] - oy[pp]
        on = (orient(x0, y0, x1, y1, qx, qy) == 0) & on_segment_box(x0, y0, x1, y1, qx, qy)
        spans = (x0 <= qx) != (x1 <= qx)
        above = spans & (line_at(x0, y0, x1, y1, qx) > qy)
        n_on = np.bincount(q, weights=on, minlength=m)
        n_up = np.bincount(q, weights=above & (other.ew[ei] != 0), minlength=m)
        d2 = dim == 2
        st = np.where(n_on > 0, np.where(d2, 1, 2), np.where(d2 & (n_up % 2 == 1), 2, 0))
        status[sel] = st[sel]
        if want_dist and len(q):
            _min_into(dist, q, point_segment_distance(qx, qy, x0, y0, x1, y1))
    # against points
    sel = np.nonzero(dim == 0)[0]
    if len(sel):
        pp = probe_pair[sel]
        own, pi = ranges(other.poff[pp], np.diff(other.poff)[pp])
        q = sel[own]
        eq = (other.px[pi] == px[q]) & (other.py[pi] == py[q])
        hit = np.bincount(q, weights=eq, minlength=m) > 0
        status[sel] = np.where(hit[sel], 2, 0)
        if want_dist and len(q):
            _min_into(dist, q, np.hypot(other.px[pi] - px[q], other.py[pi] - py[q]))
    return status, np.where(status > 0, 0.0, dist)


def _probes(g: Geoms):
    """Probe points per geometry, grouped by geometry.

    All points of a point set; for lines and polygons the first vertex of
    every path and shell, so that every part of a multi-geometry is
    probed.
    """
    rings = np.nonzero((g.rcode != HOLE) & (g.rlen > 0))[0]
    owner = g.ring_geom[rings]
    v = g.rstart[rings]
    return owner, g.x[v], g.y[v]


def relate(a_arr: pa.Array, b_arr: pa.Array, max_distance=None,
           area_a: np.ndarray | None = None, area_b: np.ndarray | None = None) -> dict:
    """Spatial facts for every pair (a[i], b[i]).

    Returns numpy arrays: intersects, interiors (the interiors share a
    point), a_in_b / b_in_a (no point of one outside the other), crosses,
    area_a, area_b, area_i (shared area), dim_a, dim_b and, when
    ``max_distance`` is given (one number, or one per pair), ``distance``
    (exact when at most ``max_distance``, else +inf).
    """
    A = Geoms.from_arrow(a_arr).prepare()
    B = Geoms.from_arrow(b_arr).prepare()
    # areas of whole objects, needed when a side arrives reduced to some edges
    if area_a is not None:
        A.area = np.where(np.isnan(area_a), A.area, area_a)
    if area_b is not None:
        B.area = np.where(np.isnan(area_b), B.area, area_b)
    return relate_geoms(A, B, max_distance)


def relate_geoms(A: Geoms, B: Geoms, max_distance=None) -> dict:
    P = A.n
    want_dist = max_distance is not None
    pad = (np.broadcast_to(np.asarray(max_distance, dtype=np.float64), (P,)).copy()
           if want_dist else np.zeros(P))
    pad = np.nan_to_num(pad, nan=0.0)
    ox = np.nan_to_num(np.fmin(A.xmin, B.xmin))
    oy = np.nan_to_num(np.fmin(A.ymin, B.ymin))

    fa_own, fa_e, fa_start, fa_cnt = _filtered_edges(A, B, pad)
    fb_own, fb_e, fb_start, fb_cnt = _filtered_edges(B, A, pad)

    area_i = np.zeros(P)
    hits = np.zeros(P)
    dist = np.full(P, np.inf)

    partners = fb_cnt[fa_own]
    cum = np.cumsum(partners)
    s = 0
    nA = len(fa_own)
    while s < nA:
        base = cum[s - 1] if s else 0
        e = int(np.searchsorted(cum, base + BLOCK, side="right"))
        e = max(e, s + 1)
        own, ib_pos = ranges(fb_start[fa_own[s:e]], fb_cnt[fa_own[s:e]])
        ia = fa_e[s + own]
        ib = fb_e[ib_pos]
        p = fa_own[s + own]
        s = e
        lo = np.maximum(A.exmin[ia], B.exmin[ib])
        hi = np.minimum(A.exmax[ia], B.exmax[ib])
        # most edge pairs lie side by side and matter for nothing below
        meet = lo <= hi + pad[p] if want_dist else lo <= hi
        ia, ib, p, lo, hi = ia[meet], ib[meet], p[meet], lo[meet], hi[meet]
        # shared area
        wa, wb = A.ew[ia], B.ew[ib]
        k = np.nonzero((hi > lo) & (wa != 0) & (wb != 0))[0]
        if len(k):
            pk, a_, b_ = p[k], ia[k], ib[k]
            lo_k = lo[k] - ox[pk]
            hi_k = hi[k] - ox[pk]
            ax0, ay0 = A.ex0[a_] - ox[pk], A.ey0[a_] - oy[pk]
            ax1, ay1 = A.ex1[a_] - ox[pk], A.ey1[a_] - oy[pk]
            bx0, by0 = B.ex0[b_] - ox[pk], B.ey0[b_] - oy[pk]
            bx1, by1 = B.ex1[b_] - ox[pk], B.ey1[b_] - oy[pk]
            contrib = integral_of_min(
                lo_k, hi_k,
                line_at(ax0, ay0, ax1, ay1, lo_k), line_at(ax0, ay0, ax1, ay1, hi_k),
                line_at(bx0, by0, bx1, by1, lo_k), line_at(bx0, by0, bx1, by1, hi_k),
            ) * wa[k] * wb[k]
            area_i += np.bincount(pk, weights=contrib, minlength=P)
        # boundaries meeting (closed segments), and distances
        pp = pad[p]
        near = (A.eymin[ia] <= B.eymax[ib] + pp) & (B.eymin[ib] <= A.eymax[ia] + pp)
        k = np.nonzero(near)[0]
        if len(k):
            pk, a_, b_ = p[k], ia[k], ib[k]
            ax0, ay0 = A.ex0[a_] - ox[pk], A.ey0[a_] - oy[pk]
            ax1, ay1 = A.ex1[a_] - ox[pk], A.ey1[a_] - oy[pk]
            bx0, by0 = B.ex0[b_] - ox[pk], B.ey0[b_] - oy[pk]
            bx1, by1 = B.ex1[b_] - ox[pk], B.ey1[b_] - oy[pk]
            if want_dist:
                d = segment_distance(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1)
                _min_into(dist, pk, d)
                hits += np.bincount(pk, weights=(d == 0), minlength=P)
            else:
                m = segments_meet(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1)
                hits += np.bincount(pk, weights=m, minlength=P)

    # probe points of each side against the other side
    pa_own, pax, pay = _probes(A)
    st_a, d_a = _classify(pax, pay, pa_own, B, fb_e, fb_start, fb_cnt, ox, oy, want_dist)
    pb_own, pbx, pby = _probes(B)
    st_b, d_b = _classify(pbx, pby, pb_own, A, fa_e, fa_start, fa_cnt, ox, oy, want_dist)

    def counts(owner, st):
        return (np.bincount(owner, weights=st == 2, minlength=P),
                np.bincount(owner, weights=st == 1, minlength=P),
                np.bincount(owner, weights=st == 0, minlength=P))

    a_in, a_bd, a_out = counts(pa_own, st_a)
    b_in, b_bd, b_out = counts(pb_own, st_b)

    dA, dB = A.dim, B.dim
    empty = (dA < 0) | (dB < 0)
    edge_hit = hits > 0
    intersects = edge_hit | (a_in + a_bd > 0) | (b_in + b_bd > 0)

    area_a, area_b = A.area, B.area
    # relative to the smaller shape: a nucleus may stick out of a large outline by very little
    tol = 1e-9 * np.maximum(np.minimum(area_a, area_b), 1e-300)
    # polygon / polygon
    poly = (dA == 2) & (dB == 2)
    # a part of one polygon lying inside the other without any boundary contact
    intersects = intersects | (poly & (area_i > tol))
    interiors = np.where(poly, area_i > tol, False)
    a_in_b = np.where(poly, intersects & (area_a - area_i <= tol), False)
    b_in_a = np.where(poly, intersects & (area_b - area_i <= tol), False)
    # point sets against anything: every point of the point set was probed
    pa_ = (dA == 0) & (dB >= 0)
    pb_ = (dB == 0) & (dA >= 0)
    interiors = np.where(pa_, a_in > 0, interiors)
    interiors = np.where(pb_, b_in > 0, interiors)
    a_in_b = np.where(pa_, (a_out == 0) & (a_in + a_bd > 0), a_in_b)
    b_in_a = np.where(pb_, (b_out == 0) & (b_in + b_bd > 0), b_in_a)
    crosses = (pa_ & (dB >= 1) & (a_in > 0) & (a_out > 0)) | (pb_ & (dA >= 1) & (b_in > 0) & (b_out > 0))
    # lines: their pieces between the partner's edges, and the first vertex of
    # every path, which stands for a path without length
    a_line, b_line = (dA == 1) & (dB >= 1), (dB == 1) & (dA >= 1)
    if (a_line | b_line).any():
        a_run, b_run = run_against(A, B, a_line), run_against(B, A, b_line)
        a_leaves, b_leaves = a_run["outside"] | (a_out > 0), b_run["outside"] | (b_out > 0)
        both = a_line & b_line
        enters = np.where(both, a_run["along"] | a_run["cross"],
                          np.where(a_line, a_run["inside"] | (a_in > 0), b_run["inside"] | (b_in > 0)))
        line = a_line | b_line
        interiors = np.where(line, enters, interiors)
        a_in_b = np.where(line, a_line & intersects & ~a_leaves, a_in_b)
        b_in_a = np.where(line, b_line & intersects & ~b_leaves, b_in_a)
        partly = np.where(both, ~a_run["along"] & ~a_in_b & ~b_in_a, np.where(a_line, a_leaves, b_leaves))
        crosses |= line & enters & partly

    out = {
        "intersects": intersects & ~empty,
        "interiors": interiors & ~empty,
        "a_in_b": a_in_b & ~empty,
        "b_in_a": b_in_a & ~empty,
        "crosses": crosses & ~empty,
        "area_a": area_a,
        "area_b": area_b,
        "area_i": np.clip(np.where(poly, area_i, 0.0), 0.0, np.minimum(area_a, area_b)),
        "dim_a": dA,
        "dim_b": dB,
    }
    if want_dist:
        np.minimum.at(dist, pa_own, d_a)
        np.minimum.at(dist, pb_own, d_b)
        dist = np.where(out["intersects"], 0.0, dist)
        dist = np.where(empty | (dist > pad), np.inf, dist)
        out["distance"] = dist
    return out


def satisfies(facts: dict, predicate: str):
    """Whether pairs satisfy a named predicate (a first), from their facts.

    The facts are numpy arrays or Spark columns; the result is of the same sort.
    """
    it, ii = facts["intersects"], facts["interiors"]
    ab, ba = facts["a_in_b"], facts["b_in_a"]
    da, db = facts["dim_a"], facts["dim_b"]
    if predicate in ("intersects", "adjacent"):
        return it
    if predicate == "disjoint":
        return ~it
    if predicate == "touches":
        return it & ~ii & ~((da == 0) & (db == 0))
    if predicate == "within":
        return ab & ii
    if predicate == "contains":
        return ba & ii
    if predicate == "equals":
        return ab & ba
    if predicate == "overlaps":
        return (da == db) & ii & ~ab & ~ba & ~facts["crosses"]
    if predicate == "crosses":
        return facts["crosses"]
    raise ValueError(f"unknown predicate {predicate!r}")
