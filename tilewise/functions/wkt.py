"""Well-known text reading and writing for one geometry at a time.

A parsed geometry is ``(kind, rings)`` where ``rings`` is a list of
``(code, xs, ys)``.  ``code`` says what the coordinate run is:

* ``0`` a point (one vertex),
* ``1`` a line string path,
* ``2`` the shell of a polygon,
* ``3`` a hole of the polygon whose shell precedes it.

The kind of a collection also names its members, see :func:`collection`.

This flat ring list is also the column layout of the ``geom`` struct that
all operators use (see :mod:`tilewise.functions.geometry`).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewise.functions.lines import blocks
from tilewise.functions.primitives import ranges, segments_meet

POINT, LINE, SHELL, HOLE = 0, 1, 2, 3

# Geometry keywords of two-dimensional well-known text.
KINDS = (
    "POINT", "LINESTRING", "POLYGON",
    "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)

_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
_COORD_RUN = re.compile(rf"\s*{_NUM}\s+{_NUM}\s*(?:,\s*{_NUM}\s+{_NUM}\s*)*")
_TOKENS = re.compile(r"\(|\)|[^()]+")
# the common shapes, parsed without the general tokenizer
_FAST_POLYGON = re.compile(r"\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*", re.IGNORECASE)
_FAST_POINT = re.compile(r"\s*POINT\s*\(([^()]*)\)\s*", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z]+")
# single points and polygons of one ring, which a whole batch can read at once
_PLAIN_NUM = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_POINT = rf"^\s*(?i:POINT)\s*\(\s*{_PLAIN_NUM}\s+{_PLAIN_NUM}\s*\)\s*$"
_PLAIN_POLYGON = (rf"^\s*(?i:POLYGON)\s*\(\s*\(\s*{_PLAIN_NUM}\s+{_PLAIN_NUM}\s*"
                  rf"(?:,\s*{_PLAIN_NUM}\s+{_PLAIN_NUM}\s*)*\)\s*\)\s*$")
_AROUND_COORDINATES = "POINTLYGpointlyg() \t\n\r\f"


class WktError(ValueError):
    """The text is not two-dimensional well-known text."""


def _coords(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    if not _COORD_RUN.fullmatch(chunk):
        raise WktError("bad coordinates")
    v = np.array(chunk.replace(",", " ").split(), dtype=np.float64)
    return v[0::2].copy(), v[1::2].copy()


def _tokenize(text: str) -> list:
    out: list = []
    for m in _TOKENS.finditer(text):
        t = m.group()
        if t == "(" or t == ")":
            out.append(t)
            continue
        t = t.strip()
        while t:
            if t[0] == ",":
                out.append(",")
                t = t[1:].strip()
                continue
            w = _WORD.match(t)
            if w:
                out.append(("K", w.group().upper()))
                t = t[w.end():].strip()
                continue
            # a coordinate run runs to the end of the chunk
            out.append(("C", t))
            t = ""
    return out


class _Parser:
    def __init__(self, tokens: list):
        self.t = tokens
        self.i = 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self):
        tok = self.peek()
        if tok is None:
            raise WktError("unexpected end")
        self.i += 1
        return tok

    def expect(self, tok):
        if self.take() != tok:
            raise WktError(f"expected {tok}")

    def is_empty_kw(self) -> bool:
        tok = self.peek()
        if tok == ("K", "EMPTY"):
            self.i += 1
            return True
        return False

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        self.expect("(")
        tok = self.take()
        if not (isinstance(tok, tuple) and tok[0] == "C"):
            raise WktError("expected coordinates")
        xs, ys = _coords(tok[1])
        self.expect(")")
        return xs, ys

    def listed(self, item):
        """'(' item (',' item)* ')' where an item may be EMPTY."""
        self.expect("(")
        out = []
        while True:
            if not self.is_empty_kw():
                out.append(item())
            tok = self.take()
            if tok == ")":
                return out
            if tok != ",":
                raise WktError("expected , or )")

    def polygon_rings(self) -> list:
        rings = self.listed(self.run)
        return [(SHELL if k == 0 else HOLE, xs, ys) for k, (xs, ys) in enumerate(rings)]

    def multipoint_item(self):
        tok = self.peek()
        if tok == "(":
            return [self.run()]
        tok = self.take()
        if not (isinstance(tok, tuple) and tok[0] == "C"):
            raise WktError("expected point")
        # bare form: MULTIPOINT (1 2, 3 4); the run may hold several points
        xs, ys = _coords(tok[1])
        return [(xs[i:i + 1], ys[i:i + 1]) for i in range(len(xs))]

    def geometry(self) -> tuple[str, list]:
        tok = self.take()
        if not (isinstance(tok, tuple) and tok[0] == "K") or tok[1] not in KINDS:
            raise WktError("unknown geometry keyword")
        kind = tok[1]
        if self.is_empty_kw():
            return kind, []
        if kind == "POINT":
            xs, ys = self.run()
            if len(xs) != 1:
                raise WktError("a point has one coordinate")
            return kind, [(POINT, xs, ys)]
        if kind == "LINESTRING":
            xs, ys = self.run()
            return kind, [(LINE, xs, ys)]
        if kind == "POLYGON":
            return kind, self.polygon_rings()
        if kind == "MULTIPOINT":
            groups = self.listed(self.multipoint_item)
            pts = [p for g in groups for p in g]
            if any(len(xs) != 1 for xs, _ in pts):
                raise WktError("a point has one coordinate")
            return kind, [(POINT, xs, ys) for xs, ys in pts]
        if kind == "MULTILINESTRING":
            return kind, [(LINE, xs, ys) for xs, ys in self.listed(self.run)]
        if kind == "MULTIPOLYGON":
            polys = self.listed(self.polygon_rings)
            return kind, [r for p in polys for r in p]
        # GEOMETRYCOLLECTION
        return collection(self.listed(self.geometry))


def collection(members: list[tuple[str, list]]) -> tuple[str, list]:
    """A collection of (kind, rings); its kind names the members: ``GEOMETRYCOLLECTION(MULTIPOINT 2,POINT 1)``.

    The number behind a member is that of its rings.  Collections nest.
    """
    names = ",".join(f"{kind} {len(rings)}" for kind, rings in members)
    return f"GEOMETRYCOLLECTION({names})", [r for _, rings in members for r in rings]


def members_of(kind: str, rings: list) -> list[tuple[str, list]]:
    """Undo :func:`collection`."""
    out, depth, start, done = [], 0, kind.find("(") + 1, 0
    for i in range(start, len(kind)):
        depth += (kind[i] == "(") - (kind[i] == ")")
        if start < i and (depth < 0 or depth == 0 and kind[i] == ","):
            name, n = kind[start:i].rsplit(" ", 1)
            out.append((name, rings[done:done + int(n)]))
            start, done = i + 1, done + int(n)
    return out


def plain_kind(kind: str | None) -> str | None:
    """The geometry type alone, without the members of a collection."""
    return kind and kind.split("(", 1)[0]


def parse_wkt(text: str) -> tuple[str, list]:
    """Parse well-known text; raise :class:`WktError` when it is not WKT."""
    m = _FAST_POLYGON.fullmatch(text)
    if m:
        kind, rings = "POLYGON", [(SHELL, *_coords(m.group(1)))]
    else:
        m = _FAST_POINT.fullmatch(text)
        if m:
            xs, ys = _coords(m.group(1))
            if len(xs) != 1:
                raise WktError("a point has one coordinate")
            kind, rings = "POINT", [(POINT, xs, ys)]
        else:
            p = _Parser(_tokenize(text))
            kind, rings = p.geometry()
            if p.peek() is not None:
                raise WktError("trailing text")
    for _, xs, _ in rings:
        if len(xs) == 0:
            raise WktError("empty run")
    if not all(np.isfinite(xs).all() and np.isfinite(ys).all() for _, xs, ys in rings):
        raise WktError("non-finite coordinate")
    return kind, rings


def ring_is_valid(xs: np.ndarray, ys: np.ndarray) -> bool:
    """A polygon ring is closed, has 4+ points and no non-adjacent edges meet.

    Consecutive repeated points are dropped first.
    """
    keep = np.ones(len(xs), dtype=bool)
    keep[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
    x, y = xs[keep], ys[keep]
    n = len(x)
    if n < 4 or x[0] != x[-1] or y[0] != y[-1]:
        return False
    m = n - 1  # edges
    if m < 4:
        return True
    x0, y0, x1, y1 = x[:-1], y[:-1], x[1:], y[1:]
    exmin, exmax = np.minimum(x0, x1), np.maximum(x0, x1)
    order = np.argsort(exmin, kind="stable")
    smin = exmin[order]
    hi = np.searchsorted(smin, exmax[order], side="right")
    pos = np.arange(m)
    cnt = np.maximum(hi - pos - 1, 0)
    owner, other = ranges(pos + 1, cnt)
    if len(owner) == 0:
        return True
    i = order[owner]
    j = order[other]
    a, b = np.minimum(i, j), np.maximum(i, j)
    nonadj = (b - a >= 2) & ~((a == 0) & (b == m - 1))
    ymn_i, ymx_i = np.minimum(y0[a], y1[a]), np.maximum(y0[a], y1[a])
    ymn_j, ymx_j = np.minimum(y0[b], y1[b]), np.maximum(y0[b], y1[b])
    cand = nonadj & (ymn_i <= ymx_j) & (ymn_j <= ymx_i)
    a, b = a[cand], b[cand]
    if len(a) == 0:
        return True
    hit = segments_meet(x0[a], y0[a], x1[a], y1[a], x0[b], y0[b], x1[b], y1[b])
    return not bool(hit.any())


def parse_checked(text: str | None):
    """Parse without the ring rule; return (kind, rings, reject_reason)."""
    if text is None or text.strip() == "":
        return None, None, "missing_geometry"
    try:
        kind, rings = parse_wkt(text)
    except (WktError, ValueError):
        return None, None, "unparsable"
    if not rings:
        return kind, None, "empty"
    return kind, rings, None


# Rings with at most this many edges are checked by testing all their
# non-adjacent edge pairs at once, across the whole batch.
SMALL_RING = 96
# Edge pairs tested at once; bounds the memory of a batch, whatever its size.
PAIRS = 1 << 17


def rings_valid(rings: list) -> np.ndarray:
    """The ring rule for many polygon rings ``[(xs, ys), ...]`` at once."""
    if not rings:
        return np.zeros(0, dtype=bool)
    return runs_valid(np.concatenate([r[0] for r in rings]), np.concatenate([r[1] for r in rings]),
                      np.array([len(r[0]) for r in rings], dtype=np.int64))


def runs_valid(X: np.ndarray, Y: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """The ring rule for rings that follow each other in ``X`` and ``Y``, with ``lens`` vertices each."""
    R = len(lens)
    rid = np.repeat(np.arange(R), lens)
    rep = np.zeros(len(X), dtype=bool)
    rep[1:] = (X[1:] == X[:-1]) & (Y[1:] == Y[:-1]) & (rid[1:] == rid[:-1])
    X, Y, rid = X[~rep], Y[~rep], rid[~rep]
    if not len(X):
        return np.zeros(R, dtype=bool)
    n = np.bincount(rid, minlength=R)
    start = np.zeros(R, dtype=np.int64)
    np.cumsum(n[:-1], out=start[1:])
    start = np.minimum(start, len(X) - 1)  # a ring without points at the end starts nowhere
    last = start + np.maximum(n, 1) - 1
    ok = (n >= 4) & (X[start] == X[last]) & (Y[start] == Y[last])
    m = n - 1
    every = np.nonzero(ok & (m >= 4) & (m <= SMALL_RING))[0]
    for part in blocks(m[every] * m[every] // 2, PAIRS):
        small = every[part]
        e_ring, li = ranges(np.zeros(len(small), dtype=np.int64), m[small])
        ring = small[e_ring]
        cnt = np.maximum(m[ring] - li - 2 - (li == 0), 0)
        own, lj = ranges(li + 2, cnt)
        r = ring[own]
        a = start[r] + li[own]
        b = start[r] + lj
        box = ((np.minimum(X[a], X[a + 1]) <= np.maximum(X[b], X[b + 1]))
               & (np.minimum(X[b], X[b + 1]) <= np.maximum(X[a], X[a + 1])))
        r, a, b = r[box], a[box], b[box]
        box = ((np.minimum(Y[a], Y[a + 1]) <= np.maximum(Y[b], Y[b + 1]))
               & (np.minimum(Y[b], Y[b + 1]) <= np.maximum(Y[a], Y[a + 1])))
        r, a, b = r[box], a[box], b[box]
        hit = segments_meet(X[a], Y[a], X[a + 1], Y[a + 1], X[b], Y[b], X[b + 1], Y[b + 1])
        ok[r[hit]] = False
    for r in np.nonzero(ok & (m > SMALL_RING))[0]:
        s0 = start[r]
        ok[r] = ring_is_valid(X[s0:s0 + n[r]], Y[s0:s0 + n[r]])
    return ok


def plain_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Valid points and one-ring polygons of a batch: (rows, codes, vertex counts, xs, ys).

    These are read with a few operations over the whole batch.  Every other row,
    rejected ones among them, is left to :func:`check_batch`.
    """
    polygon = pc.match_substring_regex(texts, _PLAIN_POLYGON).fill_null(False)
    plain = pc.or_(polygon, pc.match_substring_regex(texts, _PLAIN_POINT).fill_null(False))
    rows = np.flatnonzero(plain.to_numpy(zero_copy_only=False))
    codes = np.where(polygon.to_numpy(zero_copy_only=False)[rows], SHELL, POINT)
    inner = pc.ascii_trim(pc.replace_substring(texts.filter(plain), ",", " "), _AROUND_COORDINATES)
    numbers = pc.ascii_split_whitespace(inner)
    count = pc.list_value_length(numbers).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    values = pc.list_flatten(numbers).cast(pa.float64()).to_numpy(zero_copy_only=False)
    xs, ys = values[0::2], values[1::2]
    if not len(rows):
        return rows, codes, count, xs, ys
    good = np.logical_and.reduceat(np.isfinite(xs) & np.isfinite(ys), np.cumsum(count) - count)
    good &= (codes == POINT) | runs_valid(xs, ys, count)
    vertices = np.repeat(good, count)
    return rows[good], codes[good], count[good], xs[vertices], ys[vertices]


def check_batch(texts: list) -> tuple[list, list, list]:
    """Parse and validate many texts; returns kinds, ring lists and reasons.

    Reasons are the first of 'missing_geometry', 'unparsable', 'empty',
    'invalid' that applies, else None.
    """
    kinds, parsed, reasons = [], [], []
    polys = []
    for i, t in enumerate(texts):
        kind, rings, why = parse_checked(t)
        kinds.append(kind)
        parsed.append(rings)
        reasons.append(why)
        if rings:
            polys.extend((i, xs, ys) for code, xs, ys in rings if code >= SHELL)
    if polys:
        valid = rings_valid([(xs, ys) for _, xs, ys in polys])
        for (i, _, _), v in zip(polys, valid):
            if not v and reasons[i] is None:
                reasons[i] = "invalid"
                parsed[i] = None
    return kinds, parsed, reasons


def check_geometry(text: str | None):
    """Parse and validate one text; return (kind, rings, reject_reason)."""
    kinds, parsed, reasons = check_batch([text])
    return kinds[0], parsed[0], reasons[0]


def _fmt(v: float) -> str:
    r = repr(float(v))
    return r[:-2] if r.endswith(".0") else r


def _run_text(xs, ys) -> str:
    return "(" + ",".join(f"{_fmt(a)} {_fmt(b)}" for a, b in zip(xs, ys)) + ")"


def to_wkt(kind: str, rings: list) -> str:
    """Render a parsed geometry (polygon rings grouped by their shells)."""
    if not rings:
        return f"{kind} EMPTY"
    if kind == "POINT":
        return f"POINT ({_fmt(rings[0][1][0])} {_fmt(rings[0][2][0])})"
    if kind == "LINESTRING":
        return "LINESTRING " + _run_text(rings[0][1], rings[0][2])
    polys: list[list[str]] = []
    for code, xs, ys in rings:
        if code == SHELL or not polys:
            polys.append([])
        polys[-1].append(_run_text(xs, ys))
    if kind == "POLYGON":
        return "POLYGON (" + ",".join(polys[0]) + ")"
    if kind == "MULTIPOLYGON":
        return "MULTIPOLYGON (" + ",".join("(" + ",".join(p) + ")" for p in polys) + ")"
    if kind == "MULTIPOINT":
        return "MULTIPOINT (" + ",".join(_run_text(xs, ys) for _, xs, ys in rings) + ")"
    if kind == "MULTILINESTRING":
        return "MULTILINESTRING (" + ",".join(_run_text(xs, ys) for _, xs, ys in rings) + ")"
    raise ValueError(f"cannot render {kind}")
