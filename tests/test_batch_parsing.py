"""Reading and checking whole batches of shapes at once."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tilewise.functions import wkt
from tilewise.functions.geometry import relate


def test_ring_checks_need_little_memory():
    turns = np.linspace(0, 2 * np.pi, 91)
    turns[-1] = 0
    ring = np.cos(turns), np.sin(turns)
    crossed = ring[0].copy(), ring[1].copy()
    crossed[0][[20, 60]] = crossed[0][[60, 20]]
    tracemalloc.start()
    valid = wkt.rings_valid([ring] * 1500 + [crossed])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert valid[:-1].all() and not valid[-1]
    assert peak < 100e6


def test_plain_shapes_are_read_like_any_other():
    good = ["POINT (1 2)", " point( -1.5 .5 ) ", "POLYGON ((0 0, 4 0, 4 4, 0 0))", "Polygon((0 0,1. 0,1 1,0 1,0 0))"]
    other = [None, "", "POINT (1 2 3)", "POINT (1,2)", "POINT (1e3 2)", "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))", "POLYGON EMPTY",
             "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1))", "POINT (" + "9" * 400 + " 1)"]
    texts = [t for pair in zip(good, other) for t in pair] + other[len(good):]
    rows, codes, count, xs, ys = wkt.plain_shapes(pa.array(texts, pa.string()))
    assert [texts[i] for i in rows] == good
    _, parsed, reasons = wkt.check_batch(good)
    assert reasons == [None] * len(good)
    ends = np.cumsum(count)
    for i, ((code, px, py),) in enumerate(parsed):
        run = slice(ends[i] - count[i], ends[i])
        assert (codes[i], xs[run].tolist(), ys[run].tolist()) == (code, px.tolist(), py.tolist())
    assert not len(wkt.plain_shapes(pa.array([None], pa.string()))[0])


def test_pair_tests_need_little_memory():
    turns = np.linspace(0, 2 * np.pi, 91)
    turns[-1] = 0
    one = pa.array([{"kind": "POLYGON", "xs": np.cos(turns), "ys": np.sin(turns), "rlen": [91], "rcode": [wkt.SHELL]}] * 300)
    tracemalloc.start()
    facts = relate(one, one)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert facts["intersects"].all() and np.allclose(facts["area_i"], facts["area_a"])
    assert peak < 40e6
