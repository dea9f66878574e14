"""Union areas of crowded places."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tilewise.operators import heatmap


def diamonds(centres, r=10.0):
    """Edges of diamonds with the given centres on the x axis."""
    n = len(centres)
    cx = np.repeat(centres, 4)
    x = np.tile([r, 0.0, -r, 0.0], n) + cx
    y = np.tile([0.0, r, 0.0, -r], n)
    nxt = np.arange(4 * n).reshape(n, 4)[:, [1, 2, 3, 0]].ravel()
    return x, y, x[nxt], y[nxt], -np.sign(x[nxt] - x), np.repeat(np.arange(n), 4)


def test_cells_with_large_outlines_are_unpacked_a_few_at_a_time():
    cells, points = 600, 3000
    turn = np.linspace(0, 2 * np.pi, points + 1)
    xs, ys = pa.array(100 * np.cos(turn)), pa.array(100 * np.sin(turn))
    once = pa.array(np.arange(cells + 1, dtype=np.int32))
    offsets = pa.array(np.arange(cells + 1, dtype=np.int32) * (points + 1))
    geom = pa.StructArray.from_arrays(
        [pa.array(["POLYGON"] * cells),
         *(pa.ListArray.from_arrays(offsets, pa.concat_arrays([v] * cells)) for v in (xs, ys)),
         pa.ListArray.from_arrays(once, pa.array([points + 1] * cells, pa.int32())),
         pa.ListArray.from_arrays(once, pa.array([2] * cells, pa.int32()))], ["kind", "xs", "ys", "rlen", "rcode"])
    number = np.arange(cells)
    batch = pa.RecordBatch.from_pydict({
        "case_id": ["c"] * cells, "tile_id": number // 10, "_cx": number % 10, "_cy": number * 0,
        "side": ["left", "right"] * (cells // 2), "geom": geom,
        **{f"_b{axis}{end}": np.full(cells, 10.0 * end - 5) for axis in "xy" for end in (0, 1)}})
    tracemalloc.start()
    found = pa.Table.from_batches(heatmap._union_groups([batch])).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["tile_id"] == (number // 10).tolist()
    assert found["area_both"] == pytest.approx([100.0] * cells)
    assert found["area_left"] == pytest.approx([100.0, 0.0] * (cells // 2))
    assert peak < 100 * 2**20, peak
