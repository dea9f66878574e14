"""The hand-worked heatmap: two boxes per side, a 3 by 3 grid of step 5."""

import pytest

from helpers import box, objects
from tilewise.operators import extent, heatmap, join, tiling


@pytest.fixture(scope="module")
def sides(spark):
    objs = objects(spark, [
        (1, "a", "c1", box(0, 0, 4, 4)), (2, "a", "c1", box(6, 6, 10, 10)),
        (3, "b", "c1", box(2, 2, 8, 8)), (4, "b", "c1", box(4, 0, 6, 2)),
    ]).cache()
    ext = extent.combined_extent(objs, "a", "b")
    params = tiling.heatmap_grid_params(ext, 3)
    return objs.where("algo = 'a'"), objs.where("algo = 'b'"), params, ext


def test_grid(sides):
    _, _, params, _ = sides
    tiles = {r.tile_id: (r.xmin, r.ymin, r.xmax, r.ymax) for r in tiling.heatmap_tiles(params).collect()}
    assert len(tiles) == 9
    assert tiles[1] == (0, 0, 5, 5)
    assert tiles[5] == (5, 5, 10, 10)


def test_jaccard_and_dice_means(sides):
    L, R, params, _ = sides
    keep = ("line_id", "xmin", "ymin", "xmax", "ymax")
    pairs = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=keep))
    tagged = heatmap.join_by_tile(pairs, params)
    jac = {r.tile_id: (r.value, r.n_pairs) for r in heatmap.heatmap_mean(tagged, "jaccard").collect()}
    dice = {r.tile_id: r.value for r in heatmap.heatmap_mean(tagged, "dice").collect()}
    assert jac[1][0] == pytest.approx(1 / 24) and jac[1][1] == 2
    assert jac[5][0] == pytest.approx(1 / 12) and jac[5][1] == 1
    assert dice[1] == pytest.approx(1 / 13)
    assert dice[5] == pytest.approx(2 / 13)
    filled = heatmap.heatmap_fill(params, heatmap.heatmap_mean(tagged, "jaccard")).collect()
    assert len(filled) == 9
    assert sum(1 for r in filled if r.value == 0.0) == 7


def test_tile_dice(sides):
    L, R, params, ext = sides
    got = {r.tile_id: r.value for r in heatmap.tile_dice(L, R, params, ext).collect()}
    assert len(got) == 9
    assert got[1] == pytest.approx(1 / 7)
    assert got[5] == pytest.approx(2 / 13)
    assert all(v == 0.0 for t, v in got.items() if t not in (1, 5))


def test_ranked_order(sides):
    L, R, params, _ = sides
    keep = ("line_id", "xmin", "ymin", "xmax", "ymax")
    pairs = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=keep))
    filled = heatmap.heatmap_fill(params, heatmap.heatmap_mean(heatmap.join_by_tile(pairs, params), "jaccard"))
    ranked = heatmap.heatmap_ranked(filled).orderBy("rank").collect()
    assert [r.tile_id for r in ranked[:3]] == [5, 1, 2]
    assert [r.rank for r in ranked] == list(range(1, 10))


def test_fixed_grid_example(spark):
    ext = spark.createDataFrame([("c", 0.0, 0.0, 1000, 200.0, 50.0)],
                                "case_id string, xmin double, ymin double, n_objects long, span_x double, span_y double")
    shape = tiling.fixed_grid_shape(ext, 100).first()
    assert (shape.nx, shape.ny) == (7, 2)
    assert tiling.fixed_grid_tiles(ext, 100).count() == 14


def test_bad_n_is_rejected(sides):
    _, _, _, ext = sides
    with pytest.raises(ValueError):
        tiling.heatmap_grid_params(ext, 1)


def test_step_below_one_fails(spark):
    ext = spark.createDataFrame([("c", 0.0, 0.0, 3.0, 3.0, 4, 3.0, 3.0)],
                                "case_id string, xmin double, ymin double, xmax double, ymax double, "
                                "n_objects long, span_x double, span_y double")
    with pytest.raises(Exception, match="step below 1"):
        tiling.heatmap_tiles(tiling.heatmap_grid_params(ext, 32)).collect()
