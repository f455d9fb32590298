"""Nearest neighbours, against all inner products."""

import numpy as np

from clickspark.llm import neighbours
from clickspark.llm.neighbours import hilbert_keys, nearest, search_windows, build_curves, usable


def test_hilbert_curve_moves_one_cell_at_a_time():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_results_equal_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    values = rng.standard_normal((1500, 16))
    values[200:600] = values[5] + 0.05 * rng.standard_normal((400, 16))
    values[700:900] = values[700]  # many ties
    rows = [(i * 2, v.tolist()) for i, v in enumerate(values)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [1.0] * 15 + [None]), (9060, [float("nan")] * 16), (9080, [1.0]), (9100, [])]
    again = [(i, v) for i, v in rows[::7]] + [(i, [x - 1 for x in v]) for i, v in rows[:40]]  # repeated, and with a smaller vector
    table = spark.createDataFrame(rows + odd + again, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.arange(1500) * 2
    assert set(found) == set(ids[ids % 20 == 0].tolist())
    for query, answer in found.items():
        scores = (values * values[query // 2]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert [v for v, _ in answer] == ids[order].tolist()
        assert np.allclose([s for _, s in answer], scores[order], rtol=1e-12)
    near = search_windows(build_curves(usable(table)), 20, 20).where("query_id between 400 and 1198").collect()
    expected = {(q, v) for q, answer in found.items() if 400 <= q <= 1198 for v, _ in answer}
    assert len({(r.query_id, r.vec_id) for r in near} & expected) > 0.5 * len(expected)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (3, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(table).collect()] == [(0, 1, 3, 0.5)]
    assert nearest(table.limit(0)).count() == 0
