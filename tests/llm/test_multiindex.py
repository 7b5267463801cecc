"""Vector links against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rentlens.llm import multiindex


def brute(rows):
    ok = {i: np.array(v, float) for i, v, label, _ in rows if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    label = {i: x for i, _, x, _ in rows}
    near = {i: [j for j in ok if j != i and label[i] == label[j] and len(ok[i]) == len(ok[j])
                and ok[i] @ ok[j] / np.linalg.norm(ok[i]) / np.linalg.norm(ok[j]) >= 0.98] for i in ok}
    group = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            for j in others:
                if group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (len(near.get(i, [])), group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("cell,block", [(256, 1024), (4, 8)])
def test_links_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(multiindex, "CELL", cell)
    monkeypatch.setattr(multiindex, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.normal(size=(12, 16)):
        for _ in range(12):
            rows.append((centre + rng.normal(size=16) * rng.choice([0.05, 0.12, 0.2])).tolist())
    rows += [rows[0]] * 9 + [[2 * x for x in rows[0]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.1], [1.0], [1.0]]
    table = [(i, v, None if i % 17 == 0 else i % 2, 1) for i, v in enumerate(rows)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, n_links int")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in multiindex.linked(df, recall=1.0).collect()} == brute(table)
    assert multiindex.linked(df.limit(0)).collect() == []


def test_repeated_and_incomparable_rows_come_out_once_each(spark):
    rows = [(1, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "a", [0.0, 1.0]), (3, None, [1.0, 0.0]), (3, None, [1.0, 0.0]), (4, "a", None), (5, "a", [0.0, 0.0]), (6, "a", [1.0, None])]
    found = multiindex.linked(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"))
    got = sorted(tuple(r) for r in found.collect())
    assert got == [(1, 1, 1, True)] * 2 + [(2, 0, 2, True)] + [(3, 0, 3, True)] * 2 + [(i, 0, i, True) for i in (4, 5, 6)]


def test_missing_and_shared_ids(spark):
    near = [1.0, 0.1]
    rows = [(None, "a", [1.0, 0.0]), (None, "a", near), (None, "b", [1.0, 0.0]), (7, "b", near), (5, "c", [1.0, 0.0]), (5, "c", near), (5, "c", [0.0, 1.0])]
    found = multiindex.linked(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"))
    got = sorted(map(tuple, found.collect()), key=repr)
    want = [(None, 1, None, True)] * 2 + [(None, 1, 7, False), (7, 1, 7, True), (5, 1, 5, True), (5, 1, 5, True), (5, 0, 5, True)]
    assert got == sorted(want, key=repr)


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    far1, far2 = rng.random((20, 6)), rng.random((20, 7))
    for most in (1, 5, 100):
        seen = [[] for _ in range(20)]
        for rows, cells in multiindex.traversal(far1, far2, 0.8, most):
            for row, cell in zip(rows, cells, strict=True):
                seen[row].append(cell)
        for row, cells in enumerate(seen):
            total = (far1[row][:, None] + far2[row]).ravel()
            nearest = np.argsort(total, kind="stable")
            assert cells == nearest[total[nearest] <= 0.8][:most].tolist()


def test_visits_stay_few_and_recall_high_as_the_grid_grows():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(8000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for codes in (4, 16, 48):
        books = multiindex.codebook(unit[:, :32], codes), multiindex.codebook(unit[:, 32:], codes)
        most = multiindex.visits_needed(unit, books, 0.98, multiindex.RECALL)
        other = unit + rng.normal(size=unit.shape) * 0.2 / 8  # made-up copies, most of them just within the distance
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        near = (unit * other).sum(1) >= 0.98
        own, rows, cells = multiindex.visits(unit, books, 0.04, most)
        goal, back, origins = multiindex.visits(other, books, 0.04, most)
        met = own == goal
        met[rows[cells == goal[rows]]] = True
        met[back[origins == own[back]]] = True
        assert near.sum() > 2000 and met[near].mean() >= 0.99
        assert most <= 24, (codes, most)
