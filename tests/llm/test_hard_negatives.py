"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest

from filmrank.llm import hard_negatives as hard

SCHEMA = "vec_id long, vector array<int>, label int, block int, low string"


def made_rows():
    """Clusters, equal vectors, ties, zeros, short vectors and nulls."""
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 200, (6, 8))
    rows = [(i, np.floor(centres[i % 6] + draw.normal(0, 5 + i % 40, 8)).astype(int).tolist(), int(draw.integers(3)), 1, "x") for i in range(400)]
    rows += [(400 + i, [10, 20, 30, 40, 50, 60, 70, 80], i % 2, 1, "x") for i in range(80)]
    rows += [(500, [0] * 8, 1, 1, None), (501, [5, 6], 0, 1, "x"), (502, [], 0, 1, "x"), (600, None, 1, 1, "x"), (601, [1, None], 1, 1, "x"), (602, [1], None, 1, "x"),
             (None, [1, 2], 1, 1, "x"), rows[7], rows[40], rows[40], *rows[:400:9]]
    return rows


def searched_plainly(rows, anchors, positives, negatives):
    rows = [(i, np.array(v + [0] * (8 - len(v))), y) for i, v, y, *_ in rows if None not in (i, v, y) and None not in v]
    for anchor, vector, label in {r[0]: r for r in rows if r[0] in anchors}.values():
        scored = sorted((-int(vector @ v), i, y) for i, v, y in rows)
        for s, i in dict.fromkeys([(-s, i) for s, i, y in scored if y == label and i != anchor][:positives]):
            fit = [(-n, j) for n, j, y in scored if y != label and 50 * s <= -100 * n <= 95 * s]
            yield from ((anchor, i, k + 1, j, s, n) for k, (n, j) in enumerate(fit[:negatives]))


@pytest.mark.parametrize("tree", [hard.TREE, 60])
def test_equals_a_search_through_all_rows(spark, monkeypatch, tree):
    monkeypatch.setattr(hard, "TREE", tree)
    rows = made_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard.hard_negatives(df, df.where("vec_id % 20 = 0 or vec_id > 498"))
    anchors = {i for i, *_ in rows if i is not None and (i % 20 == 0 or i > 498)}
    wanted = sorted(searched_plainly(rows, anchors, 5, 3))
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 50


def test_far_nodes_are_left_out(monkeypatch):
    draw = np.random.default_rng(4)
    centres = np.eye(16)[:10] * 1000
    vectors = np.floor(np.repeat(centres, 300, axis=0) + draw.normal(0, 3, (3000, 16)))
    ids, labels = np.arange(3000), np.zeros(3000, np.int64)
    tree, scored = hard.CoverTree(vectors), []
    assert sorted(np.concatenate([rows for _, _, rows, _ in tree.nodes])) == list(ids)
    verify = hard.Search._verify
    monkeypatch.setattr(hard.Search, "_verify", lambda self, searches, rows, *rest: (scored.append(len(searches) * len(rows)), verify(self, searches, rows, *rest)))
    search = hard.Search(vectors[::300], np.arange(10), ids[::300], labels[:10], np.full(10, -np.inf), np.full(10, np.inf), True, 5)
    search.add(tree, vectors, ids, labels)
    assert sum(scored) < 10 * 3000 / 4
    for i, own in enumerate(ids[::300]):
        wanted = sorted((-s, j) for j, s in enumerate(vectors @ vectors[own]) if j != own)[:5]
        assert list(search.found[i]) == [j for _, j in wanted]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard.hard_negatives(none, none).count() == 0
    some = spark.createDataFrame([(1, [1, 2], 1, 1, "x")], SCHEMA)
    assert hard.hard_negatives(some, some).count() == 0
