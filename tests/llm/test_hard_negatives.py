"""Hard negatives against comparing everything, and the tree's promise to miss nothing."""

import numpy as np
import pyarrow as pa
import pytest

from shopledger.llm.hard_negatives import Tree, _visits, hard_negatives, products


def by_comparing(rows, anchors, percent=80):
    result = set()
    for a, label, vector in anchors:
        scores = [(-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != a]
        for high, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            near = sorted(s for s in scores if s[2] != label and percent * -high <= 100 * -s[0] <= 100 * -high)
            result |= {(a, positive, n, i, -high, -s) for n, (s, i, _) in enumerate(near[:5], 1)}
    return result


def clustered(count, seed=4, spread=12):
    random = np.random.default_rng(seed)
    centres = random.integers(-200, 200, (9, 6))
    return centres[random.integers(0, 9, count)] + random.integers(-spread, spread + 1, (count, 6))


def test_negatives_equal_comparing_all_rows(spark):
    values = clustered(900)
    values[100:300] = values[7]  # one vector on many rows: ties everywhere
    rows = [(i, i * 7 % 4, v.tolist()) for i, v in enumerate(values)]
    odd = [(5000, 1, None), (5001, None, rows[0][2]), (5002, 1, [1, None, 2, 3, 4, 5]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, leaf string")
    asked = table.where("vec_id % 30 = 0 OR vec_id >= 5000")
    result = [tuple(r) for r in hard_negatives(table.repartition(3), asked.union(asked.where("vec_id < 100"))).collect()]
    assert len(result) == len(set(result))
    assert set(result) == by_comparing(rows, rows[::30])


def test_short_vectors_and_tiny_tables(spark):
    schema = "vec_id long, label int, vector array<long>"
    rows = [(1, 0, [5, 5]), (2, 0, [4]), (3, 1, [4, 0]), (4, 1, [-9, 0]), (5, 2, [])]
    table = spark.createDataFrame(rows, schema)
    filled = [(i, l, (v + [0, 0])[:2]) for i, l, v in rows]
    assert {tuple(r) for r in hard_negatives(table, table).collect()} == by_comparing(filled, filled)
    assert hard_negatives(table.limit(0), table.limit(0)).collect() == []
    assert hard_negatives(table, table.limit(0)).collect() == []


def test_search_skips_subtrees_but_misses_no_row_in_its_window():
    vectors = clustered(20_000, spread=3)
    square = float((vectors**2).sum(axis=1).max())
    tree = Tree(vectors[::10], square, len(vectors) * 10)
    leaf, ranges = tree.place(vectors)
    for node, point, branch, near, far in ranges:
        tree.nodes[node].near[point, branch], tree.nodes[node].far[point, branch] = near, far
    anchors = vectors[:50]
    scores = products(anchors, vectors)
    most = scores.max(axis=1)[:, None]
    least = most - most // 20
    visited = set(zip(*(x.tolist() for x in tree.visit(anchors, least, most))))
    inside = (scores >= least) & (scores <= most)
    assert {(a, leaf[r]) for a, r in zip(*np.nonzero(inside))} <= visited
    assert len(visited) < 0.5 * len(anchors) * tree.leaves


@pytest.mark.parametrize("size", [100, 10**8])
def test_products_are_exact(size):
    random = np.random.default_rng(1)
    a, b = random.integers(-size, size, (2, 5, 64))
    assert products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_an_anchor_is_sent_once_to_each_block():
    vectors = clustered(20_000, spread=3)
    tree = Tree(vectors[::10], float((vectors**2).sum(axis=1).max()), len(vectors) * 10)
    leaf, ranges = tree.place(vectors)
    for node, point, branch, near, far in ranges:
        tree.nodes[node].near[point, branch], tree.nodes[node].far[point, branch] = near, far
    tree.deal(dict(zip(*(x.tolist() for x in np.unique(leaf, return_counts=True)))), 9_000)
    lists = [[v] for v in vectors[:100].tolist()]
    batch = pa.RecordBatch.from_pydict(
        {"vec_id": range(100), "vector": [v for v, in lists], "least": [[-(2**62)]] * 100, "most": [[2**62]] * 100}
    )
    visits = pa.Table.from_batches(_visits([batch], tree))
    pairs = list(zip(visits["vec_id"].to_pylist(), visits["block"].to_pylist()))
    assert len(pairs) == len(set(pairs)) == 100 * len({b for _, b in pairs}) < 100 * len(np.unique(leaf))
    assert {x for leaves in visits["leaves"].to_pylist() for x in leaves} == set(leaf.tolist())
