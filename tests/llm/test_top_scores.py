"""Top scores against all products."""

import numpy as np

from shopledger.llm.top_scores import search, top_scores


def test_top_scores_equal_all_products(spark):
    random = np.random.default_rng(9)
    values = random.integers(-300, 300, (1200, 6))
    values[100:400] = values[7]
    rows = [(int(k), [int(x) for x in v]) for k, v in enumerate(values)]
    odd = [(5000, None), (5001, [1, None, 2, 3, 4, 5]), (None, rows[0][1]), (5002, [1, 2]), (5003, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(3)
    asked = table.where("vec_id % 40 = 0 OR vec_id > 4999")
    asked = asked.union(asked.where("vec_id < 100"))  # asked twice, answered once
    found = {}
    for r in top_scores(table, asked).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for k in range(0, 1200, 40):
        scores = values @ values[k]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != k)[:5]
        assert sorted(found.pop(k)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert found == {}
    assert top_scores(table.limit(0), table.limit(0)).collect() == []


def test_queries_stop_before_groups_that_cannot_qualify():
    random = np.random.default_rng(3)
    centres = random.integers(-3000, 3000, (40, 16))
    vectors = (centres[random.integers(0, 40, 20_000)] + random.integers(-90, 90, (20_000, 16))).astype(float)
    ids = np.arange(20_000)
    best, resolved = search(ids, vectors, ids[::100], vectors[::100], 5)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(200), ids[::100]] = -np.inf
    assert (best.scores == np.sort(scores, axis=1)[:, :-6:-1]).all()
    assert resolved < scores.size / 4
