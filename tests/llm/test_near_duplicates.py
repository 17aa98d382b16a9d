"""Near duplicates: classes against a comparison of all pairs."""

import random

import pyarrow as pa

from shopledger.llm.components import connected_components
from shopledger.llm.near_duplicates import jaccard, near_duplicates, shortest_prefix


def _shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 0


def _classes(documents):
    sets = [_shingles(t) for _, t in documents]
    parent = list(range(len(documents)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(documents)):
        for j in range(i):
            if _similarity(sets[i], sets[j]) >= 0.8:
                parent[root(i)] = root(j)
    ids = [d for d, _ in documents]
    return [min(ids[j] for j in range(len(ids)) if root(j) == root(i)) for i in range(len(ids))]


def _corpus():
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(3))
    documents = []
    for group, size in enumerate([1, 1, 1, 2, 2, 3, 5, 40]):
        base = [word() for _ in range(pick.choice([30, 150, 400]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.randrange(max(2, len(base) // 50))):
                copy[pick.randrange(len(copy))] = word()
            documents.append(" ".join(copy))
    documents += [documents[3], documents[3], "one two", "one two", "one two three", "a", "\x0b"]
    pick.shuffle(documents)
    return list(enumerate(documents, 10))


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("shopledger.llm.near_duplicates.BLOCK_TEXTS", 15)
    documents = _corpus()
    blank = [k for k, (_, t) in enumerate(documents) if t == "\x0b"]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in near_duplicates(table).collect()}
    assert [rows[d].class_id for d, _ in documents] == _classes(documents)
    sets = {t: _shingles(t) for _, t in documents}
    links = {t: sum(_similarity(own, s) >= 0.8 for other, s in sets.items() if other != t) for t, own in sets.items()}
    assert [rows[d].n_links for d, _ in documents] == [links[t] for _, t in documents]
    assert all(rows[documents[k][0]].n_copies == 1 for k in blank)
    assert {rows[d].n_copies for d, t in documents if t == "one two"} == {2}


def test_missing_texts_and_ids(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "same text"), (4, "same text"), (None, "same text"), (5, "x y")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = sorted((r.doc_id or 0, r.class_id) for r in found)
    assert classes == [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []


def test_jaccard_is_exact():
    texts = [t for _, t in _corpus()]
    left, right = texts, texts[1:] + texts[:1]
    expected = [_similarity(_shingles(a), _shingles(b)) for a, b in zip(left, right)]
    assert list(jaccard(pa.array(left), pa.array(right))) == expected


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(301)}, 900: 900, 901: 900}


def test_shorter_prefix_for_more_recall():
    assert shortest_prefix(0.8, 0.9) > shortest_prefix(0.8, 0.999)


def test_copies_unlike_each_other_join_their_original(spark, monkeypatch):
    monkeypatch.setattr("shopledger.llm.near_duplicates.BLOCK_TEXTS", 7)
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    original = [word() for _ in range(400)]
    documents = [" ".join(original)]
    for _ in range(60):
        copy = list(original)
        for at in pick.sample(range(0, 400, 8), 8):
            copy[at] = word()
        documents.append(" ".join(copy))
    sets = [_shingles(t) for t in documents]
    assert all(_similarity(sets[0], s) >= 0.8 for s in sets)
    assert sum(_similarity(a, b) >= 0.8 for a in sets[1:] for b in sets[1:] if a != b) < 60
    table = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    joined = sum(r.class_id == 0 for r in near_duplicates(table).collect())
    assert joined >= 60
