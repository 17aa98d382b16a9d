"""Benchmark passages: the index against a plain search over every position."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from shopledger.llm import positional_index
from shopledger.llm.positional_index import benchmark_hits, build_index, find_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, items):
    rows = []
    for doc_id, text in documents:
        words, hit, seen = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            for at in range(max(1, len(own) - 9)) if own else []:
                phrase = own[at : at + 10]
                for start in range(len(words) - len(phrase) + 1):
                    if words[start : start + len(phrase)] == phrase:
                        hit |= set(range(start, start + len(phrase)))
                        seen.add(item_id)
        names = ",".join(sorted(str(i) for i in seen if i is not None))
        digest = hashlib.sha256(names.encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(seen - {None}), digest, bool(hit)))
    return rows


def _small_corpus():
    pick = random.Random(5)
    vocabulary = ["the", "of", "Été", "a1", "ÉTÉ", "x", "naïve", "zz"]
    text = lambda n: pick.choice([" ", ", ", "-"]).join(pick.choice(vocabulary) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([30, 12, 10, 3, 1, 0])] + [(7, None), (None, text(11))]
    items += [(0, items[0][1])]
    documents = [(k, text(pick.choice([0, 1, 5, 40]))) for k in range(60)]
    documents += [(100, items[0][1].upper().replace("É", "É")), (101, "x " + items[1][1] + " " + items[2][1])]
    documents += [(102, None), (102, None), (103, ""), (None, items[1][1]), (104, "  .,!"), (105, text(4000))]
    return documents, items


def test_hits_equal_a_plain_search(spark, monkeypatch):
    documents, items = _small_corpus()
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("id", F.lit(None))
    asked = spark.createDataFrame(items, "item_id long, text string")
    key = lambda row: tuple((x is not None, x) for x in row)
    wanted = sorted(_expected(documents, items), key=key)
    assert sorted(map(tuple, benchmark_hits(table, asked).collect()), key=key) == wanted
    monkeypatch.setattr(positional_index, "ITEMS_AT_ONCE", 4)
    assert sorted(map(tuple, benchmark_hits(table, asked).collect()), key=key) == wanted


def test_proximity_and_empty_tables(spark):
    documents = spark.createDataFrame(
        [(1, "one two stray three four"), (2, "one two three four"), (3, "four three two one")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    index = build_index(documents)
    near = {r.id: r["items"] for r in find_items(index, items, slop=1).collect()}
    exact = {r.id: r["items"] for r in find_items(index, items).collect()}
    assert exact == {1: [], 2: ["a"], 3: []}
    assert near == {1: ["a"], 2: ["a"], 3: []}
    assert benchmark_hits(documents.limit(0), items).collect() == []
    assert not any(r.contaminated for r in benchmark_hits(documents, items.limit(0)).collect())
