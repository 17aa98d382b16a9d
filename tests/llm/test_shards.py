"""Sharding: against a directory that splits one bucket at a time."""

import random

from pyspark.sql import functions as F

from shopledger.llm.shards import assign_shards


def _split(rows, limit, prefix=""):
    if sum(n for _, n, _ in rows) <= limit or len({h for _, _, h in rows}) < 2:
        return {(d, prefix or "*") for d, _, _ in rows}
    halves = ([r for r in rows if r[2][len(prefix)] == bit] for bit in "01")
    return set().union(*(_split(half, limit, prefix + bit) for bit, half in zip("01", halves) if half))


def test_shards_equal_repeated_splitting(spark):
    pick = random.Random(8)
    rows = [(k, "é" * pick.choice([0, 3, 40, 90])) for k in range(800)]
    rows += [(1000, "x" * 5000), (1001, None), (1002, "y" * 600), (1002, "z" * 600), (None, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = table.select("doc_id", F.octet_length("text"), F.xxhash64("doc_id")).collect()
    hashed = [(d, n or 0, format(h % 2**64, "064b")) for d, n, h in hashes]
    for limit in (1000, 10**9):
        found = assign_shards(table, limit).collect()
        assert len(found) == len(rows)
        assert {(r.doc_id, r.shard) for r in found} == _split(hashed, limit)
        assert {r.doc_id for r in found if not r.fits} == ({1000, 1002} if limit == 1000 else set())
    assert assign_shards(table.limit(0)).collect() == []
