"""Repeated passages: the job against a plain dictionary of all windows."""

import random
import re

from shopledger.llm import repeated_passages
from shopledger.llm.repeated_passages import remove_repeated_passages


def _expected(documents):
    first, rows = {}, []
    words_of = [(d, re.findall("[^\x20\x09-\x0d]+", t or "")) for d, t in documents]
    for doc_id, words in words_of:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, words in words_of:
        gone = set()
        for at in range(len(words) - 12):
            if doc_id is not None and first[tuple(words[at : at + 13])] < doc_id:
                gone |= set(range(at, at + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        rows.append((doc_id, len(words), len(gone), kept))
    return rows


def _corpus():
    pick = random.Random(3)
    word = lambda: pick.choice(["the", "é\xa0x", "of", "aa", "ü", "b.", "c", "日本"]) + str(pick.randrange(9))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 60, 200)]
    documents = []
    for doc_id in range(120):
        parts = [[word() for _ in range(pick.randrange(30))], pick.choice(passages), [word()]]
        if pick.random() < 0.4:
            passage = pick.choice(passages)
            parts.append(passage[pick.randrange(10) :])
        pick.shuffle(parts)
        documents.append((doc_id, pick.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    pick.shuffle(documents)
    loop = " ".join(["again"] * 500)
    return documents + [
        (500, None), (501, ""), (502, " \n "), (503, documents[0][1]), (503, documents[1][1]),
        (503, documents[1][1]), (None, documents[2][1]), (504, loop), (505, loop), (506, loop + " end"),
    ]


def test_removed_words_equal_a_plain_search(spark, monkeypatch):
    documents = _corpus()
    key = lambda row: (row[0] is not None, *map(str, row))
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    expected = sorted(_expected(documents), key=key)
    assert sorted(map(tuple, remove_repeated_passages(table).collect()), key=key) == expected
    assert remove_repeated_passages(table.limit(0)).collect() == []
