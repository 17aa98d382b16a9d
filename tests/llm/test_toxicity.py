"""Insult scores: held-out accuracy, hidden insults, and odd rows.

The labelled sentences are made up for the test.
"""

import os
import random

from pyspark.sql import functions as F

from shopledger.llm.storage import read_table
from shopledger.llm.toxicity import fit_insults, run_toxicity, with_toxicity


def test_held_out_accuracy(spark, data_root):
    # About one label in twenty of these tables has no insult to support it.
    root = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    rows = run_toxicity(spark, root).join(labels, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    spared = [1 - r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) / len(caught) > 0.85 and sum(spared) / len(spared) > 0.97


def test_hidden_insults_and_odd_rows(spark):
    pick = random.Random(1)
    plain = ["".join(pick.choice("aeiou" if k % 2 else "bdlmnrst") for k in range(n)) for n in range(2, 9) for _ in range(60)]
    sentence = lambda *extra: " ".join([*(pick.choice(plain) for _ in range(12)), *extra])
    labelled = [(sentence(pick.choice(["idiot", "moron", "clown"])), 1) for _ in range(150)]
    labelled += [(sentence(), 0) for _ in range(300)]
    model = fit_insults(*zip(*labelled))
    texts = ["an idxiot", "an i.d.i.o.t", "an i d i o t", "1d10t", "CLOWN!", sentence(), "", None]
    table = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, score long")
    found = [r.toxicity for r in with_toxicity(table, model, "toxicity").orderBy(F.col("score")).collect()]
    assert min(found[:5]) > 0.5 > max(found[5:])
    assert with_toxicity(table.limit(0), model).collect() == []
    assert fit_insults([], []).score(table.toArrow().column(0).combine_chunks()).max() < 0.5
