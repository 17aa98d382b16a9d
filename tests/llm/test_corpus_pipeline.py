"""Every stage of the corpus pipeline on rows with missing and repeated ids, and on no rows.

The texts and the insult are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from shopledger.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(3, 9))) for _ in range(words))


WORDS = prose("vocabulary", 300).split()


def plain(seed):
    """A text in the words that all texts share, as in a language."""
    return " ".join(random.Random(seed).choices(WORDS, k=60))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(i, plain(i) + (" blorgfink" if i % 2 else "")) for i in range(200)]
    rows = [(i, t, "en", "a", len(t)) for i, t in labelled]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i, _ in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", prose("item", 15))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, stage, texts, root):
    """The texts that a stage keeps; the ids are missing or all the same."""
    rows = [(None if i % 2 else 7, t, "en", "a", 0) for i, t in enumerate(texts)]
    docs = stored(spark, spark.createDataFrame(rows, SCHEMA).repartition(2), "test-documents")
    result = stage(spark, docs, root)
    assert result.columns == docs.columns
    return sorted((r.text or "" for r in result.collect()))


def test_copies_go_and_different_texts_of_one_id_stay(spark, root):
    same, other = prose("same"), prose("other")
    near = same + " addition"
    found = kept(spark, pipeline.keep_first_copies, [same, same, near, other, prose("third"), None, ""], root)
    assert len([t for t in found if t.startswith(same)]) == 1
    assert [t for t in found if not t.startswith(same)] == sorted(["", "", other, prose("third")])


def test_contaminated_texts_go_with_and_without_an_id(spark, root):
    passage = prose("item", 15)
    texts = [f"{prose(1)} {passage}", f"{passage} {prose(2)}", prose(3), prose(4), None]
    assert kept(spark, pipeline.drop_contaminated, texts, root) == sorted([prose(3), prose(4), ""])


def test_rows_with_the_insult_are_rejected(spark, root):
    clean = [plain(1000 + i) for i in range(6)]
    more = [(None if i % 2 else 5000, t, "en", "b", 0) for i, t in enumerate([*clean, f"{plain(5000)} blorgfink", None])]
    docs = spark.read.parquet(f"{root}/documents.parquet").union(spark.createDataFrame(more, SCHEMA))
    result = pipeline.drop_toxic(spark, docs.withColumn("toxicity", F.lit("x")), root)
    assert result.columns == [*docs.columns, "toxicity"]
    found = result.collect()
    assert sorted(r.text or "" for r in found if r.source == "b") == sorted([*clean, ""])
    assert {r.doc_id for r in found if r.source == "a"} == set(range(0, 200, 2))


def test_personal_data_is_replaced_and_everything_is_packed(spark, root):
    texts = ["write to ana.perez@example.org", "nothing here", None]
    found = kept(spark, pipeline.replace_identities, texts, root)
    assert len(found) == 3 and "nothing here" in found and not any("perez" in t for t in found)
    docs = spark.createDataFrame([(7, t, "en", "a", 0) for t in texts], SCHEMA)
    assert pipeline.pack(spark, docs, root).count() == 3


def test_no_documents_pass_through_every_stage(spark, root):
    docs = stored(spark, spark.createDataFrame([], SCHEMA), "test-documents")
    for name, stage in pipeline.STAGES:
        docs = stored(spark, stage(spark, docs, root), name)
        assert docs.count() == 0, name
    assert os.environ["TOKENIZER_DIR"]
