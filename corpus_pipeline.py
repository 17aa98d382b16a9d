"""Prepare a text corpus for training: filter, deduplicate, decontaminate, anonymise, pack.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before it
kept, and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.near_duplicates import near_duplicates
from shopledger.llm.packing import pack_documents
from shopledger.llm.positional_index import benchmark_hits
from shopledger.llm.storage import read_table, stored
from shopledger.llm.surrogates import replace_personal_data
from shopledger.llm.toxicity import train, with_toxicity


def _unused(docs: DataFrame, name: str) -> str:
    """A name that no column of the documents has."""
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of that column.

    Ids may be missing or repeated, so decisions are joined on rows.  Documents come from
    stored files, which give a row the same number whenever they are read.
    """
    row = _unused(docs, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the insult model, trained on the labelled ones, does not reject."""
    model = train(docs, read_table(spark, root, "labels"))
    score = _unused(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Documents without an id go before those with one.  Different texts stay, also under one id.
    """
    numbered, row = _numbered(docs)
    classes = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "class_id")
    classes = stored(spark, classes, "classes")
    shared = classes.groupBy("class_id").count().where("count > 1").select("class_id")
    members = classes.join(shared, "class_id").join(numbered.select(row, "doc_id"), row)
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first"))
    later = members.join(first, "class_id").where(F.col(row) != F.col("first")).select(row)
    return numbered.join(later, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    numbered, row = _numbered(docs)
    hits = benchmark_hits(numbered.select(F.col(row).alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    hit = hits.where("contaminated").select(F.col("doc_id").alias(row))
    return numbered.join(hit, row, "left_anti").select(docs.columns)


def replace_identities(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    return replace_personal_data(docs, spark.conf.get("spark.shopledger.surrogateKey", "local key"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_first_copies),
    ("benchmark", drop_contaminated),
    ("personal_data", replace_identities),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing each result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), name)
    return docs
