"""Deal documents out to shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards.  It starts with one shard for everything;
a shard over its byte limit splits on the next bit of the hash, and only that one.  So
a growing corpus moves few documents, and a document's shard follows from its id alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import read_table, stored

SHARD_BYTES = 32_000_000
#: Bits looked at beyond those that an even spread would need.
SPARE_BITS = 5


def _prefix(depth: int | Column) -> Column:
    """The first bits of the hash; 0 bits give 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", "hash", 64 - depth))


def assign_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document, such that no shard holds more than ``shard_bytes`` of text.

    Returns ``doc_id``, ``n_bytes``, ``shard`` (its hash prefix in binary digits, ``*`` for
    no digit) and ``fits``.  Rows with the same id cannot be told apart and stay together;
    ``fits`` is false where such rows, or a single text, exceed the limit.  NULL texts
    count as 0 bytes, and NULL ids share one hash.
    """
    spark = documents.sparkSession
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    open_rows = documents.select("doc_id", n_bytes.alias("n_bytes"), F.xxhash64("doc_id").alias("hash"))
    open_rows = stored(spark, open_rows, "document-sizes")
    assigned, low = [], 0
    total = open_rows.agg(F.sum("n_bytes")).first()[0] or 0
    high = min(64, max(0, math.ceil(math.log2(max(total / shard_bytes, 1)))) + SPARE_BITS)
    while True:
        cells = open_rows.groupBy(_prefix(high).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("hash"), F.max("hash").alias("last")
        )
        # A cell belongs to the shortest of its prefixes whose shard is small enough.
        depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
        depths = depths.withColumn("prefix", _prefix(F.col("depth")))
        shards = depths.groupBy("depth", "prefix").agg(
            F.sum("n_bytes").alias("held"), (F.min("hash") == F.max("last")).alias("single")
        )
        closed = shards.where((F.col("held") <= shard_bytes) | F.col("single"))
        directory = depths.join(closed, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix", "held")).alias("shard")
        )
        placed = open_rows.withColumn("cell", _prefix(high)).join(directory, "cell", "left")
        placed = stored(spark, placed.drop("cell"), "shard-directory")
        assigned.append(placed.where("shard IS NOT NULL"))
        open_rows = placed.where("shard IS NULL").drop("shard")
        if open_rows.isEmpty():
            break
        low, high = high + 1, min(64, high + SPARE_BITS)
    digits = F.lpad(F.conv(F.col("shard.prefix").cast("string"), 10, 2), F.col("shard.depth"), F.lit("0"))
    return reduce(DataFrame.union, assigned).select(
        "doc_id",
        "n_bytes",
        F.when(F.col("shard.depth") == 0, "*").otherwise(digits).alias("shard"),
        (F.col("shard.held") <= shard_bytes).alias("fits"),
    )


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of all documents of a data folder."""
    return assign_shards(read_table(spark, root, "documents"))
