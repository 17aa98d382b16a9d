"""Find secrets in every version of every text, scanning no content twice.

A ledger remembers, for each content (by SHA-256) and each version of a rule, what was
found.  A run scans only pairs that the ledger lacks, appends them, and joins findings
back to all rows that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.matches import match_spans
from shopledger.llm.storage import read_table
from shopledger.session import new_workspace


@dataclass(frozen=True)
class Rule:
    """A pattern; ``group`` must have at least ``least`` characters.  Raise ``version`` with each change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_LEDGER = "blob binary, kind string, version int, spans array<struct<start: int, end: int>>"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each row's ``text``, using and extending the ledger at ``ledger_path``.

    Returns ``doc_id`` and ``spans`` (``start``, ``rank`` of the rule, ``end``, ``kind``, in
    this order), one row per input row.  NULL texts count as empty.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = versions.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"))
    current = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]
    pairs = texts.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).withColumn("rule", F.explode(F.array(*current)))
    pairs = pairs.select("blob", "doc_id", "rule.*")
    unseen = pairs.join(_ledger(spark, ledger_path), ["blob", "kind", "version"], "left_anti")
    wanted = unseen.groupBy("blob", "doc_id").agg(F.collect_set("kind").alias("kinds"))
    # A NULL id is a place like any other.
    scanned = texts.alias("t").join(
        wanted.alias("w"), (F.col("t.blob") == F.col("w.blob")) & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id"))
    ).select("t.blob", "text", "kinds")
    found = reduce(
        DataFrame.union,
        [
            scanned.where(F.array_contains("kinds", rule.kind)).select(
                "blob",
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.version).alias("version"),
                F.filter(
                    match_spans(F.col("text"), rule.pattern, rule.group), lambda s: F.length(s["found"]) >= rule.least
                ).alias("spans"),
            )
            for rule in rules
        ],
    )
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found.withColumn("spans", plain).dropDuplicates(["blob", "kind"]).write.mode("append").parquet(ledger_path)

    ranks = spark.createDataFrame([(r.kind, r.version, k) for k, r in enumerate(rules)], "kind string, version int, rank int")
    known = _ledger(spark, ledger_path).where(F.size("spans") > 0).join(ranks, ["kind", "version"])
    spans = F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank"), s["end"].alias("end"), F.col("kind"))
    )
    by_blob = known.withColumn("spans", spans).groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")
    )
    return texts.drop("text").join(by_blob, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(by_blob.schema["spans"].dataType)).alias("spans")
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents of a data folder, with a new ledger."""
    found = scan_versions(read_table(spark, root, "documents"), f"{new_workspace(spark, 'secrets')}/ledger")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(_count(rule.kind) for rule in RULES),
        F.sha2(listed.cast("binary"), 256).alias("base_sha256"),
        listed.alias("spans"),
    )
