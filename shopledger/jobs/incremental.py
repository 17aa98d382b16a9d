"""Incremental refresh: update the four marts from the rows added since the last run.

Every input row has an *origin*, the file it was first written to (rows moved
by a close keep theirs).  Each run remembers the origins it has processed, so
the next run reads as new only rows from unseen origins; a close between runs
adds nothing new.  From the new rows it derives the new sale-line pairs -
new sales with all lines, plus old sales with new lines - and folds them into
small additive state:

* P&L: exact revenue, profit and settled-sale counts per month, with sales
  whose time was unreadable kept in a separate bucket that is placed in the
  month of the current ``as_of`` at publish time; expenses per month.
* Debtors: exact credit amount and line count per customer, and the distinct
  (customer, sale id) keys, kept as an append-only chain of folders.
* Sales facts: an append-only chain of folders of fact rows for new pairs with
  a readable time, plus a small volatile part rebuilt each run - pairs of
  sales with an unreadable time (their time is the current ``as_of``) and
  sales that still have no line.
* Inventory is rebuilt each run: it reads only the open tier, products and
  snapshots, none of which grows with the history.

A change to the product catalogue alters product names on old facts, so it
resets the state and the run processes everything once more.  State is
written to a fresh folder and committed by one row in the ``_runs`` log
before the marts are published; a stopped run leaves the previous state and
marts in place, and the next run catches up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopledger import DEFAULT_AS_OF
from shopledger.functions import as_timestamp, month_key, money
from shopledger.jobs.daily_refresh import MARTS
from shopledger.operators import cleaning
from shopledger.operators.pairing import is_credit, keyed_sales, line_amount, line_profit
from shopledger.plans.marts import FACT_COLUMNS, dec, inventory_status, margin, zero_if_null
from shopledger.sinks.commit_log import append_entry, new_version, read_entries
from shopledger.sinks.publish import publish_mart, publish_parts
from shopledger.sinks.tables import stored
from shopledger.sources.warehouse import Warehouse

RUN_LOG = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("as_of", StringType(), False),
        StructField("state_path", StringType(), False),
        StructField("fact_parts", StringType(), False),
        StructField("key_parts", StringType(), False),
    ]
)
SALE_TABLES = ["open_sales", "archived_sales"]
LINE_TABLES = ["open_lines", "archived_lines"]
INPUT_TABLES = SALE_TABLES + LINE_TABLES + ["expenses", "products"]
# Rows keep their origin when a close moves them between tiers, so origins are
# remembered per family of tables rather than per table.
FAMILY = {
    "open_sales": "sales",
    "archived_sales": "sales",
    "open_lines": "lines",
    "archived_lines": "lines",
    "expenses": "expenses",
    "products": "products",
}
IMPUTED = "imputed"
DATED = "dated"


def _as_text(as_of: str | dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else str(as_of)


class IncrementalState:
    """The state folders of the last committed run under ``<marts_root>/_incremental``."""

    def __init__(self, spark: SparkSession, marts_root: str):
        self.spark = spark
        self.root = f"{marts_root.rstrip('/')}/_incremental"
        self.log = f"{self.root}/_runs"

    def last_run(self):
        rows = read_entries(self.spark, self.log, RUN_LOG).orderBy(F.desc("run_id")).limit(1).collect()
        return rows[0] if rows else None

    def read(self, run, part: str, schema: str) -> DataFrame:
        if run is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{run['state_path']}/{part}")

    def chain(self, paths: str, schema: str) -> DataFrame:
        parts = [p for p in (paths or "").split(",") if p]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)


ORIGINS = "table_name string, origin string"
PNL = "month string, bucket string, r decimal(38,5), g decimal(38,5), n_sales bigint"
EXPENSES = "month string, e decimal(38,2), n_rows bigint"
DEBTS = "customer string, total decimal(38,5), n_lines bigint"
KEYS = "customer string, sale_id string"
IMPUTED_PAIRS = (
    "sale_id string, payment_method string, product_id string, quantity decimal(12,3), "
    "unit_cost decimal(10,2), unit_price decimal(10,2)"
)
LINELESS = "sale_id string, sold_at timestamp_ntz, payment_method string"
FACTS = (
    "month string, sold_at timestamp_ntz, payment_method string, product_id string, product_name string, "
    "quantity decimal(12,3), unit_cost decimal(10,2), unit_price decimal(10,2), subtotal decimal(18,2), "
    "gross_profit decimal(18,2)"
)


def _with_new_flag(rows: DataFrame, table: str, processed: DataFrame) -> DataFrame:
    seen = processed.where(F.col("table_name") == FAMILY[table]).select(
        F.col("origin").alias("_origin"), F.lit(False).alias("_seen_new")
    )
    return rows.join(seen, "_origin", "left").withColumn("_is_new", F.col("_seen_new").isNull()).drop("_seen_new")


def incremental_refresh(
    spark: SparkSession,
    warehouse_root: str,
    marts_root: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fold the rows added since the last run into the marts; returns (mart, row_count)."""
    wh = Warehouse(spark, warehouse_root)
    state = IncrementalState(spark, marts_root)
    run = state.last_run()
    run_id = new_version()
    state_path = f"{state.root}/state/{run_id}"

    sources = {t: wh.table_with_files(t).withColumnRenamed("_file", "_origin") for t in INPUT_TABLES}
    origins_now = None
    for t, df in sources.items():
        o = df.select(F.lit(FAMILY[t]).alias("table_name"), F.col("_origin").alias("origin"))
        origins_now = o if origins_now is None else origins_now.unionByName(o)
    origins_now = origins_now.distinct()
    processed = state.read(run, "origins", ORIGINS)
    products_changed = (
        origins_now.where(F.col("table_name") == "products")
        .join(processed.where(F.col("table_name") == "products"), ["table_name", "origin"], "left_anti")
        .limit(1)
        .count()
        > 0
    )
    if products_changed:
        run = None  # names on old facts may change: rebuild the state from every row
        processed = spark.createDataFrame([], ORIGINS)

    flagged = {t: _with_new_flag(df, t, processed) for t, df in sources.items()}
    raw_sales, raw_lines = (cleaning.tag_tiers(flagged[f"open_{t}"], flagged[f"archived_{t}"]) for t in ("sales", "lines"))
    is_new = F.col("_is_new")

    def typed_sales(rows: DataFrame) -> DataFrame:
        return keyed_sales(cleaning.clean_sale_rows(rows.drop("_origin", "_is_new"), as_of))

    def typed_lines(rows: DataFrame) -> DataFrame:
        return keyed_sales(cleaning.clean_line_rows(rows.drop("_origin", "_is_new")))

    products = cleaning.clean_products(sources["products"].drop("_origin"))
    # Every part of the state is derived from these two tables, so each is written once.
    new_sales = stored(spark, typed_sales(raw_sales.where(is_new)), "new-sales")
    new_lines = typed_lines(raw_lines.where(is_new))

    line_cols = ["sale_id", "product_id", "quantity", "unit_cost", "unit_price"]
    paired_new = new_sales.join(
        typed_lines(raw_lines).select(*line_cols, F.lit(True).alias("has_line")), "sale_id", "left"
    )
    if run is not None:
        paired_new = paired_new.unionByName(
            typed_sales(raw_sales.where(~is_new)).join(
                new_lines.select(*line_cols, F.lit(True).alias("has_line")), "sale_id", "inner"
            )
        )
    paired_new = stored(spark, paired_new, "new-pairs")
    bucket = F.when(F.col("time_imputed"), F.lit(IMPUTED)).otherwise(F.lit(DATED))
    dated_month = F.when(~F.col("time_imputed"), month_key("sold_at"))
    settled = ~is_credit()

    # P&L state
    pnl_delta = (
        paired_new.where(settled)
        .select(dated_month.alias("month"), bucket.alias("bucket"), line_amount().alias("r"), line_profit().alias("g"), F.lit(0).alias("n"))
        .unionByName(
            new_sales.where(settled).select(
                dated_month.alias("month"), bucket.alias("bucket"), F.lit(None).alias("r"), F.lit(None).alias("g"), F.lit(1).alias("n")
            ),
            allowMissingColumns=True,
        )
    )
    pnl = (
        state.read(run, "pnl", PNL)
        .select("month", "bucket", "r", "g", F.col("n_sales").alias("n"))
        .unionByName(pnl_delta.select("month", "bucket", F.col("r").cast(dec(38, 5)), F.col("g").cast(dec(38, 5)), "n"))
        .groupBy("month", "bucket")
        .agg(
            zero_if_null(F.sum("r"), 38, 5).alias("r"),
            zero_if_null(F.sum("g"), 38, 5).alias("g"),
            F.sum("n").cast("bigint").alias("n_sales"),
        )
    )
    new_expenses = cleaning.clean_expenses(flagged["expenses"].where("_is_new").drop("_origin", "_is_new"))
    expenses = (
        state.read(run, "expenses", EXPENSES)
        .unionByName(
            new_expenses.select(
                month_key("spent_on").alias("month"), F.col("amount").cast(dec(38, 2)).alias("e"), F.lit(1).cast("bigint").alias("n_rows")
            )
        )
        .groupBy("month")
        .agg(F.sum("e").cast(dec(38, 2)).alias("e"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    )

    # Debtor state
    credit_pairs = paired_new.where(is_credit())
    debts = (
        state.read(run, "debts", DEBTS)
        .unionByName(
            credit_pairs.select(
                "customer", line_amount().cast(dec(38, 5)).alias("total"), F.col("has_line").isNotNull().cast("bigint").alias("n_lines")
            )
        )
        .groupBy("customer")
        .agg(F.sum("total").cast(dec(38, 5)).alias("total"), F.sum("n_lines").cast("bigint").alias("n_lines"))
    )
    old_keys = state.chain(run["key_parts"] if run else "", KEYS)
    new_keys = (
        new_sales.where(is_credit()).select("customer", "sale_id").distinct().join(old_keys, ["customer", "sale_id"], "left_anti")
    )

    # Facts state
    names = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name")
    dated_pairs = paired_new.where(F.col("has_line").isNotNull() & ~F.col("time_imputed"))
    fact_delta = dated_pairs.join(names, "product_id", "left").select(
        month_key("sold_at").alias("month"),
        "sold_at",
        "payment_method",
        "product_id",
        "product_name",
        "quantity",
        "unit_cost",
        "unit_price",
        money(line_amount()).alias("subtotal"),
        money(line_profit()).alias("gross_profit"),
    )
    imputed_pairs = state.read(run, "imputed_pairs", IMPUTED_PAIRS).unionByName(
        paired_new.where(F.col("has_line").isNotNull() & F.col("time_imputed")).select(
            "sale_id", "payment_method", "product_id", "quantity", "unit_cost", "unit_price"
        )
    )
    lineless = paired_new.where(F.col("has_line").isNull()).select(
        "sale_id", F.when(~F.col("time_imputed"), F.col("sold_at")).alias("sold_at"), "payment_method"
    )
    if run is not None:
        still = state.read(run, "lineless", LINELESS).join(new_lines.select("sale_id"), "sale_id", "left_anti")
        lineless = still.unionByName(lineless)

    # Write the new state, then commit it with one log row.
    fact_part = f"{state.root}/facts/{run_id}"
    key_part = f"{state.root}/keys/{run_id}"
    fact_delta.write.parquet(fact_part)
    new_keys.write.parquet(key_part)
    origins_now.write.parquet(f"{state_path}/origins")
    pnl.write.parquet(f"{state_path}/pnl")
    expenses.write.parquet(f"{state_path}/expenses")
    debts.write.parquet(f"{state_path}/debts")
    imputed_pairs.write.parquet(f"{state_path}/imputed_pairs")
    lineless.write.parquet(f"{state_path}/lineless")
    prior_facts = run["fact_parts"] if run else ""
    prior_keys = run["key_parts"] if run else ""
    committed = {
        "run_id": run_id,
        "as_of": _as_text(as_of),
        "state_path": state_path,
        "fact_parts": ",".join(p for p in (prior_facts, fact_part) if p),
        "key_parts": ",".join(p for p in (prior_keys, key_part) if p),
    }
    append_entry(spark, state.log, committed, RUN_LOG)
    return publish_from_state(spark, wh, state, as_of, marts_root)


def publish_from_state(
    spark: SparkSession, wh: Warehouse, state: IncrementalState, as_of: str | dt.datetime, marts_root: str
) -> DataFrame:
    """Publish the four marts from the last committed state and the current ``as_of``."""
    run = state.last_run()
    now = as_timestamp(as_of)
    now_month = month_key(now)
    products = cleaning.clean_products(wh.table("products"))
    names = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name")

    # sales_facts: the chain of dated parts plus the volatile part for this as_of.
    imputed = state.read(run, "imputed_pairs", IMPUTED_PAIRS).join(names, "product_id", "left").select(
        now_month.alias("month"),
        now.alias("sold_at"),
        "payment_method",
        "product_id",
        "product_name",
        "quantity",
        "unit_cost",
        "unit_price",
        money(line_amount()).alias("subtotal"),
        money(line_profit()).alias("gross_profit"),
    )
    lineless = state.read(run, "lineless", LINELESS).select(
        month_key(F.coalesce(F.col("sold_at"), now)).alias("month"),
        F.coalesce(F.col("sold_at"), now).alias("sold_at"),
        "payment_method",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("product_id", "string"), ("product_name", "string"), ("quantity", "decimal(12,3)"),
            ("unit_cost", "decimal(10,2)"), ("unit_price", "decimal(10,2)"), ("subtotal", "decimal(18,2)"),
            ("gross_profit", "decimal(18,2)"),
        ]],
    )
    volatile_path = f"{marts_root.rstrip('/')}/sales_facts/volatile-{new_version()}"
    imputed.unionByName(lineless).select(*FACT_COLUMNS).write.parquet(volatile_path)
    fact_paths = [p for p in run["fact_parts"].split(",") if p] + [volatile_path]
    counts = {"sales_facts": publish_parts(spark, marts_root, "sales_facts", fact_paths, FACTS)}

    # inventory_status: rebuilt from the open tier, products and snapshots.
    inventory = inventory_status(
        products,
        cleaning.clean_stock_snapshots(wh.table("stock_snapshots")),
        cleaning.clean_open_lines(wh.table("open_lines")),
    )
    counts["inventory_status"] = publish_mart(inventory, marts_root, "inventory_status")

    # monthly_pnl: the imputed bucket lands in the month of as_of.
    pnl = state.read(run, "pnl", PNL).select(
        F.when(F.col("bucket") == IMPUTED, now_month).otherwise(F.col("month")).alias("month"),
        "r", "g", "n_sales", F.lit(None).cast(dec(38, 2)).alias("e"),
    ).unionByName(
        state.read(run, "expenses", EXPENSES).select(
            "month", F.lit(None).cast(dec(38, 5)).alias("r"), F.lit(None).cast(dec(38, 5)).alias("g"),
            F.lit(0).cast("bigint").alias("n_sales"), "e",
        )
    )
    sums = pnl.groupBy("month").agg(
        zero_if_null(F.sum("r"), 38, 5).alias("r"),
        zero_if_null(F.sum("g"), 38, 5).alias("g"),
        zero_if_null(F.sum("e"), 38, 5).alias("e"),
    )
    monthly = sums.select(
        "month",
        money(F.col("r")).alias("revenue"),
        money(F.col("g")).alias("gross_profit"),
        money(F.col("e")).alias("expenses"),
        money(F.col("g") - F.col("e")).alias("net_profit"),
        margin(F.col("g"), F.col("r")).alias("gross_margin"),
    ).orderBy(F.desc_nulls_last("month"))
    counts["monthly_pnl"] = publish_mart(monthly, marts_root, "monthly_pnl")

    # debtors: additive sums joined to the distinct credit keys.
    keys = state.chain(run["key_parts"], KEYS).groupBy("customer").agg(F.count(F.lit(1)).alias("credit_sales"))
    debts = state.read(run, "debts", DEBTS)
    debtors = keys.join(debts, "customer", "left").select(
        "customer",
        F.when(F.col("n_lines") > 0, F.col("total")).cast(dec(28, 5)).alias("credit_total"),
        F.col("credit_sales").cast("bigint"),
    )
    counts["debtors"] = publish_mart(debtors, marts_root, "debtors")
    return spark.createDataFrame([(m, counts[m]) for m in MARTS], "mart string, row_count bigint")
