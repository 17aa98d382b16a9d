"""Data-quality checks over the raw tables.

The capture sheets enforce none of the declared rules, so these operators
report what went wrong instead of failing: cleared rows, cells that cleaning
had to replace, rule violations, repeated keys, orphan lines and unknown
categories.  Each check is one scan per table: per-column tests are packed into
an array of structs (or one aggregate of ``count_if``) instead of one pass per
column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import (
    clean_text,
    is_blank,
    read_decimal,
    trim_text,
    with_day_month_year,
    with_sale_time,
)
from shopledger.labels import EXPENSE_TYPES, PAYMENT_METHODS
from shopledger.operators.gathering import gathered, tasks_for
from shopledger.sinks.tables import stored
from shopledger.sources.raw import RAW_COLUMNS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------- blank rows


def blank_row(columns: list[str]) -> Column:
    """True when every listed cell is NULL or only white space."""
    return reduce(lambda a, b: a & b, [is_blank(c) for c in columns])


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """The input's non-blank rows, unchanged, repeats included."""
    return raw.where(~blank_row(raw.columns))


def blank_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """rows_in, rows_blank and rows_kept per raw table, in one aggregate per table."""
    frames = []
    for name, raw in tables.items():
        frames.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(blank_row(raw.columns)).alias("rows_blank"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_in",
                "rows_blank",
                (F.col("rows_in") - F.col("rows_blank")).alias("rows_kept"),
            )
        )
    return union_all(frames)


# -------------------------------------------------------- malformed cells

# Checked columns per table and how each is read: ("number", precision, scale),
# ("sale_time",) or ("date",).
CHECKED_COLUMNS: dict[str, list[tuple]] = {
    "open_sales": [("sold_at", "sale_time")],
    "archived_sales": [("sold_at", "sale_time")],
    "open_lines": [("quantity", "number", 12, 3), ("unit_cost", "number", 10, 2), ("unit_price", "number", 10, 2)],
    "archived_lines": [("quantity", "number", 12, 3), ("unit_cost", "number", 10, 2), ("unit_price", "number", 10, 2)],
    "products": [
        ("list_cost", "number", 10, 2),
        ("list_price", "number", 10, 2),
        ("initial_stock", "number", 12, 3),
        ("min_stock", "number", 12, 3),
    ],
    "expenses": [("spent_on", "date"), ("amount", "number", 10, 2)],
    "stock_snapshots": [("closing_stock", "number", 12, 3)],
    "stock_counts": [("counted_stock", "number", 12, 3), ("counted_on", "date")],
}


def trimmed_name(column: str) -> str:
    return f"_t_{column}"


def bad_name(column: str) -> str:
    return f"_bad_{column}"


def staged_checks(table: str, raw: DataFrame) -> DataFrame:
    """The raw row plus, per column, its trimmed text and, per checked column, a failure flag.

    Trimming and parsing are separate projections, so every cell is trimmed
    and parsed once however many rules look at it.
    """
    staged = raw.select(*raw.columns, *[trim_text(c).alias(trimmed_name(c)) for c in raw.columns])
    flags = []
    for spec in CHECKED_COLUMNS.get(table, []):
        column, kind = spec[0], spec[1]
        t = F.col(trimmed_name(column))
        filled = F.coalesce(t != "", F.lit(False))
        if kind == "number":
            flags.append((filled & read_decimal(t, spec[2], spec[3], trimmed=True).isNull()).alias(bad_name(column)))
        else:
            parsed = f"_v_{column}"
            staged = (with_sale_time if kind == "sale_time" else with_day_month_year)(staged, trimmed_name(column), parsed)
            flags.append((filled & F.col(parsed).isNull()).alias(bad_name(column)))
    return staged.select("*", *flags)


def malformed_cells_of(table: str, raw: DataFrame) -> DataFrame:
    """One row per row and checked column whose non-blank value fails its reading rule."""
    key = RAW_COLUMNS[table][0]
    staged = staged_checks(table, raw)
    cells = F.array(
        *[
            F.struct(
                F.lit(spec[0]).alias("column_name"),
                F.col(spec[0]).alias("raw_value"),
                F.col(bad_name(spec[0])).alias("bad"),
            )
            for spec in CHECKED_COLUMNS[table]
        ]
    )
    return staged.select(
        clean_text(trimmed_name(key), trimmed=True).alias("row_key"),
        F.explode(F.filter(cells, lambda c: c["bad"])).alias("cell"),
    ).select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.raw_value").alias("raw_value"),
    )


def malformed_cells(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([malformed_cells_of(t, df) for t, df in tables.items() if t in CHECKED_COLUMNS])


# -------------------------------------------------- constraint violations

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "open_sales": ["sale_id", "sold_at", "payment_method"],
    "archived_sales": ["sale_id", "sold_at", "payment_method"],
    "open_lines": ["line_id", "sale_id", "product_id", "quantity", "unit_cost", "unit_price"],
    "archived_lines": ["line_id", "sale_id", "product_id", "quantity", "unit_cost", "unit_price"],
    "products": ["product_id", "product_name", "list_cost", "list_price"],
    "expenses": ["expense_id", "spent_on", "expense_type", "description", "amount"],
    "categories": ["category_id", "category_name"],
}

# Declared maximum lengths in characters.
MAX_LENGTHS: dict[str, int] = {
    "product_name": 100,
    "description": 150,
    "category_name": 50,
    "product_id": 50,
    "payment_method": 20,
    "expense_type": 20,
}

# Allowed labels, compared trimmed and lower-cased.
ENUMS: dict[str, list[str]] = {"payment_method": PAYMENT_METHODS, "expense_type": EXPENSE_TYPES}


@dataclass(frozen=True)
class Check:
    column: str
    rule: str
    failed: Column


def row_checks(table: str, columns: list[str]) -> list[Check]:
    """The rules of one table, as flags over the columns of :func:`staged_checks`."""

    def t(c: str) -> Column:
        return F.col(trimmed_name(c))

    checks = [
        Check(c, "not_null", F.coalesce(t(c) == "", F.lit(True)))
        for c in REQUIRED_COLUMNS.get(table, [])
        if c in columns
    ]
    checks += [Check(spec[0], "type", F.col(bad_name(spec[0]))) for spec in CHECKED_COLUMNS.get(table, [])]
    checks += [
        Check(c, "length", F.char_length(t(c)) > limit) for c, limit in MAX_LENGTHS.items() if c in columns
    ]
    checks += [
        Check(c, "enum", (t(c) != "") & ~F.lower(t(c)).isin(allowed))
        for c, allowed in ENUMS.items()
        if c in columns
    ]
    return checks


def repeated_key_rows(table: str, raw: DataFrame) -> DataFrame:
    key = RAW_COLUMNS[table][0]
    keys = raw.select(clean_text(key).alias("k")).where(F.col("k").isNotNull())
    return (
        gathered(keys, tasks_for(raw), "k")
        .groupBy("k")
        .count()
        .where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit("primary_key").alias("rule"),
            "violations",
        )
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table, column and rule; only counts above zero are kept.

    Each check first becomes one boolean column of a projection, and the
    aggregate only counts true flags: small generated methods per check, one
    scan per table, and partial counts combined map-side.
    """
    frames = []
    for table, raw in tables.items():
        if table not in REQUIRED_COLUMNS:
            continue
        checks = row_checks(table, raw.columns)
        flags = staged_checks(table, raw).select(*[c.failed.alias(f"c{i}") for i, c in enumerate(checks)])
        counts = flags.agg(*[F.count_if(f"c{i}").alias(f"c{i}") for i in range(len(checks))])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.column).alias("column_name"),
                        F.lit(c.rule).alias("rule"),
                        F.col(f"c{i}").alias("violations"),
                    )
                    for i, c in enumerate(checks)
                ]
            )
        )
        frames.append(
            counts.select(stacked.alias("v")).select(
                F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.violations"
            )
        )
        frames.append(repeated_key_rows(table, raw))
    return union_all(frames).where(F.col("violations") > 0)


# ---------------------------------------------------------- duplicate keys


# Repeated keys that are sent to every task, so that rows with other keys stay where they are.
REPEATED_KEYS_AT_ONCE = 2_000_000


def duplicate_keys_of(table: str, raw: DataFrame) -> DataFrame:
    """Key values carried by two or more rows, with how many distinct whole rows carry them.

    The keys alone tell which are repeated; only the rows that carry those are compared whole.
    """
    if table == "stock_snapshots":
        pid, period = clean_text("product_id"), clean_text("period")
        key = F.when(pid.isNotNull() & period.isNotNull(), F.concat_ws("|", pid, period))
    else:
        key = clean_text(RAW_COLUMNS[table][0])
    rows = raw.select(key.alias("key_value"), F.struct(*raw.columns).alias("row")).where(F.col("key_value").isNotNull())
    counted = gathered(rows.select("key_value"), tasks_for(raw), "key_value").groupBy("key_value").count()
    repeated = stored(raw.sparkSession, counted.where(F.col("count") > 1).select("key_value"), "repeated-keys")
    if repeated.count() <= REPEATED_KEYS_AT_ONCE:
        repeated = F.broadcast(repeated)
    return (
        rows.join(repeated, "key_value", "left_semi")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("row").alias("distinct_rows"))
        .select(F.lit(table).alias("table_name"), "key_value", "row_count", "distinct_rows")
    )


DUPLICATE_KEY_TABLES = [
    "open_sales",
    "archived_sales",
    "open_lines",
    "archived_lines",
    "products",
    "expenses",
    "stock_snapshots",
]


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_keys_of(t, df) for t, df in tables.items() if t in DUPLICATE_KEY_TABLES])


# ------------------------------------------------------- referential checks


def orphan_lines(sales: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line rows with no sale header ('no_sale') or no product ('no_product'), both tiers."""
    sale_ids = sales.where(F.col("sale_id").isNotNull()).select("sale_id").distinct()
    product_ids = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    flagged = (
        lines.join(sale_ids.withColumn("has_sale", F.lit(True)), "sale_id", "left")
        .join(product_ids.withColumn("has_product", F.lit(True)), "product_id", "left")
    )
    reasons = F.array(
        F.when(F.col("has_sale").isNull(), F.lit("no_sale")),
        F.when(F.col("has_product").isNull(), F.lit("no_product")),
    )
    return flagged.select(
        "tier", "line_id", "sale_id", "product_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Keyed product rows whose category is missing or not a known category id."""
    known = categories.where(F.col("category_id").isNotNull()).select("category_id").distinct()
    keyed = products.where(F.col("product_id").isNotNull())
    unknown = keyed.join(known, "category_id", "left_anti")
    return unknown.select("product_id", "product_name", "category_id")


def close_readiness(open_sales: DataFrame, open_lines: DataFrame, archived_sales: DataFrame) -> DataFrame:
    """One-row pre-close summary of the raw open tier.

    Header rows and flagged line rows are stacked and counted in one aggregate.
    """
    known = (
        open_sales.select(clean_text("sale_id").alias("sale_id"))
        .unionByName(archived_sales.select(clean_text("sale_id").alias("sale_id")))
        .where(F.col("sale_id").isNotNull())
        .distinct()
        .withColumn("known", F.lit(True))
    )
    headers = open_sales.select(
        F.lit(True).alias("is_sale"),
        clean_text("sale_id").isNull().alias("blank_key"),
        F.lit(False).alias("orphan"),
    )
    lines = (
        open_lines.select(clean_text("sale_id").alias("sale_id"))
        .join(known, "sale_id", "left")
        .select(
            F.lit(False).alias("is_sale"),
            F.lit(False).alias("blank_key"),
            F.col("known").isNull().alias("orphan"),
        )
    )
    counts = headers.unionByName(lines).agg(
        F.count_if(F.col("is_sale")).alias("open_sales_rows"),
        F.count_if(~F.col("is_sale")).alias("open_lines_rows"),
        F.count_if(F.col("blank_key")).alias("blank_sale_ids"),
        F.count_if(F.col("orphan")).alias("orphan_open_lines"),
    )
    return counts.withColumn("ready", F.col("open_sales_rows") > 0)


# ------------------------------------------------------------ copy checks


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` unmatched in ``right`` ('missing') and the reverse ('extra').

    Rows are compared whole and one for one, NULL equal to NULL.  Both sides are
    stacked and grouped by every column once, so no join on nullable columns is
    needed and each distinct row is counted in a single shuffle.
    """
    tasks = tasks_for(left, right)
    cols = left.columns
    stacked = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = gathered(stacked, tasks, *cols).groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra"),
    )


def verify_copy(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each named (source, copy) pair, rows missing from and extra in the copy."""
    return union_all(
        [
            multiset_difference(src, copy).select(F.lit(name).alias("pair"), "missing", "extra")
            for name, (src, copy) in pairs.items()
        ]
    )
