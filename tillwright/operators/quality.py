"""Data-quality checks.

Each check returns the offending rows or values as a DataFrame; an empty
result means the rule passes.  ``quality_report`` runs every declared rule
over the built models and returns one row per rule with its failure count
and status.  A failing rule never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


# What makes a row break the rules that concern single rows of one model.
NEGATIVE_STOCK = "quantity_on_hand < 0"
UNPAID_COMPLETION = "order_status = 'completed' AND order_revenue <= 0"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen in two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, unchanged."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values outside ``values`` (compared exactly), with row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key: the child's first column and the key."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    first = child.columns[0]
    cols = [first] if first == column else [first, column]
    orphans = child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )
    return orphans.select(*cols)


def check_no_negative_inventory(int_inventory_status: DataFrame) -> DataFrame:
    """Stock rows with negative quantity on hand, with product and store names."""
    return int_inventory_status.where(NEGATIVE_STOCK).select(
        "inventory_id", "product_id", "warehouse_id", "product_name", "warehouse_name", "quantity_on_hand",
    )


def check_positive_revenue(fct_orders: DataFrame) -> DataFrame:
    """Completed orders whose line revenue is zero or less (orders without lines have 0)."""
    return fct_orders.where(UNPAID_COMPLETION).select("order_id", "order_status", "order_revenue")


def check_subtotal_reconciles(fct_orders: DataFrame, fct_order_items: DataFrame, tol: float | Decimal = 0.01) -> DataFrame:
    """Completed orders whose line revenue differs from the subtotal by more than ``tol`` of it.

    The comparison ``|subtotal - lines| > tol x subtotal`` is made in exact
    decimals; a subtotal that is null, zero or negative, a null total or an order without lines
    is never reported.
    """
    lines = fct_order_items.groupBy(F.col("order_id").alias("_l_order_id")).agg(
        F.sum("line_revenue").alias("line_revenue_total")
    )
    orders = fct_orders.where(F.col("order_status") == "completed").select("order_id", "subtotal")
    joined = orders.join(lines, orders["order_id"] == lines["_l_order_id"], "inner")
    sub, total = F.col("subtotal"), F.col("line_revenue_total")
    gap = F.abs(sub - total)
    tol_lit = F.lit(Decimal(str(tol)))
    flagged = joined.where((sub > 0) & (gap > tol_lit * sub))
    return flagged.select(
        "order_id", "subtotal", "line_revenue_total",
        (gap.cast("double") / sub.cast("double")).alias("pct_discrepancy"),
    )


# --------------------------------------------------------------------------
# Declared rules

ORDER_STATUSES = ("completed", "returned", "pending", "cancelled", "processing", "shipped", "delivered")
RATINGS = (1, 2, 3, 4, 5)
DISCOUNT_TYPES = ("percent", "fixed")
PRIORITIES = ("low", "medium", "high", "critical")
TICKET_STATUSES = ("open", "in_progress", "resolved", "closed")
CUSTOMER_TIERS = ("platinum", "gold", "silver", "bronze")
PRICE_TIERS = ("premium", "mid-range", "budget")
DISCOUNT_BANDS = ("no discount", "light (<10%)", "moderate (10–20%)", "heavy (20%+)")


@dataclass(frozen=True)
class ModelRules:
    """The declared rules of one model."""

    model: str
    keys: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    accepted: tuple[tuple[str, tuple], ...] = ()
    relationships: tuple[tuple[str, str, str, str], ...] = ()  # column, parent, parent column, severity
    row_checks: tuple[tuple[str, str], ...] = ()  # name of the check, condition of the rows that break it


DECLARED_RULES: tuple[ModelRules, ...] = (
    ModelRules("stg_customers", ("customer_id", "email"), ("customer_type", "state")),
    ModelRules(
        "stg_orders", ("order_id",), ("customer_id", "order_status", "order_date", "total_amount"),
        (("order_status", ORDER_STATUSES),), (("customer_id", "stg_customers", "customer_id", "warn"),),
    ),
    ModelRules(
        "stg_order_items", ("order_item_id",), ("order_id", "product_id", "quantity", "line_total"), (),
        (("order_id", "stg_orders", "order_id", "warn"), ("product_id", "stg_products", "product_id", "warn")),
    ),
    ModelRules(
        "stg_products", ("product_id", "sku"), ("subcategory_id", "unit_price"), (),
        (("subcategory_id", "stg_product_subcategories", "subcategory_id", "warn"),),
    ),
    ModelRules("stg_product_categories", ("category_id",), ("category_name",)),
    ModelRules(
        "stg_product_subcategories", ("subcategory_id",), ("category_id", "subcategory_name"), (),
        (("category_id", "stg_product_categories", "category_id", "warn"),),
    ),
    ModelRules(
        "stg_product_reviews", ("review_id",), ("product_id", "customer_id", "rating"), (("rating", RATINGS),),
        (("product_id", "stg_products", "product_id", "warn"), ("customer_id", "stg_customers", "customer_id", "warn")),
    ),
    ModelRules(
        "stg_inventory", ("inventory_id",), ("product_id", "warehouse_id", "quantity_on_hand"), (),
        (("product_id", "stg_products", "product_id", "warn"), ("warehouse_id", "stg_warehouses", "warehouse_id", "warn")),
    ),
    ModelRules(
        "stg_inventory_transactions", ("transaction_id",), ("product_id", "warehouse_id", "transaction_type", "quantity"), (),
        (("product_id", "stg_products", "product_id", "warn"), ("warehouse_id", "stg_warehouses", "warehouse_id", "warn")),
    ),
    ModelRules(
        "stg_promotions", ("promotion_id",), ("discount_type", "applicable_category_id"),
        (("discount_type", DISCOUNT_TYPES),),
        (("applicable_category_id", "stg_product_categories", "category_id", "warn"),),
    ),
    ModelRules(
        "stg_tickets", ("ticket_id",), ("customer_id", "issue_type", "priority", "ticket_status"),
        (("priority", PRIORITIES), ("ticket_status", TICKET_STATUSES)),
        (("customer_id", "stg_customers", "customer_id", "warn"),),
    ),
    ModelRules("stg_warehouses", ("warehouse_id",), ("warehouse_name", "state")),
    ModelRules("int_orders_enriched", ("order_id",), ("order_status", "is_completed")),
    ModelRules("int_order_items_enriched", ("order_item_id",), ("line_revenue", "line_revenue_after_discount")),
    ModelRules("int_products_enriched", ("product_id",), ("price_tier",), (("price_tier", PRICE_TIERS),)),
    ModelRules("int_customer_order_summary", ("customer_id",), ("total_orders", "lifetime_revenue")),
    ModelRules("int_daily_revenue", ("order_date",)),
    ModelRules("int_product_sales_summary", ("product_id",)),
    ModelRules("int_customer_cohorts", ("customer_id",)),
    ModelRules("int_customer_support_summary", ("customer_id",)),
    ModelRules("int_inventory_status", ("inventory_id",), ("needs_reorder",), row_checks=(("check_no_negative_inventory", NEGATIVE_STOCK),)),
    ModelRules("int_product_reviews_summary", ("product_id",)),
    ModelRules(
        "dim_customers", ("customer_id", "email"), ("customer_tier", "has_ever_ordered", "is_active"),
        (("customer_tier", CUSTOMER_TIERS),),
    ),
    ModelRules("dim_products", ("product_id", "sku"), (), (("price_tier", PRICE_TIERS),)),
    ModelRules(
        "fct_orders", ("order_id",), ("customer_id", "total_amount"), (("order_status", ORDER_STATUSES),),
        (("customer_id", "dim_customers", "customer_id", "warn"),), (("check_positive_revenue", UNPAID_COMPLETION),),
    ),
    ModelRules(
        "fct_order_items", ("order_item_id",), ("order_id", "line_revenue", "line_revenue_after_discount"), (),
        (("order_id", "fct_orders", "order_id", "error"),),
    ),
    ModelRules(
        "fct_tickets", ("ticket_id",), ("customer_id",),
        (("ticket_status", TICKET_STATUSES), ("priority", PRIORITIES)),
    ),
    ModelRules("fct_inventory_transactions", ("transaction_id",), ("product_id", "warehouse_id", "transaction_type")),
    ModelRules("agg_daily_revenue", ("order_date",), ("daily_revenue",)),
    ModelRules("agg_monthly_revenue", ("order_month",)),
    ModelRules("agg_product_performance", ("product_id",)),
    ModelRules("customer_lifetime_value", ("customer_id",)),
    ModelRules("order_margin_analysis", ("order_id",), ("discount_band",), (("discount_band", DISCOUNT_BANDS),)),
    ModelRules(
        "agg_customer_cohorts", (),
        ("cohort_month", "customer_type", "region", "cohort_size", "purchase_conversion_rate"),
    ),
    ModelRules("agg_promotion_performance", ("promotion_id",), ("promotion_name",)),
)

# The three row-level checks that are rules of their own.
SQL_CHECKS = ("check_no_negative_inventory", "check_positive_revenue", "check_subtotal_reconciles")

REPORT_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("column_name", StringType(), True),
    StructField("check", StringType(), False),
    StructField("severity", StringType(), False),
    StructField("failures", LongType(), False),
])


def _rule_row(failures: DataFrame, model: str, column: str | None, check: str, severity: str) -> DataFrame:
    """One report row counting the rows of ``failures``."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("long").alias("failures"),
    )


def _stacked(counts: DataFrame, model: str, rules: Sequence[tuple[str | None, str]]) -> DataFrame:
    """Turn a one-row DataFrame with columns ``_r0, _r1, ...`` into one report row per rule."""
    args = ", ".join(f"{f"'{column}'" if column else 'string(null)'}, '{check}', `_r{i}`" for i, (column, check) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {args}) as (column_name, check, failures)").select(
        F.lit(model).alias("model"),
        F.col("column_name").cast("string"),
        "check",
        F.lit("error").alias("severity"),
        F.col("failures").cast("long"),
    )


def _row_rules(df: DataFrame, r: ModelRules) -> DataFrame | None:
    """Not-null rules, accepted values and row checks of one model from a single pass over it.

    Not-null failures count rows; accepted-value failures count the distinct
    non-null values outside the list, as ``check_accepted_values`` reports them.
    """
    nn = list(r.keys) + [c for c in r.not_null if c not in r.keys]
    measures, rules = [], []
    for c in nn:
        measures.append(F.count_if(F.col(c).isNull()).alias(f"_r{len(rules)}"))
        rules.append((c, "not_null"))
    for c, values in r.accepted:
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*values)
        measures.append(F.count_distinct(F.when(bad, F.col(c))).alias(f"_r{len(rules)}"))
        rules.append((c, "accepted_values"))
    for check, broken in r.row_checks:
        measures.append(F.count_if(F.expr(broken)).alias(f"_r{len(rules)}"))
        rules.append((None, check))
    if not rules:
        return None
    return _stacked(df.agg(*measures), r.model, rules)


def _unique_rules(df: DataFrame, r: ModelRules) -> DataFrame | None:
    """Unique rules of one model with one shuffle, however many key columns it has.

    Each row contributes one (column, value) pair per key column; pairs seen
    more than once are the repeated values of that column.  Values of columns
    of different types are compared as their string forms, which are equal
    exactly when the values are.
    """
    if not r.keys:
        return None
    kind = "string" if len({df.schema[c].dataType for c in r.keys}) > 1 else df.schema[r.keys[0]].dataType
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.col(c).cast(kind).alias("v")) for i, c in enumerate(r.keys)
    ])).alias("_kv")
    repeated = (
        df.select(pairs).select("_kv.k", "_kv.v").where(F.col("v").isNotNull())
        .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )
    counts = repeated.agg(*[F.count_if(F.col("k") == i).alias(f"_r{i}") for i in range(len(r.keys))])
    return _stacked(counts, r.model, [(c, "unique") for c in r.keys])


def rule_results(models: Callable[[str], DataFrame], rules: Sequence[ModelRules] = DECLARED_RULES) -> list[DataFrame]:
    """Report rows for every rule: per model one pass for unique keys, one for
    everything that concerns single rows, and one anti join per relationship."""
    parts: list[DataFrame] = []
    for r in rules:
        df = models(r.model)
        for part in (_unique_rules(df, r), _row_rules(df, r)):
            if part is not None:
                parts.append(part)
        for column, parent, parent_column, severity in r.relationships:
            orphans = check_relationships(df, column, models(parent), parent_column)
            parts.append(_rule_row(orphans, r.model, column, "relationships", severity))
    parts.append(_rule_row(check_subtotal_reconciles(models("fct_orders"), models("fct_order_items")), "fct_orders", None, "check_subtotal_reconciles", "error"))
    return parts


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status``: pass with no failures, else warn or fail by severity."""
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return results.select("model", "column_name", "check", "severity", "failures", status.alias("status"))


def quality_report(models: Callable[[str], DataFrame], rules: Sequence[ModelRules] = DECLARED_RULES) -> DataFrame:
    """Every declared rule with its failure count and status, as one DataFrame."""
    parts = rule_results(models, rules)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return with_status(union)
