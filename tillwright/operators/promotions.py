"""What promotions really added to their category's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.intermediate import fixed_dimension
from tillwright.operators.stores import completed

REFERENCE_DAYS = 182


def category_days(orders: DataFrame, order_items: DataFrame, products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Revenue after discount per category and day of completed orders; ``category_id`` is null where it is unknown."""
    placed = completed(orders).where("order_date IS NOT NULL").select(F.col("id").alias("order_id"), F.to_date("order_date").alias("day"))
    value = F.col("line_total") * (1 - F.coalesce("discount_pct", F.lit(0)) / 100)
    per_product = order_items.join(placed, "order_id").groupBy("product_id", "day").agg(F.sum(value.cast("decimal(27,6)")).alias("revenue"))
    kinds = fixed_dimension(subcategories.select(F.col("id").alias("subcategory_id"), "category_id"))
    category = products.join(kinds, "subcategory_id").select(F.col("id").alias("product_id"), "category_id")
    return per_product.join(category, "product_id", "left").groupBy("category_id", "day").agg(F.sum("revenue").alias("revenue"))


def promotion_uplift(promotions: DataFrame, days: DataFrame, reference_days: int = REFERENCE_DAYS) -> DataFrame:
    """Revenue of each promotion's category beside what it would have been without the promotion.

    The other categories tell how good the days were: the estimate is their
    revenue on these days, times the category's usual ratio to them.  The ratio
    comes from up to ``reference_days`` before and after, without the promotion
    and the equally long period before it.  That period serves as a check: the
    same estimate for it should meet its real revenue.  ``days`` comes from
    ``category_days`` and has one row per category and day.
    """
    length = F.date_diff("end_date", "start_date") + 1
    offers = promotions.where("applicable_category_id IS NOT NULL AND end_date >= start_date").select(
        F.col("id").alias("promotion_id"), F.col("applicable_category_id").alias("_own"), "start_date", "end_date", F.date_sub("start_date", length).alias("_before"),
    )
    near = F.col("day").between(F.date_sub("_before", reference_days), F.date_add("end_date", reference_days))
    part = F.when(F.col("day") > F.col("end_date"), "usual").when(F.col("day") >= F.col("start_date"), "promotion").when(F.col("day") >= F.col("_before"), "placebo").otherwise("usual")
    own = F.coalesce(F.col("category_id") == F.col("_own"), F.lit(False))

    def total(period: str, of_own: bool) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col("_part") == period) & (F.col("_is_own") == of_own), F.col("revenue"))), F.lit(0)).cast("decimal(37,6)")

    names = {f"{period}_{'own' if is_own else 'others'}": total(period, is_own) for period in ("promotion", "placebo", "usual") for is_own in (True, False)}
    sums = days.join(F.broadcast(offers), near).withColumns({"_part": part, "_is_own": own}).groupBy("promotion_id").agg(*[c.alias(n) for n, c in names.items()])
    ratio = F.coalesce(F.try_divide(F.col("usual_own").cast("double"), F.col("usual_others").cast("double")), F.lit(0.0))
    none = F.lit(0).cast("decimal(37,6)")
    filled = offers.select("promotion_id").join(sums, "promotion_id", "left").withColumn("_ratio", ratio)
    expected = {name: F.coalesce(F.col(f"{name}_others").cast("double") * F.col("_ratio"), F.lit(0.0)) for name in ("promotion", "placebo")}
    revenue = F.coalesce("promotion_own", none)
    return filled.select(
        "promotion_id", revenue.alias("revenue"), expected["promotion"].alias("expected_revenue"), (revenue.cast("double") - expected["promotion"]).alias("uplift"),
        F.coalesce("placebo_own", none).alias("placebo_revenue"), expected["placebo"].alias("placebo_expected"),
    )
