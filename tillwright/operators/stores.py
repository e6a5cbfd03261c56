"""Stores: which stock to move between them, lasting changes in revenue, and order values for any period."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST_PERIOD = 28
# Keeps the rank of a percentile within about a quarter of a percent.
SUMMARY_SIZE = 2000


def completed(orders: DataFrame) -> DataFrame:
    """Completed orders, whatever the case and stray blanks of their status."""
    return orders.where(F.lower(F.trim("status")) == "completed")


def store_transfers(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Units to move from stores above plan to stores below it, per product.

    ``plan`` holds ``warehouse_id, product_id, expected_quantity``; only stores
    with a plan take part, and missing stock counts as 0.  A product's surplus
    units are numbered from 1 by ascending store, and its missing units
    likewise; units with the same number belong together.  Both numberings are
    cut at every store's last unit, so each piece has one giver and one
    receiver, and no two stores are compared.
    """
    place = ["warehouse_id", "product_id"]
    stock = inventory.groupBy(*place).agg(F.sum("quantity_on_hand").alias("_stock"))
    planned = plan.where("warehouse_id IS NOT NULL AND product_id IS NOT NULL")
    gap = F.coalesce("_stock", F.lit(0)) - F.coalesce("expected_quantity", F.lit(0))
    gaps = planned.join(stock, place, "left").select(*place, gap.alias("_gap")).where("_gap != 0").withColumn("_gives", F.col("_gap") > 0)
    numbered = Window.partitionBy("product_id", "_gives").orderBy("warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
    by_unit = Window.partitionBy("product_id").orderBy("_last_unit", "_gives")
    onwards = by_unit.rowsBetween(0, Window.unboundedFollowing)

    def next_store(gives: bool) -> F.Column:
        return F.first(F.when(F.col("_gives") == gives, F.col("warehouse_id")), ignorenulls=True).over(onwards)

    pieces = gaps.withColumn("_last_unit", F.sum(F.abs("_gap")).over(numbered)).select(
        "product_id", next_store(True).alias("from_warehouse_id"), next_store(False).alias("to_warehouse_id"),
        (F.col("_last_unit") - F.lag("_last_unit", 1, 0).over(by_unit)).alias("quantity"),
    )
    return pieces.where("quantity > 0 AND from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL")


def best_split(values: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where the periods of the cheapest split of a series begin.

    A split costs the squared distances of all values from their period's mean,
    and 2 ln(n) times the variance of the series for each period.  Among equally
    cheap splits the one with the fewest periods holds.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred * centred))
    penalty = 2 * np.log(n) * values.var()
    tolerance = 1e-12 * max(squares[-1], 1e-300)
    cost, periods, begins = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(within, 0) + penalty
        cheapest = np.flatnonzero(total <= total.min() + tolerance)
        start = cheapest[np.argmin(periods[cheapest])]
        cost[end], periods[end], begins[end] = total[start], periods[start] + 1, start
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def store_revenue_shifts(orders: DataFrame) -> DataFrame:
    """Periods of at least 28 days between which a store's daily revenue lastingly changed.

    Takes current orders.  Spark sums the completed orders per store and day;
    only these sums, one per calendar day, meet in a store's task.
    """
    daily = (
        completed(orders).where("warehouse_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("warehouse_id", F.to_date("order_date").alias("day"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"))
    )

    def split(store: pd.DataFrame) -> pd.DataFrame:
        series = store.set_index(pd.to_datetime(store["day"]))["revenue"].sort_index().asfreq("D", fill_value=0.0)
        begins = best_split(series.to_numpy())
        ends = [*begins[1:], len(series)]
        means = [series.iloc[a:b].mean() for a, b in zip(begins, ends, strict=True)]
        return pd.DataFrame({
            "warehouse_id": store["warehouse_id"].iloc[0], "first_day": series.index[begins].date, "last_day": series.index[[end - 1 for end in ends]].date,
            "daily_revenue": means, "change": [None, *np.diff(means)],
        })

    return daily.groupBy("warehouse_id").applyInPandas(split, "warehouse_id long, first_day date, last_day date, daily_revenue double, change double")


def order_value_summaries(orders: DataFrame) -> DataFrame:
    """One mergeable sketch of order values per store and day, from current orders."""
    return (
        completed(orders).where("total_amount IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("warehouse_id", F.to_date("order_date").alias("day"))
        .agg(F.count("*").alias("order_count"), F.kll_sketch_agg_double(F.col("total_amount").cast("double"), SUMMARY_SIZE).alias("sketch"))
    )


def order_value_percentiles(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Median, 90th and 99th percentile of order values per store over any period, from the summaries alone."""
    period = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    merged = period.groupBy("warehouse_id").agg(F.sum("order_count").alias("order_count"), F.kll_merge_agg_double("sketch", SUMMARY_SIZE).alias("sketch"))
    marks = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)]
    return merged.select("warehouse_id", "order_count", *marks)
