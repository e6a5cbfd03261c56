"""How much each store will sell of each product over the next weeks, with a likely range.

Sales are summed in periods as long as the forecast.  A series' level is their
exponentially weighted mean, blended with the product's level times the store's
share of all sales, since most products sell rarely in any one store.  The weights
and the width of the range are those that served best on the last periods before
the forecast date.  Everything is an aggregation: no series is fitted on its own.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.analyses import real_orders
from tillwright.sources.sinks import ensure_checkpoint_dir

RATES = (0.05, 0.1, 0.2, 0.4)
BLENDS = (0.0, 0.3, 0.6, 0.9)
# Periods before the forecast date that are forecast from earlier ones, to compare settings.
TRIALS = 4
# Shares of sales that fall below and above the likely range, before it is widened to whole units.
TAILS = (0.06, 0.94)
LEAST_TRIALS = 200
PLACE = ("product_id", "warehouse_id")


def period_sales(orders: DataFrame, order_items: DataFrame, forecast_date: date, days: int) -> DataFrame:
    """``product_id, warehouse_id, period, units``: period 0 ends on the forecast date, 1 before it, -1 follows it."""
    placed = real_orders(orders).where("warehouse_id IS NOT NULL AND order_date IS NOT NULL").select(
        F.col("id").alias("order_id"), "warehouse_id", F.floor(F.date_diff(F.lit(forecast_date), F.to_date("order_date")) / days).cast("int").alias("period")
    )
    sold = order_items.where("product_id IS NOT NULL").join(placed.where("period >= -1"), "order_id")
    return sold.groupBy(*PLACE, "period").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def demand_forecast(orders: DataFrame, order_items: DataFrame, forecast_date: date, days: int = 28) -> DataFrame:
    """Forecast, likely range and real sales of the ``days`` after ``forecast_date`` per product and store sold before.

    Takes current orders and lines.  Later sales have no part in the forecast.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    sales = period_sales(orders, order_items, forecast_date, days).checkpoint()
    oldest = sales.agg(F.max("period")).first()[0]
    oldest = 0 if oldest is None else max(oldest, 0)

    def level(newest: int, rate: float) -> Column:
        """Weighted mean of the periods from ``newest`` back."""
        whole = 1 - (1 - rate) ** max(oldest - newest + 1, 1)
        share = F.pow(F.lit(1 - rate), F.col("period") - newest) * (rate / whole)
        return F.coalesce(F.sum(F.when(F.col("period") >= newest, F.col("units") * share)), F.lit(0.0))

    # The forecast itself starts from period 0; trial n forecasts period n - 1 from period n on.
    levels = {f"level_{n}_{r}": level(n, rate) for n in range(TRIALS + 1) for r, rate in enumerate(RATES)}
    real = {f"real_{n}": F.coalesce(F.sum(F.when(F.col("period") == n - 1, F.col("units"))), F.lit(0)) for n in range(TRIALS + 1)}
    before = F.coalesce(F.sum(F.when(F.col("period") >= TRIALS, F.col("units"))), F.lit(0)).alias("before")
    series = sales.groupBy(*PLACE).agg(*[c.alias(n) for n, c in (levels | real).items()], before, F.max("period").alias("latest")).where("latest >= 0")
    total = F.sum("store_units").over(Window.partitionBy())
    stores = series.groupBy("warehouse_id").agg(F.sum("before").alias("store_units")).select(
        "warehouse_id", F.coalesce(F.try_divide(F.col("store_units").cast("double"), total), F.lit(0.0)).alias("store_share")
    )
    per_product = Window.partitionBy("product_id")
    blended = series.join(F.broadcast(stores), "warehouse_id").select("*", *[F.sum(name).over(per_product).alias(f"all_{name}") for name in levels]).checkpoint()

    def forecast(n: int, r: int, blend: float) -> Column:
        return F.col(f"level_{n}_{r}") * (1 - blend) + F.col(f"all_level_{n}_{r}") * F.col("store_share") * blend

    settings = list(product(range(len(RATES)), BLENDS))
    trials = range(1, TRIALS + 1)
    counted = {n: F.col(f"level_{n}_1") >= 1 for n in trials}
    misses = [sum((F.when(counted[n], F.abs(F.col(f"real_{n}") - forecast(n, *setting))).otherwise(0.0) for n in trials), F.lit(0.0)) for setting in settings]
    found = blended.agg(*[F.sum(miss) for miss in misses]).first()
    best = settings[min(range(len(settings)), key=lambda i: found[i] or 0.0)]

    def spread(value: Column) -> Column:
        return F.sqrt(value + 1)

    tried = blended.select(F.inline(F.array(*[F.struct(forecast(n, *best).alias("said"), F.col(f"real_{n}").alias("came")) for n in trials]))).where("said >= 1")
    gaps, seen = tried.agg(F.percentile_approx((F.col("came") - F.col("said")) / spread(F.col("said")), list(TAILS), 10000), F.count("*")).first()
    below, above = gaps if seen >= LEAST_TRIALS else (-1.9, 1.9)
    said = F.col("forecast_units")
    return blended.withColumn("forecast_units", forecast(0, *best)).select(
        *PLACE, "forecast_units", F.greatest(F.floor(said + below * spread(said)), F.lit(0)).cast("double").alias("low_units"),
        F.greatest(F.ceil(said + above * spread(said)), said).cast("double").alias("high_units"), F.col("real_0").alias("actual_units"),
    )
