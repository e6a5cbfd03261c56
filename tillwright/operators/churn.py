"""How likely each customer is to stop ordering.

The model looks back: on several earlier dates it sees what was known about
each customer then, and whether an order followed within the horizon.  A
logistic regression learns from those dates and scores every customer today.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.analyses import real_orders
from tillwright.sources.sinks import ensure_checkpoint_dir

RECENT_DAYS = 180
FEATURES = ("log_orders", "log_recent_orders", "log_days_since_last", "log_days_since_first", "log_order_rate", "gaps_since_last")


def histories(orders: DataFrame, dates: list[date], horizon: int) -> DataFrame:
    """What was known of each customer on each of the dates, and whether no order followed.

    One row per customer and date with an order up to it.  Orders are summed
    before the shuffle, so a customer with very many is no heavier than others.
    """
    seen_on = F.explode(F.array(*map(F.lit, dates))).alias("seen_on")
    day = F.to_date("order_date")
    age = F.datediff("seen_on", "day")
    known = real_orders(orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", day.alias("day"), seen_on)
    return (
        known.where(age >= -horizon)
        .groupBy("customer_id", "seen_on")
        .agg(
            F.count_if(age >= 0).alias("order_count"),
            F.count_if((age >= 0) & (age < RECENT_DAYS)).alias("recent_orders"),
            F.min(F.when(age >= 0, age)).alias("days_since_last_order"),
            F.max(age).alias("days_since_first_order"),
            (F.count_if(age < 0) == 0).alias("has_churned"),
        )
        .where("order_count > 0")
    )


def with_features(known: DataFrame) -> DataFrame:
    """The histories with the numbers the model weighs."""
    rate = F.col("order_count") / (F.col("days_since_first_order") + 30)
    numbers = {
        "log_orders": F.log1p("order_count"),
        "log_recent_orders": F.log1p("recent_orders"),
        "log_days_since_last": F.log1p("days_since_last_order"),
        "log_days_since_first": F.log1p("days_since_first_order"),
        "log_order_rate": F.log(rate),
        "gaps_since_last": F.least(F.col("days_since_last_order") * rate, F.lit(10.0)),
    }
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known.withColumns(numbers))


def customer_churn_scores(orders: DataFrame, score_date: date, horizon: int = 90, lookbacks: int = 4) -> DataFrame:
    """Each customer's chance of placing no order in the ``horizon`` days after ``score_date``.

    Takes orders in their current state.  The model learns from ``lookbacks``
    earlier dates, each a horizon apart; the latest lies one horizon before
    ``score_date``, so later orders never reach it.  ``has_churned`` tells what
    really happened.  Without an earlier history every chance is 0.5.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    dates = [score_date - timedelta(days=horizon * back) for back in range(lookbacks + 1)]
    known = with_features(histories(orders, dates, horizon)).checkpoint()
    earlier = known.where(F.col("seen_on") < F.lit(score_date)).select("features", F.col("has_churned").cast("double").alias("label"))
    today = known.where(F.col("seen_on") == F.lit(score_date))
    if earlier.isEmpty():
        scored, chance = today, F.lit(0.5)
    else:
        scored, chance = LogisticRegression(regParam=0.001).fit(earlier).transform(today), vector_to_array("probability")[1]
    return scored.select("customer_id", "order_count", "days_since_last_order", chance.alias("churn_probability"), "has_churned")
