"""Store, customer and promotion jobs against plain versions. Names and contact data are made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_root
from tillwright import jobs
from tillwright.functions.asof import latest_value
from tillwright.operators.identities import FIELDS, customer_identities
from tillwright.operators.promotions import promotion_uplift
from tillwright.operators.stores import best_split, order_value_percentiles, order_value_summaries, store_transfers
from tillwright.plans.changes import erase_deleted_customers
from tillwright.sources.readers import read_source


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(data_root(), "sf0.1")


def test_surplus_units_go_to_missing_units_in_order(spark):
    stock = spark.createDataFrame([(1, 7, 10), (1, 7, 2), (2, 7, None), (3, 7, 9), (4, 7, 4), (5, 7, 50), (1, 8, -3), (2, 8, 1)], "warehouse_id long, product_id long, quantity_on_hand long")
    plan = spark.createDataFrame([(1, 7, 5), (2, 7, 4), (3, 7, 2), (4, 7, 4), (6, 7, 8), (1, 8, 0), (2, 8, None), (9, None, 3)], "warehouse_id long, product_id long, expected_quantity long")
    # Product 7: stores 1 and 3 have 7 units each too many, stores 2 and 6 lack 4 and 8; store 5 has no plan.
    assert sorted(map(tuple, store_transfers(stock, plan).collect())) == [(7, 1, 2, 4), (7, 1, 6, 3), (7, 3, 6, 5), (8, 2, 1, 1)]


def every_split(values, shortest):
    """The cheapest split among all of them."""
    n, penalty = len(values), 2 * np.log(len(values)) * np.var(values)
    best = {0: (0.0, 0, [])}
    for end in range(1, n + 1):
        found = [
            (best[start][0] + float(((values[start:end] - values[start:end].mean()) ** 2).sum()) + penalty, best[start][1] + 1, [*best[start][2], start])
            for start in best if end - start >= shortest
        ]
        if found:
            best[end] = min(found, key=lambda split: (round(split[0], 6), split[1]))
    return best[n][2]


def test_best_split_equals_all_splits():
    draw = np.random.default_rng(3)
    for length in (8, 9, 30, 60):
        for _ in range(25):
            levels = np.repeat(draw.integers(0, 6, 12), draw.integers(2, 12, 12))[:length].astype(float) * 10
            values = np.pad(levels, (0, length - len(levels))) + draw.normal(size=length)
            assert best_split(values, 4) == every_split(values, 4)
    assert best_split(np.full(200, 5.0)) == [0]
    assert best_split(np.arange(55.0)) == [0]


def test_revenue_shifts_cover_each_stores_days(spark, small_dir):
    got = jobs.store_revenue_shifts(spark, small_dir).orderBy("warehouse_id", "first_day").collect()
    orders = jobs._current(spark, small_dir, "ret_orders").where("lower(trim(status)) = 'completed' AND warehouse_id IS NOT NULL AND order_date IS NOT NULL")
    totals = dict(orders.groupBy("warehouse_id").agg(F.sum("total_amount").cast("double")).collect())
    for store, total in totals.items():
        own = [row for row in got if row["warehouse_id"] == store]
        assert sum(row["daily_revenue"] * ((row["last_day"] - row["first_day"]).days + 1) for row in own) == pytest.approx(total)
        assert own[0]["change"] is None
        for row, after in zip(own, own[1:]):
            assert after["first_day"] == row["last_day"] + timedelta(1)
            assert after["change"] == pytest.approx(after["daily_revenue"] - row["daily_revenue"])


def test_percentiles_of_any_period_come_from_the_summaries(spark, small_dir, scratch_dir):
    orders = jobs._current(spark, small_dir, "ret_orders")
    order_value_summaries(orders).write.parquet(f"{scratch_dir}/summaries")
    stored = spark.read.parquet(f"{scratch_dir}/summaries")
    counted = orders.where("lower(trim(status)) = 'completed' AND total_amount IS NOT NULL")
    for first, last in ((date(2025, 5, 1), date(2026, 4, 30)), (date(2024, 2, 1), date(2024, 2, 29))):
        values = {}
        for store, value in counted.where(F.to_date("order_date").between(first, last)).select("warehouse_id", F.col("total_amount").cast("double")).collect():
            values.setdefault(store, []).append(value)
        got = {row["warehouse_id"]: row for row in order_value_percentiles(stored, first, last).collect()}
        assert got.keys() == values.keys()
        for store, own in values.items():
            assert got[store]["order_count"] == len(own)
            for percent in (50, 90, 99):
                value = got[store][f"p{percent}"]
                assert 100 * sum(v < value for v in own) / len(own) <= percent + 0.5
                assert 100 * sum(v <= value for v in own) / len(own) >= percent - 0.5


def test_uplift_of_a_promotion_that_doubles_sales(spark):
    start = date(2025, 6, 1)
    days = [(category, start + timedelta(d), (200.0 if category == 1 and 0 <= d < 7 else 100.0) * (2 if d % 7 == 5 else 1)) for category in (1, 2, None) for d in range(-60, 60)]
    sales = spark.createDataFrame(days, "category_id long, day date, revenue double").withColumn("revenue", F.col("revenue").cast("decimal(20,6)"))
    offers = spark.createDataFrame(
        [(5, 1, start, start + timedelta(6)), (6, 9, start, start), (7, None, start, start), (8, 1, start, start - timedelta(1)), (9, 1, start, None)],
        "id long, applicable_category_id long, start_date date, end_date date",
    )
    got = {row[0]: [float(value) for value in row[1:]] for row in promotion_uplift(offers, sales).collect()}
    assert got.keys() == {5, 6}
    assert got[5] == pytest.approx([1600, 800, 800, 800, 800])
    assert got[6] == [0] * 5


def test_estimates_meet_revenue_where_nothing_was_promoted(spark, large_dir):
    rows = jobs.promotion_uplift(spark, large_dir).collect()
    missed = sum(abs(float(row["placebo_revenue"]) - row["placebo_expected"]) for row in rows)
    assert missed <= 0.2 * float(sum(row["placebo_revenue"] for row in rows))


def test_latest_value_equals_a_window_also_for_a_key_with_most_rows(spark):
    draw = random.Random(4)
    rows = [("hot" if i % 3 else f"k{draw.randrange(40)}", draw.choice([None, draw.randrange(500)]), i, draw.choice([None, None, None, None, str(i)])) for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, at int, tie int, value string")
    plain = F.last("value", ignorenulls=True).over(Window.partitionBy("key").orderBy("at", "tie").rowsBetween(Window.unboundedPreceding, 0))
    assert spark_rows(latest_value(df, "key", ["at", "tie"], "value", "found")) == spark_rows(df.withColumn("found", plain))


def test_people_are_found_despite_errors_and_strangers_stay_apart(spark):
    draw = random.Random(6)
    names = ["".join(draw.choice("abdegiklmnorstu") for _ in range(draw.randrange(4, 9))) for _ in range(120)]

    def person(i):
        first, last = draw.choice(names), draw.choice(names)
        return [i, first, last, f"{first}.{last}{i}@mail.example", f"555 {draw.randrange(10**6):06}", f"{draw.randrange(9999)} {draw.choice(names)} rd", f"{draw.randrange(10**5):05}"]

    people = [person(i) for i in range(1, 1201)]
    second = []
    for row in people[:200]:
        _, first, last, email, phone, address, code = row
        moved = row[0] % 2
        second.append([-row[0], f" {first.upper()}", f"{last[:2]}x{last[3:]}", "new" + email, phone if moved else None, "1 other st" if moved else address, code])
    bare = [[5000 + i, "kim", None, None, None, None, None] for i in range(5)]
    rows = spark.createDataFrame(people + second + bare, f"record_id long, {', '.join(f'{name} string' for name in FIELDS)}")
    found = dict(customer_identities(rows).collect())
    assert len(found) == len(people) + len(second) + len(bare)
    assert sum(found[-i] == found[i] == -i for i in range(1, 201)) >= 190
    assert sum(found[i] == i for i in range(201, 1201)) >= 995
    assert all(found[row[0]] == row[0] for row in bare)
    assert customer_identities(rows.limit(0)).count() == 0


def test_forecast_uses_the_past_alone_and_beats_repeating_it(spark, large_dir):
    from tillwright.operators.forecast import demand_forecast

    orders, lines = (jobs._current(spark, large_dir, name).checkpoint() for name in ("ret_orders", "ret_order_items"))
    day = date(2026, 4, 1)
    key = ["product_id", "warehouse_id"]
    got = demand_forecast(orders, lines, day).toPandas().set_index(key)
    earlier = demand_forecast(orders.where(F.to_date("order_date") <= day), lines, day).toPandas().set_index(key)
    assert len(earlier) == len(got) and (earlier["actual_units"] == 0).all()
    assert (earlier["forecast_units"] - got["forecast_units"]).abs().max() < 1e-9
    assert ((0 <= got["low_units"]) & (got["low_units"] <= got["forecast_units"]) & (got["forecast_units"] <= got["high_units"])).all()
    sold = got[got["forecast_units"] >= 1]
    assert 0.75 <= ((sold["low_units"] <= sold["actual_units"]) & (sold["actual_units"] <= sold["high_units"])).mean() <= 0.97
    last = demand_forecast(orders, lines, day - timedelta(28)).toPandas().set_index(key)["actual_units"].reindex(sold.index).fillna(0)
    assert (sold["forecast_units"] - sold["actual_units"]).abs().sum() < (last - sold["actual_units"]).abs().sum()


def test_erasing_leaves_everything_else_and_nothing_to_erase(spark, small_dir, scratch_dir):
    first = erase_deleted_customers(spark, small_dir, f"{scratch_dir}/once")
    assert first.agg(F.sum("values_erased")).first()[0] > 0
    again = erase_deleted_customers(spark, f"{scratch_dir}/once", f"{scratch_dir}/twice")
    assert again.agg(F.sum("values_erased")).first()[0] == 0
    before, after = (read_source(spark, "ret_orders", folder) for folder in (small_dir, f"{scratch_dir}/once"))
    assert spark_rows(before.drop("shipping_address", "shipping_zip")) == spark_rows(after.drop("shipping_address", "shipping_zip"))


def test_swapped_times_swap_added_and_removed(spark, small_dir):
    early, late = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (2, 6))
    there, back = (dict(jobs.table_changes(spark, small_dir, "ret_orders", *times).select("id", "change").collect()) for times in ((early, late), (late, early)))
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {key: swapped[change] for key, change in there.items()}
    assert jobs.table_changes(spark, small_dir, "ret_orders", late, late).count() == 0
