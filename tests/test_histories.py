"""Version histories over several runs, churn scores over time, and the stock ledger's chain of days."""

from __future__ import annotations

from datetime import date, datetime

from tests.compare import spark_rows
from tillwright import jobs
from tillwright.operators.churn import customer_churn_scores
from tillwright.plans.history import record_versions, version_history
from tillwright.sources.readers import read_source


def test_versions_loaded_in_any_order_give_one_history(spark, tiny_dir, scratch_dir):
    orders = read_source(spark, "ret_orders", tiny_dir)
    once = jobs.source_version_history(spark, tiny_dir)
    late, early = (orders.where(f"hash(ctid_fivetran_id) % 2 {sign} 0") for sign in ("=", "<>"))
    path = f"{scratch_dir}/orders"
    # The second run repeats half of the first one's rows, the third drops them from the source.
    for part in (late, orders.where("id % 3 = 0"), early, early):
        record_versions(part, path)
    stored = spark.read.schema(orders.schema).parquet(path)
    assert stored.count() == once.count()
    assert spark_rows(version_history(stored)) == spark_rows(once)


def test_churn_scores_order_customers_and_never_look_ahead(spark, small_dir):
    orders = jobs._current(spark, small_dir, "ret_orders")
    scores = {row["customer_id"]: row for row in customer_churn_scores(orders, date(2026, 1, 30)).collect()}
    before = customer_churn_scores(orders.where("order_date < '2026-01-31'"), date(2026, 1, 30)).collect()
    assert len(before) == len(scores)
    assert all(abs(row["churn_probability"] - scores[row["customer_id"]]["churn_probability"]) < 1e-6 for row in before)
    assert all(row["has_churned"] for row in before)
    gone, stayed = ([row["churn_probability"] for row in scores.values() if row["has_churned"] is churned] for churned in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
    assert won / (len(gone) * len(stayed)) > 0.65


def test_churn_without_earlier_history_is_even(spark):
    orders = spark.createDataFrame(
        [(1, 7, datetime(2026, 1, 30, 23), " Completed "), (2, 7, datetime(2026, 1, 31), "shipped"), (3, 8, datetime(2026, 1, 20), "returned"),
         (4, 9, datetime(2026, 1, 20), "Pending "), (5, 9, datetime(2026, 1, 20), None), (6, None, datetime(2026, 1, 20), "shipped")],
        "id long, customer_id long, order_date timestamp_ntz, status string",
    )
    got = sorted(map(tuple, customer_churn_scores(orders, date(2026, 1, 30)).collect()))
    assert got == [(7, 1, 0, 0.5, False), (8, 1, 10, 0.5, True)]
    assert customer_churn_scores(orders.limit(0), date(2026, 1, 30)).count() == 0


def test_a_day_opens_as_the_last_one_closed(spark, small_dir):
    days = jobs.stock_ledger(spark, small_dir).orderBy("product_id", "warehouse_id", "movement_date").collect()
    for day, after in zip(days, days[1:]):
        if day[:2] == after[:2]:
            assert day["closing_quantity"] == after["opening_quantity"]
