"""Hand-built rows for the edge cases the descriptions spell out, and
brute-force checks of the distributed rank and running totals."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tillwright import jobs
from tillwright.functions import expressions as E
from tillwright.functions.ranking import with_ranks
from tillwright.functions.windows import running_and_trailing
from tillwright.operators import analyses as A
from tillwright.operators import intermediate as I
from tillwright.operators import marts as M
from tillwright.operators import profiling as P
from tillwright.operators import quality as Q
from tillwright.plans import incremental
from tillwright.plans.models import Warehouse
from tillwright.sources.batches import append_batch, current_rows
from tillwright.sources.readers import read_source
from tillwright.streaming.daily_revenue import STATIC_SOURCES, DailyRevenueStream

D = Decimal


def test_safe_divide_zero_null_and_quotient(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 4)], "n int, d int")
    got = [r[0] for r in df.select(E.safe_divide("n", "d")).collect()]
    assert got == [0.0, None, 0.75]


def test_hour_boundaries_are_counted_not_elapsed_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)),
         (dt.datetime(2024, 1, 1, 11, 1), dt.datetime(2024, 1, 1, 10, 59)),
         (dt.datetime(2024, 1, 1, 10, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(E.hour_boundaries_between("a", "b")).collect()] == [1, -1, None]


def test_sunday_is_day_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 2),), (dt.datetime(2024, 6, 8),)], "d timestamp_ntz")
    assert [r[0] for r in df.select(E.day_of_week_sunday_zero("d")).collect()] == [0, 6]


def _daily(spark, months):
    rows = [(dt.datetime(2024, m, 1), 1, 1, D(r) if r is not None else None, D(r or 0), D(r or 0)) for m, r in months]
    return spark.createDataFrame(
        rows,
        "order_month timestamp_ntz, order_count bigint, unique_customers bigint, daily_revenue decimal(20,2), "
        "daily_revenue_after_discount decimal(37,6), daily_total_billed decimal(20,2)",
    )


def test_monthly_growth_as_written_and_intended(spark):
    daily = _daily(spark, [(1, "0.00"), (2, "100.00"), (3, "150.00")])
    written = {r.order_month.month: r.mom_revenue_growth_pct for r in M.agg_monthly_revenue(daily, M.AS_WRITTEN).collect()}
    intended = {r.order_month.month: r.mom_revenue_growth_pct for r in M.agg_monthly_revenue(daily, M.INTENDED).collect()}
    assert written == {1: None, 2: 0.0, 3: 149.0}
    assert intended == {1: None, 2: 0.0, 3: 0.5}


def _customer(spark, orders, tenure, mean):
    return spark.createDataFrame(
        [(1, "A B", "a@b", "CA", "West", "retail", "gold", True, orders, None, None, tenure, D("900.00"), mean,
          0, 0, None, 0.0, True)],
        "customer_id bigint, full_name string, email string, state string, region string, customer_type string, "
        "customer_tier string, is_active boolean, total_orders bigint, first_order_date timestamp_ntz, "
        "last_order_date timestamp_ntz, customer_tenure_days int, lifetime_revenue decimal(20,2), "
        "avg_order_value double, total_support_tickets bigint, open_tickets bigint, avg_resolution_hours double, "
        "return_rate double, has_ever_ordered boolean",
    )


def test_order_velocity_as_written_and_intended(spark):
    dim = _customer(spark, 9, 100, 100.0)
    written = M.customer_lifetime_value(dim, M.AS_WRITTEN).first()
    intended = M.customer_lifetime_value(dim, M.INTENDED).first()
    assert written.orders_per_month == pytest.approx(0.003)
    assert written.projected_12mo_revenue == 3.6
    assert intended.orders_per_month == pytest.approx(2.7)
    assert intended.projected_12mo_revenue == 3240.0


def _orders(spark, pairs):
    rows = [(i, 1, dt.datetime(2024, 1, i), dt.datetime(2024, 1, 1), "completed", "standard", D(g), D(n),
             D("0"), D("0"), D("0"), 1, 1, False, False)
            for i, (g, n) in enumerate(pairs, start=1)]
    return spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, order_month timestamp_ntz, "
        "order_status string, shipping_method string, order_revenue decimal(20,2), "
        "order_revenue_after_discount decimal(37,6), total_amount decimal(10,2), tax_amount decimal(10,2), "
        "shipping_cost decimal(10,2), line_item_count bigint, total_quantity bigint, is_returned boolean, "
        "is_cancelled boolean",
    )


def test_discount_ratio_and_exact_band_edges(spark):
    fct = _orders(spark, [("200.00", "180"), ("66.48", "53.184"), ("31.87", "28.683"), ("10.00", "10"), ("0.00", "0")])
    written = {r.order_id: (r.discount_pct, r.discount_band) for r in M.order_margin_analysis(fct, M.AS_WRITTEN).collect()}
    intended = {r.order_id: (r.discount_pct, r.discount_band) for r in M.order_margin_analysis(fct, M.INTENDED).collect()}
    assert written[1] == (pytest.approx(199.1), "heavy (20%+)")
    assert intended[1] == (pytest.approx(0.1), "moderate (10–20%)")
    # Exactly 0.2 and exactly 0.1 are decided on exact decimals.
    assert intended[2][1] == "heavy (20%+)"
    assert intended[3][1] == "moderate (10–20%)"
    assert intended[4] == (0.0, "no discount")
    assert intended[5] == (0.0, "no discount") and written[5] == (0.0, "no discount")


def test_promotions_as_written_count_every_line_of_the_category(spark):
    promos = spark.createDataFrame(
        [(1, "P", "d", "percent", D("10.00"), D("0.00"), 7, dt.date(2024, 1, 1), dt.date(2024, 1, 31), True),
         (2, "Q", "d", "fixed", D("5.00"), D("0.00"), None, dt.date(2024, 1, 1), dt.date(2024, 1, 31), True)],
        "promotion_id bigint, promotion_name string, promotion_description string, discount_type string, "
        "discount_value decimal(10,2), min_order_amount decimal(10,2), applicable_category_id bigint, "
        "start_date date, end_date date, is_active boolean",
    )
    lines = spark.createDataFrame(
        [(10, 100, 7, 2, D("20.00"), D("18.000000")), (11, 101, 7, 1, D("5.00"), D("5.000000")),
         (12, 102, 7, 1, D("8.00"), D("8.000000"))],
        "order_item_id bigint, order_id bigint, category_id bigint, quantity bigint, line_revenue decimal(10,2), "
        "line_revenue_after_discount decimal(27,6)",
    )
    orders = spark.createDataFrame(
        [(100, dt.datetime(2024, 1, 31, 18, 0), "completed"), (101, dt.datetime(2024, 2, 1), "completed"),
         (102, dt.datetime(2024, 1, 5), "cancelled")],
        "order_id bigint, order_date timestamp_ntz, order_status string",
    )
    written = {r.promotion_id: r for r in M.agg_promotion_performance(promos, lines, orders, M.AS_WRITTEN).collect()}
    intended = {r.promotion_id: r for r in M.agg_promotion_performance(promos, lines, orders, M.INTENDED).collect()}
    assert (written[1].orders_in_promo_window, written[1].gross_revenue_in_window) == (3, D("33.00"))
    # The evening of the end date is still inside; February and cancelled are not.
    assert (intended[1].orders_in_promo_window, intended[1].gross_revenue_in_window) == (1, D("20.00"))
    assert (written[2].orders_in_promo_window, written[2].gross_revenue_in_window) == (0, None)


def test_subtotal_tolerance_is_one_percent(spark):
    fct = spark.createDataFrame(
        [(1, "completed", D("100.00")), (2, "completed", D("100.00")), (3, "completed", D("0.00"))],
        "order_id bigint, order_status string, subtotal decimal(10,2)",
    )
    items = spark.createDataFrame([(1, D("101.00")), (2, D("101.01")), (3, D("5.00"))], "order_id bigint, line_revenue decimal(10,2)")
    assert [r.order_id for r in Q.check_subtotal_reconciles(fct, items).collect()] == [2]


def test_segment_thresholds_are_strict_except_loyalty(spark):
    activity = spark.createDataFrame(
        [(1, 5, 3, 100.0, D("300.00")), (2, 5, 3, 100.01, D("300.01")), (None, 5, 1, 10.0, D("10.00"))],
        "customer_id bigint, warehouse_id bigint, transaction_count bigint, avg_transaction_value double, "
        "max_transaction_value decimal(10,2)",
    )
    categories = spark.createDataFrame(
        [(1, 5, 7, "Tools", 10), (2, 5, 7, "Tools", 9), (None, 5, 8, "Paint", 12)],
        "customer_id bigint, warehouse_id bigint, category_id bigint, category_name string, category_transaction_count bigint",
    )
    stores = spark.createDataFrame([(5, "Store Five")], "warehouse_id bigint, warehouse_name string")
    got = sorted((r.customer_id or 0, r.segment_name, r.category or "") for r in A.customer_segments(activity, categories, stores).collect())
    assert got == [(0, "Category-loyal", "Paint"), (1, "Category-loyal", "Tools"), (2, "Big spender", ""), (2, "VIP", "")]


def test_join_profile_many_to_one_partially_unmatched(spark):
    child = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, None)], "id bigint, k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    r = P.profile_join(child, "id", "k", parent, "k").first()
    assert (r.rows_with_key, r.matched_rows, r.matched_keys) == (3, 2, 1)
    assert r.relationship_class == "many-to-one" and r.partially_unmatched


def test_drift_report_classes(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    found = StructType([StructField("CTID_FIVETRAN_ID", StringType()), StructField("id", StringType()),
                        StructField("brand_name", StringType()), StructField("colour", StringType())])
    rows = {r[1]: r[4] for r in P.drift_rows("ret_products", found)}
    assert rows["ctid_fivetran_id"] == "ok" and rows["id"] == "retyped"
    assert rows["brand"] == "aliased" and rows["colour"] == "extra" and rows["sku"] == "missing"


def test_drift_report_on_given_tables_is_ok_or_aliased(spark, tiny_dir):
    statuses = {r.status for r in jobs.source_drift_report(spark, tiny_dir).collect()}
    assert statuses <= {"ok", "aliased"}


def test_distributed_rank_equals_sql_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None] + list(range(30)))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(5)
    rankings = {"r": ("v", ()), "r_in_g": ("v", ("g",)), "g_in_v": ("g", ("v",))}
    brute = df
    for name, (value, groups) in rankings.items():
        brute = brute.withColumn(name, F.rank().over(Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_first())))
    assert spark_rows(with_ranks(df, rankings)) == spark_rows(brute)


def test_running_and_trailing_equal_plain_windows(spark):
    day = F.when(F.col("id") > 0, F.timestamp_micros(F.col("id") * 977_000_000).cast("timestamp_ntz"))
    value = F.when(F.col("id") % 5 > 0, (F.col("id") * 7919 % 1000 / 4).cast("decimal(20,2)"))
    df = spark.range(1_000_000).select(day.alias("d"), value.alias("v"), F.md5(F.col("id").cast("string")).alias("other")).repartition(7).checkpoint()
    order = Window.orderBy(F.col("d").asc_nulls_last())
    mean = F.sum("v").over(order.rowsBetween(-6, 0)).cast("double") / F.count("v").over(order.rowsBetween(-6, 0))
    plain = df.select("*", mean.alias("m"), F.sum("v").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(20,2)").alias("c"))
    spread = running_and_trailing(df, "d", "v", 6, "m", "c", chunk_rows=70_001)
    assert spread.count() == 1_000_000
    digest = [F.sum(F.xxhash64("d", "v", "other", F.round("m", 6), "c").cast("decimal(38,0)"))]
    assert spread.agg(*digest).first() == plain.agg(*digest).first()


def test_merge_finds_orders_behind_a_later_product_load(spark, tiny_dir, scratch_dir):
    """Products load a year after orders; orders synced in between must still be merged."""
    half = read_source(spark, "ret_orders", tiny_dir).agg(F.percentile_approx("_fivetran_synced", 0.5)).first()[0]

    def sources(whole: bool):
        def raw(name):
            rows = read_source(spark, name, tiny_dir)
            if name in ("ret_orders", "ret_order_items"):
                return rows if whole else rows.where(F.col("_fivetran_synced") <= F.lit(half))
            return rows.withColumn("_fivetran_synced", F.col("_fivetran_synced") + F.expr("INTERVAL 365 DAYS"))
        return Warehouse(spark, raw=raw)

    table = f"{scratch_dir}/fct_orders"
    incremental.store_fact(sources(whole=False), table)
    assert spark_rows(incremental.merge_fact(sources(whole=True), table)) == spark_rows(sources(whole=True).fct_orders)


def test_a_batch_replaces_the_rows_of_its_keys_alone(spark, scratch_dir):
    def rows(*values):
        return spark.createDataFrame(values, "id long, value string")

    def stored():
        return sorted(map(tuple, current_rows(spark, path, "id").collect()), key=str)

    path = f"{scratch_dir}/table"
    append_batch(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")), path, "id")
    changes = rows((1, "z"), (3, "e")), path, "id", rows((1, None), (2, None), (3, None))
    for _ in range(2):  # as after a run that stopped once its rows were written
        append_batch(*changes)
        assert stored() == [(1, "z"), (3, "e"), (None, "d")]
    append_batch(rows(), path, "id")
    assert stored() == [(1, "z"), (3, "e"), (None, "d")]


def test_a_merge_that_stopped_before_its_watermarks_is_run_again(spark, tiny_dir, scratch_dir, monkeypatch):
    orders = read_source(spark, "ret_orders", tiny_dir)
    half = orders.agg(F.percentile_approx("_fivetran_synced", 0.5)).first()[0]
    table, whole = f"{scratch_dir}/fct_orders", Warehouse(spark, tiny_dir)
    incremental.store_fact(Warehouse(spark, raw=lambda name: read_source(spark, name, tiny_dir).where(F.col("_fivetran_synced") <= F.lit(half))), table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "record_watermarks", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_fact(whole, table)
    assert spark_rows(incremental.merge_fact(whole, table)) == spark_rows(whole.fct_orders)


def test_rollback_removes_one_load_and_nothing_on_a_second_run(spark, small_dir, scratch_dir):
    once, again = f"{scratch_dir}/once", f"{scratch_dir}/again"
    first = {row[0]: tuple(row)[1:] for row in jobs.demo_batch_rollback(spark, small_dir, "load_2025_11_03", once).collect()}
    second = {row[0]: tuple(row)[1:] for row in jobs.demo_batch_rollback(spark, once, "load_2025_11_03", again).collect()}
    assert sum(removed for removed, _ in first.values()) > 0
    for name, (removed, left) in first.items():
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (small_dir, once))
        kept = before.where("demo_batch_id IS DISTINCT FROM 'load_2025_11_03'")
        assert (removed, left) == (before.count() - kept.count(), kept.count())
        assert second[name] == (0, left)
        assert spark_rows(after) == spark_rows(kept)


def test_stream_starts_with_lines_only(spark, tiny_dir, scratch_dir):
    inbox = {name: f"{scratch_dir}/{name}" for name in ("ret_orders", "ret_order_items")}
    orders, items = (spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in inbox)
    orders.limit(0).write.parquet(inbox["ret_orders"])
    items.write.parquet(inbox["ret_order_items"])
    static = {name: read_source(spark, name, tiny_dir) for name in STATIC_SOURCES}
    stream = DailyRevenueStream(spark, *inbox.values(), static, f"{scratch_dir}/orders", f"{scratch_dir}/progress")
    stream.start().awaitTermination()
    orders.write.mode("append").parquet(inbox["ret_orders"])
    stream.start().awaitTermination()
    assert spark_rows(stream.result()) == spark_rows(jobs.int_daily_revenue(spark, tiny_dir))


def test_returns_audit_flags_each_fault(spark):
    """Made-up sales and returns: one return per kind of fault, and one that is fine."""
    items = spark.createDataFrame([(1, 7, 10, 2), (2, 7, 11, 5)], "id long, order_id long, product_id long, quantity long")
    orders = spark.createDataFrame([(7, dt.datetime(2024, 5, 2, 9))], "id long, order_date timestamp_ntz")
    returns = spark.createDataFrame(
        [(1, 1, 10, 2, dt.date(2024, 5, 2)), (2, 1, 10, 1, dt.date(2024, 5, 9)), (3, 2, 99, 1, dt.date(2024, 5, 1)),
         (4, None, 10, 1, None), (5, 2, 11, None, dt.date(2024, 5, 3))],
        "id long, order_item_id long, product_id long, quantity long, return_date date",
    )
    got = {row[0]: tuple(row)[4:] for row in A.returns_audit(returns, items, orders).collect()}
    assert got == {
        1: (2, 3, False, False, False, True), 2: (2, 3, False, False, False, True),
        3: (5, 1, False, True, True, False), 4: (None, None, True, False, False, False),
    }


def test_negative_subtotals_are_not_compared(spark):
    orders = spark.createDataFrame([(1, "completed", D("-10.00")), (2, "completed", D("10.00"))], "order_id long, order_status string, subtotal decimal(10,2)")
    lines = spark.createDataFrame([(1, D("5.00")), (2, D("5.00"))], "order_id long, line_revenue decimal(20,2)")
    assert [tuple(r) for r in Q.check_subtotal_reconciles(orders, lines).collect()] == [(2, D("10.00"), D("5.00"), 0.5)]


def test_sales_count_once_per_tier_row(spark, tiny_dir):
    """A product id with several tier rows counts its lines once for each."""
    lines = spark.createDataFrame([(1, 5, 2, D("4.00"))] * 3, "order_id long, product_id long, quantity long, line_revenue decimal(20,2)")
    for name in I.SALES_DESCRIPTORS[1:-1]:
        lines = lines.withColumn(name, F.lit("x"))
    lines = lines.withColumn("line_revenue_after_discount", F.col("line_revenue"))
    orders = spark.createDataFrame([(1, "completed", dt.datetime(2024, 1, 1))], "order_id long, order_status string, order_date timestamp_ntz")
    tiers = spark.createDataFrame([(5, "budget"), (5, "budget"), (5, "premium")], "product_id long, price_tier string")
    got = {r["price_tier"]: (r["total_units_sold"], r["total_revenue"]) for r in I.int_product_sales_summary(lines, orders, tiers).collect()}
    assert got == {"budget": (12, D("24.00")), "premium": (6, D("12.00"))}


def test_order_totals_count_a_line_once_per_catalogue_row(spark, tiny_dir):
    """Every third product, and every fourth subcategory, is listed twice here."""
    w = Warehouse(spark, tiny_dir)
    products = w.stg_products.unionByName(w.stg_products.where("product_id % 3 = 0"))
    subcategories = w.stg_product_subcategories.unionByName(w.stg_product_subcategories.where("subcategory_id % 4 = 0"))
    enriched = I.int_order_items_enriched(w.stg_order_items, products, subcategories, w.stg_product_categories)
    repeated = I.repeated_products(products, subcategories, w.stg_product_categories)
    assert repeated.count() > 0
    assert spark_rows(I.order_line_totals(I.counted_lines(w.stg_order_items, repeated))) == spark_rows(I.order_line_totals(enriched))


def test_approx_unique_customers_within_five_percent(spark, small_dir):
    approx = {r.order_date: r.approx_unique_customers for r in jobs.approx_daily_unique_customers(spark, small_dir).collect()}
    exact = {r.order_date: r.unique_customers for r in jobs.int_daily_revenue(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_variance_against_a_plan_counts_missing_sides_as_zero(spark):
    stock = spark.createDataFrame(
        [(1, 10, "North", "Northville", "Drill", 5), (2, 10, "South", "Southton", "Drill", 7),
         (3, 10, "East", "Eastham", "Drill", None), (5, 10, "West", "Westham", "Drill", 4), (5, 10, "West", "Westham", "Drill", 5)],
        "warehouse_id bigint, product_id bigint, warehouse_name string, warehouse_city string, "
        "product_name string, quantity_on_hand bigint",
    )
    plan = spark.createDataFrame([(1, 10, 5), (2, 10, 4), (4, 10, 3), (5, 10, 9)], "warehouse_id bigint, product_id bigint, expected_quantity bigint")
    rows = {r.warehouse_id: (r.actual_quantity, r.expected_quantity, r.variance_direction)
            for r in A.inventory_shipment_variance(stock, None, plan, include_matched=True).collect()}
    assert rows == {1: (5, 5, "matched"), 2: (7, 4, "over-count"), 4: (0, 3, "under-count"), 5: (9, 9, "matched")}
    unmatched = A.inventory_shipment_variance(stock, None, plan).collect()
    assert [r.warehouse_id for r in unmatched] == [2, 4]


def test_grain_check_reports_lost_columns_and_changed_keys(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, v string")
    after = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "k bigint, w int")
    r = P.check_grain_preserved(before, after, "k").first()
    assert (r.before_rows, r.after_rows, r.keys_changed) == (3, 3, 2)
    assert r.lost_columns == ["v"] and r.retyped_columns == [] and not r.passed
    same = P.check_grain_preserved(before, before.withColumn("x", F.lit(1)), "k").first()
    assert same.passed and same.keys_changed == 0


def test_published_view_is_queryable_by_sql(spark, tiny_dir):
    from tillwright.sources.sinks import publish_view

    publish_view(jobs.stg_warehouses(spark, tiny_dir), "stg_warehouses_view")
    assert spark.sql("select count(*) from stg_warehouses_view").first()[0] == jobs.stg_warehouses(spark, tiny_dir).count()


def test_calendar_parts_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30)),
         (dt.datetime(2024, 11, 3, 0, 59), dt.datetime(2024, 11, 3, 2, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    parts = [E.hour_boundaries_between("a", "b"), E.month_start("a"), E.week_start("a"), E.day_of_week_sunday_zero("a")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([tuple(r) for r in df.select(*parts).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == [2, 2]
    assert [r[2] for r in results[0]] == [dt.date(2024, 3, 4), dt.date(2024, 10, 28)]


def test_merge_that_empties_a_month_drops_it(spark, tiny_dir, scratch_dir):
    """An order updated in place moves out of a month it was alone in; the month must vanish."""
    import os

    from tillwright.plans import incremental
    from tillwright.plans.models import Warehouse
    from tillwright.sources.readers import read_source

    orders = read_source(spark, "ret_orders", tiny_dir)
    moved = orders.where(F.col("id").isNotNull()).agg(F.min("id")).first()[0]
    late = dt.datetime(2030, 1, 1)

    def before(name):
        df = read_source(spark, name, tiny_dir)
        if name == "ret_orders":
            df = df.withColumn("order_date", F.when(F.col("id") == moved, F.lit(dt.datetime(1999, 1, 15))).otherwise(F.col("order_date")))
        return df

    def after(name):
        df = read_source(spark, name, tiny_dir)
        if name == "ret_orders":
            df = df.withColumn("_fivetran_synced", F.when(F.col("id") == moved, F.lit(late)).otherwise(F.col("_fivetran_synced")))
        return df

    table = os.path.join(scratch_dir, "fct_orders")
    incremental.store_fact(Warehouse(spark, raw=before), table)
    merged = incremental.merge_fact(Warehouse(spark, raw=after), table)
    assert spark_rows(merged) == spark_rows(Warehouse(spark, raw=after).fct_orders)
    assert merged.where("order_date < '2000-01-01'").count() == 0


def test_snapshot_is_idempotent_and_drops_tombstoned_ids(spark, odd_dir):
    from tillwright.plans.maintenance import current_state
    from tillwright.sources.readers import read_source

    raw = read_source(spark, "ret_orders", odd_dir)
    once = current_state(raw)
    assert spark_rows(current_state(once)) == spark_rows(once)
    assert once.groupBy("id").count().where("count > 1").count() == 0
    assert once.where(F.col("_fivetran_deleted")).count() == 0


def test_snapshot_picks_latest_version_with_physical_key_tiebreak(spark):
    from tillwright.plans.maintenance import current_state

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("a", 1, "old", False, t1), ("b", 1, "new", None, t2), ("b", 1, "new", None, t2),
            ("c", 2, "x", False, t1), ("d", 2, "y", False, t1),
            ("e", 3, "live", False, t1), ("f", 3, "gone", True, t2)]
    raw = spark.createDataFrame(rows, "ctid_fivetran_id string, id bigint, v string, _fivetran_deleted boolean, "
                                      "_fivetran_synced timestamp")
    got = sorted((r.id, r.ctid_fivetran_id, r.v) for r in current_state(raw).collect())
    assert got == [(1, "b", "new"), (2, "d", "y")]


def _band(ratio: Decimal) -> str:
    if ratio == 0:
        return "no discount"
    if ratio < Decimal("0.1"):
        return "light (<10%)"
    if ratio < Decimal("0.2"):
        return "moderate (10–20%)"
    return "heavy (20%+)"


def test_discount_bands_equal_exact_decimal_arithmetic(spark):
    rnd = random.Random(5)
    pairs = []
    for _ in range(400):
        gross = D(rnd.randint(-500, 200000)) / 100
        pct = rnd.choice([D(0), D(10), D(20), D(rnd.randint(0, 3000)) / 100])
        net = (gross * (100 - pct) * D("0.01")).quantize(D("0.000001"))
        pairs.append((str(gross), str(net)))
    fct = _orders_many(spark, pairs)
    for semantics, ratio in (
        (M.INTENDED, lambda g, n: (g - n) / g),
        (M.AS_WRITTEN, lambda g, n: g - n / g),
    ):
        got = {r.order_id: r.discount_band for r in M.order_margin_analysis(fct, semantics).collect()}
        for i, (g, n) in enumerate(pairs, start=1):
            g, n = D(g), D(n)
            expected = "no discount" if g == 0 else _band(ratio(g, n))
            assert got[i] == expected, (semantics, g, n)


def _orders_many(spark, pairs):
    rows = [(i, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "completed", "standard", D(g), D(n),
             D("0"), D("0"), D("0"), 1, 1, False, False)
            for i, (g, n) in enumerate(pairs, start=1)]
    return spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, order_month timestamp_ntz, "
        "order_status string, shipping_method string, order_revenue decimal(20,2), "
        "order_revenue_after_discount decimal(37,6), total_amount decimal(10,2), tax_amount decimal(10,2), "
        "shipping_cost decimal(10,2), line_item_count bigint, total_quantity bigint, is_returned boolean, "
        "is_cancelled boolean",
    )


def test_tickets_without_orders_leave_every_order_untouched(spark, tiny_dir):
    orders = jobs.int_orders_enriched(spark, tiny_dir)
    tickets = spark.createDataFrame(
        [(1, None, "open", dt.datetime(2024, 1, 1)), (2, None, "closed", None)],
        "ticket_id bigint, order_id bigint, ticket_status string, created_at timestamp_ntz",
    )
    out = A.orders_with_ticket_context(orders, tickets)
    assert out.count() == orders.count()
    assert out.where((F.col("ticket_count") != 0) | F.col("has_open_ticket_flag") | F.col("last_ticket_status").isNotNull()).count() == 0
    r = P.profile_join(tickets, "ticket_id", "order_id", orders, "order_id").first()
    assert (r.rows_with_key, r.matched_rows, r.relationship_class, r.partially_unmatched) == (0, 0, "no relationship", False)


def test_latest_ticket_status_by_time_then_id(spark, tiny_dir):
    orders = spark.createDataFrame([(7,), (8,)], "order_id bigint")
    t = dt.datetime(2024, 1, 1)
    tickets = spark.createDataFrame(
        [(1, 7, "open", t), (2, 7, "closed", t), (3, 7, "resolved", None), (4, 8, "in_progress", t)],
        "ticket_id bigint, order_id bigint, ticket_status string, created_at timestamp_ntz",
    )
    got = {r.order_id: (r.ticket_count, r.has_open_ticket_flag, r.last_ticket_status)
           for r in A.orders_with_ticket_context(orders, tickets).collect()}
    assert got == {7: (3, True, "closed"), 8: (1, False, "in_progress")}


def test_defect_rates_count_replays_and_older_versions_once(spark, scratch_dir):
    """A replayed line, an order that was cancelled later, and a return with a second version."""
    from datetime import date, datetime, timezone

    from tillwright.sources.schemas import AUXILIARY_SCHEMAS, SOURCE_SCHEMAS, declared_schema

    early, late = (datetime(2026, 1, day, tzinfo=timezone.utc) for day in (1, 9))
    day = datetime(2026, 1, 1)
    given = {
        "ret_orders": [dict(id=1, status="Completed", order_date=day), dict(id=2, status="shipped", order_date=day), dict(id=2, status="cancelled", order_date=day, _fivetran_synced=late)],
        "ret_order_items": [dict(id=1, order_id=1, product_id=7, quantity=4)] * 2 + [dict(id=2, order_id=2, product_id=7, quantity=50), dict(id=3, order_id=1, product_id=8, quantity=1)],
        "ret_returns": [dict(id=1, order_id=1, product_id=7, quantity=1, return_reason="Defective", return_date=date(2026, 1, 5)),
                        dict(id=2, order_id=1, product_id=8, quantity=1, return_reason="defective", return_date=date(2026, 1, 5)),
                        dict(id=2, order_id=1, product_id=8, quantity=1, return_reason="Wrong Size", return_date=date(2026, 1, 5), _fivetran_synced=late),
                        dict(id=3, order_id=99, product_id=7, quantity=9, return_reason="Defective", return_date=date(2026, 1, 5))],
        "ret_products": [dict(id=7, name="Saw", vendor_id=3), dict(id=8, name="Nail")],
        "ret_vendors": [dict(id=3, name="Sharp & Co")],
    }
    assert given.keys() <= SOURCE_SCHEMAS.keys() | AUXILIARY_SCHEMAS.keys()
    for name, rows in given.items():
        schema = declared_schema(name)
        filled = [tuple({"_fivetran_synced": early, "ctid_fivetran_id": f"{row['id']}{row.get('_fivetran_synced')}", **row}.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(filled, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = sorted(map(tuple, jobs.product_defect_rates(spark, scratch_dir).collect()))
    assert got == [(7, "Saw", 3, "Sharp & Co", 4, 1, 0.25, True), (8, "Nail", None, None, 1, 0, 0.0, False)]


def test_mart_jobs_store_their_table_and_replace_it(spark, tiny_dir, scratch_dir):
    import os

    for _ in range(2):
        returned = [jobs.dim_products(spark, tiny_dir, scratch_dir, "prod").count(), jobs.agg_customer_cohorts(spark, tiny_dir, scratch_dir, "prod").count()]
    stored = [spark.read.parquet(f"{scratch_dir}/{path}").count() for path in ("prod_marts/dim_products", "prod_marketing/agg_customer_cohorts")]
    assert stored == returned and sorted(os.listdir(scratch_dir)) == ["prod_marketing", "prod_marts"]
