"""Plan shapes: every model stays on the JVM and none multiplies row sets."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillwright import jobs
from tillwright.operators.sql import reference_sql
from tillwright.plans.models import STORED_MARTS, Warehouse

# Jobs that return what they stored show no plan of their own; marts are planned as models.
STORED = ("replicated_source_snapshot", "inventory_shipment_variance", "erase_deleted_customers", "overdue_tickets")
PLANNED = sorted(n for n in reference_sql() if n not in STORED)
MARTS = dict(STORED_MARTS)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian_product(spark, tiny_dir, name):
    plan = physical_plan(Warehouse(spark, tiny_dir).model(name) if name in MARTS else getattr(jobs, name)(spark, tiny_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_staging_filter_and_columns_reach_the_reader(spark, tiny_dir):
    plan = physical_plan(jobs.stg_order_items(spark, tiny_dir).select("order_id", "line_total"))
    assert "PushedFilters: [Or(IsNull(_fivetran_deleted),Not(EqualTo(_fivetran_deleted,true)))]" in plan
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "product_id" not in read_schema and "order_id" in read_schema


def test_taxonomy_is_broadcast(spark, tiny_dir):
    plan = physical_plan(jobs.int_order_items_enriched(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["fct_order_items", "int_product_sales_summary"])
def test_product_names_are_not_shuffled_with_every_line(spark, tiny_dir, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        nodes = physical_plan(Warehouse(spark, tiny_dir).model(name)).split("\n\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [node for node in nodes if ") Exchange\n" in node]
    assert shuffled
    assert not [node for node in shuffled if "product_name#" in node and "order_id#" in node]


SKEW_SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", ["int_product_sales_summary", "fct_orders", "customer_store_activity", "int_customer_order_summary"])
def test_results_unchanged_when_hot_keys_are_split(spark, small_dir, name):
    """The hot product (a tenth of all lines) and the hot customer stay correct when every
    join is a sort-merge join and adaptive execution splits the skewed partitions."""
    from tests.compare import spark_rows

    expected = spark_rows(getattr(jobs, name)(spark, small_dir))
    before = {k: spark.conf.get(k, None) for k in SKEW_SPLITTING}
    try:
        for k, v in SKEW_SPLITTING.items():
            spark.conf.set(k, v)
        got = spark_rows(getattr(jobs, name)(spark, small_dir))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
