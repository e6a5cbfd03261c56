"""The rule report agrees, rule by rule, with the check functions run one at a time."""

from __future__ import annotations

from tillwright.operators import quality as Q
from tillwright.plans.models import Warehouse


def test_report_counts_equal_each_check_run_alone(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    report = {(r.model, r.column_name, r.check): (r.failures, r.severity, r.status)
              for r in Q.quality_report(w.model).collect()}
    expected = {}
    for rule in Q.DECLARED_RULES:
        df = w.model(rule.model)
        for key in rule.keys:
            expected[(rule.model, key, "unique")] = (Q.check_unique(df, key).count(), "error")
        for column in dict.fromkeys(rule.keys + rule.not_null):
            expected[(rule.model, column, "not_null")] = (Q.check_not_null(df, column).count(), "error")
        for column, values in rule.accepted:
            expected[(rule.model, column, "accepted_values")] = (Q.check_accepted_values(df, column, values).count(), "error")
        for column, parent, parent_column, severity in rule.relationships:
            orphans = Q.check_relationships(df, column, w.model(parent), parent_column)
            expected[(rule.model, column, "relationships")] = (orphans.count(), severity)
    expected[("int_inventory_status", None, "check_no_negative_inventory")] = (
        Q.check_no_negative_inventory(w.int_inventory_status).count(), "error")
    expected[("fct_orders", None, "check_positive_revenue")] = (Q.check_positive_revenue(w.fct_orders).count(), "error")
    expected[("fct_orders", None, "check_subtotal_reconciles")] = (
        Q.check_subtotal_reconciles(w.fct_orders, w.fct_order_items).count(), "error")
    assert len(report) == len(expected) == 167
    for key, (failures, severity) in expected.items():
        status = "pass" if failures == 0 else ("warn" if severity == "warn" else "fail")
        assert report[key] == (failures, severity, status), key
    assert {s for _, _, s in report.values()} == {"pass", "warn", "fail"}
