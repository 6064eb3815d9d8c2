"""Plan checks: batch queries stay on the JVM and never run a window in a single partition."""

import os
import re

import pytest

from ledgerlake.plans import catalog

QUERIES = ["totals_by_customer_and_type", "running_balances", "running_balances_by_date", "churn_features",
           "monthly_metrics", "customer_summary", "duplicate_transaction_report", "column_quality_profile",
           "high_risk_monthly", "late_transactions", "inactive_accounts", "net_balance_by_account"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_global_window(spark, data_root, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [functions], [partition spec], [order spec]: the partition spec must be non-empty.
            assert not re.search(r"\], \[\], \[", line), f"{name} has a window without partition: {line}"
    assert "Exchange SinglePartition" not in plan or "HashAggregate(keys=[]" in plan or "SortAggregate(key=[]" in plan
