"""Physical plans stay on the JVM: no row-at-a-time Python in any job."""

from __future__ import annotations

import pytest

from creditlens.plans import features, labelling, profiling, scorecard, scoring

JOBS = [
    (labelling, "customer_risk_labels"), (labelling, "labelled_transactions"), (profiling, "summary_stats"),
    (profiling, "boxplot_stats"), (features, "customer_aggregates"), (scorecard, "stratified_split"),
    (scorecard, "woe_apply"), (scorecard, "information_value"), (scoring, "upload_risk_labels"),
    (scorecard, "monotonic_breaks"),
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_row_python(spark, small_dir, module, name):
    plan = executed_plan(getattr(module, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    if name != "monotonic_breaks":
        assert "FlatMapGroupsInPandas" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = executed_plan(features.customer_aggregates(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("BatchId" not in line and "ProductId" not in line for line in scans)
