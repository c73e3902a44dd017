"""Deliveries into finished runs, and reports over what a run wrote."""

import tempfile

import pytest
from orderlens.plans import reports
from tests.conftest import data_dir


def test_hot_customer_is_split_in_the_fact_join(spark):
    """With joins that can't broadcast, the busiest customer's orders are joined by several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for report in (reports.top_customers, reports.revenue_by_state):
            df = report(spark, data_dir("sf0.01"))
            plan = df._jdf.queryExecution().executedPlan()
            df._jdf.collectToPython()
            assert "SortMergeJoin(skew=true) [customer_id" in plan.toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
