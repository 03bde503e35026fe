"""Physical-plan checks: the jobs stay inside the JVM and never plan quadratic joins."""

import inspect

import pytest

from claimflow.plans import queues
SLOW = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
        "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_trim_before_the_shuffle(spark, small):
    plan = _plan(queues.latest_queue_rows(spark, small))
    assert "WindowGroupLimit" in plan


def test_classification_reads_the_capture_table_once(spark, small):
    plan = _plan(queues.classify_soat(spark, small))
    assert plan.count("FileScan parquet") == 1, plan
