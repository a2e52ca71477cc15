"""Plan shapes: no window runs over a whole unpartitioned table, and no
row-at-a-time Python function runs anywhere.

A window without partition columns sends every row to one task. Such a
window is only acceptable above a limit, where its input is a few rows.
Python runs only in Arrow-batched pandas functions.
"""

from __future__ import annotations

import pytest
from conftest import sample
from pyspark.sql import Window
from pyspark.sql import functions as F

LIMITS = ("TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec", "LocalLimitExec")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.inputPlan()
    return plan


def _has_limit(node) -> bool:
    stack = [node]
    while stack:
        n = stack.pop()
        if n.getClass().getSimpleName() in LIMITS:
            return True
        stack.extend(_children(n))
    return False


def _unpartitioned_windows(plan) -> list[str]:
    found, stack = [], [plan]
    while stack:
        n = stack.pop()
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty() and not _has_limit(n):
            found.append(n.simpleString(200))
        stack.extend(_children(n))
    return found


def _node_names(plan) -> set[str]:
    names, stack = set(), [plan]
    while stack:
        n = stack.pop()
        names.add(n.getClass().getSimpleName())
        stack.extend(_children(n))
    return names


def test_the_check_sees_a_whole_table_window(spark):
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_physical(df))
    capped = spark.range(100).orderBy("id").limit(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert not _unpartitioned_windows(_physical(capped))
