"""Plan checks: batch queries run as JVM-side plans without all-pairs joins
or single-partition windows."""

from __future__ import annotations

import inspect
import re

import pytest

from tidewire.plans import queries

BATCH_QUERIES = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction) if fn.__module__ == queries.__name__
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
UNPARTITIONED_WINDOW = re.compile(r"\bWindow \[.*\], \[\], \[")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_shape(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"
    assert not UNPARTITIONED_WINDOW.search(plan), f"{name} plans a window over one partition"
