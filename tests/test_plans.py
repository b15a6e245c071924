"""Plans of the registered batch queries: no Python UDFs, no cartesian products."""

from __future__ import annotations

import inspect

import pytest

from boxoffice.plans import queries as Q

# The text model is a Spark ML pipeline, whose scoring is Spark's own.
LEARNED = {"review_mark_prediction"}
NAMES = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_") and name not in LEARNED
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_without_cartesian_joins(spark, sf0001, name):
    df = getattr(Q, name)(spark, sf0001)
    execution = df._jdf.queryExecution()
    plan = execution.optimizedPlan().toString() + execution.executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    assert "Join Cross" not in plan
