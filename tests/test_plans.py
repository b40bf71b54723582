"""Batch jobs stay in the JVM and never pair rows without a key."""

import pytest

from ratelane.plans import batch

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", ["customer_facts", "customer_facts_all_addresses", "late_refire",
                                  "enrich_and_limit_quarantined", "update_rates", "validate_changes",
                                  "limit_by_event_time", "hot_customers", "validate_backlog"])
def test_no_python_or_cartesian(spark, data_dir, name):
    df = getattr(batch, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_message_bodies_parsed_once_after_the_shuffle(spark, data_dir):
    from ratelane.plans.changes import ChangeLog

    plan = ChangeLog(spark, f"{data_dir}/sf0.001", materialized=False).log._jdf.queryExecution() \
        .executedPlan().toString()
    ordering = plan[plan.index("Exchange"):]
    assert 1 <= plan.count("parseJson") <= 3 and "parseJson" not in ordering
    assert "RoundRobinPartitioning" not in plan
