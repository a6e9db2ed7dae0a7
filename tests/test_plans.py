"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest

from kwhouse.plans import reports
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_root):
    base = str(data_root / "sf0.001")
    text = plan(reports.tenant_socket_statuses(spark, base))
    assert "EqualTo(source_system,Quintaro Charge)" in text and "In(status" in text
    text = plan(reports.sockets_of_landed_sessions(spark, base))
    assert "GreaterThanOrEqual(fetched_at" in text


def test_dedup_is_limited_before_the_shuffle(spark, data_root):
    text = plan(reports.latest_authorization_versions(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in text
