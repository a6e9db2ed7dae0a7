"""Quiet sessions raise the same alarms however the feed is cut, and after a restart."""

from __future__ import annotations

import datetime as dt

from kwhouse.streaming.alarms import LOTS, stream_stall_alarms
from tests.rows import T0, feed

HOUR = dt.timedelta(hours=1)


def landed(hour: float, session: int, updated: int | None, stopped: bool = False) -> dict:
    at = lambda h: (T0 + h * HOUR).isoformat()
    return {
        "id": session, "fetched_at": T0 + hour * HOUR, "startedAt": at(-1), "stoppedAt": at(hour) if stopped else None,
        "lastUpdatedAt": None if updated is None else at(updated),
    }


# made up for the test: (landing hour, session, hour of its last update, stopped)
ROWS = [
    (0, 1, 0), (0, 2, 0), (0, 3, None), (0, 4, 0), (0, 5, 0), (0, 7, 5, True),
    (10, 2, 0), (10, 4, 10, True), (10, 7, 5),
    (24, 5, 24), (24, 6, 24),  # news at the very moment an alarm would be due
    (30, 1, 30), (30, 2, -5, True), (30, 3, 1),
    (48, 6, 24, True),  # closed at that moment, without a newer version
    (54, 8, 54),
]
ALARMS = [(1, 24), (1, 54), (2, 24), (3, 24), (3, 54), (5, 48), (7, 24)]


def test_same_alarms_in_any_cut(spark, tmp_path):
    for cuts in ([], [9], [3, 10, 14], [1, 2, 10, 11, 12, 15]):
        source, folder = tmp_path / f"feed{len(cuts)}", tmp_path / f"out{len(cuts)}"
        ends = [*cuts, len(ROWS)]
        for i, (a, b) in enumerate(zip([0, *cuts], ends)):
            rows = [landed(*r) for r in reversed(ROWS[a:b])]
            feed(spark, "charging_sessions", rows).coalesce(1).write.mode("append").parquet(str(source))
            if i % 2 or b == len(ROWS):  # each call is a restart; some read several files
                until = T0 + 54 * HOUR if b == len(ROWS) else None
                alarms = stream_stall_alarms(spark, str(source), str(folder), until, max_files_per_trigger=1)
        found = sorted((r.id, r.stalled_us) for r in alarms.collect())
        hours = [(i, (us - int(T0.timestamp() * 1e6)) / 3.6e9) for i, us in found]
        assert hours == ALARMS, cuts


def test_sessions_share_states(spark, tmp_path):
    source, folder = str(tmp_path / "feed"), str(tmp_path / "out")
    feed(spark, "charging_sessions", [landed(0, i, 0) for i in range(3 * LOTS)]).write.parquet(source)
    assert stream_stall_alarms(spark, source, folder, T0 + 24 * HOUR).count() == 3 * LOTS
    assert spark.read.format("statestore").load(f"{folder}/checkpoint").count() <= LOTS
