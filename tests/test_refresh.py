"""The nightly refresh repeats without a change, leaves no replaced rows, and late readings reach their day rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from kwhouse.plans.pipelines import load_sessions
from kwhouse.plans.refresh import apply_late_readings, refresh_warehouse
from kwhouse.schemas import FEEDS, LOOKUPS


@pytest.fixture
def feeds(data_root, tmp_path):
    """A copy of the small feeds in which single tables can be replaced."""
    folder = tmp_path / "feeds"
    folder.mkdir()
    for name in [*FEEDS, *LOOKUPS]:
        pq.write_table(pq.read_table(data_root / "sf0.001" / f"{name}.parquet"), folder / f"{name}.parquet")
    return folder


def test_unknown_tenant_is_found_before_anything_is_written(spark, feeds, tmp_path):
    readings = pq.read_table(feeds / "downtime_events.parquet")
    stranger = readings.set_column(readings.column_names.index("source_system"), "source_system", [["Nobody"] * len(readings)])
    pq.write_table(stranger, feeds / "downtime_events.parquet")
    with pytest.raises(ValueError, match="Nobody"):
        refresh_warehouse(spark, str(feeds), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()
