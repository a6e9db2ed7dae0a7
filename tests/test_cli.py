"""The command line runs the loads and the flagship report."""

from __future__ import annotations

import tempfile

from kwhouse.__main__ import main
from kwhouse.sources.warehouse import Warehouse


def test_cli_load_and_days(spark, data_root):
    base = str(data_root / "sf0.001")
    root = tempfile.mkdtemp(prefix="kwhouse-wh-")
    assert main(["load", "--feeds", base, "--warehouse", root, "--only", "partners", "users"]) == 0
    wh = Warehouse(spark, root)
    assert wh.read("partners").count() > 0 and wh.read("user_group_user") is not None
    assert wh.read("ev_charger") is None
    out = tempfile.mkdtemp(prefix="kwhouse-out-") + "/days"
    assert main(["days", "--feeds", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
