"""The command-line entry point."""

from __future__ import annotations

import sys

from tripscope import __main__ as cli


def test_lists_jobs_and_reports():
    jobs = cli.available()
    assert {"daily_trip_report", "zone_net_flow", "driver_idle_report", "streaming_hourly_pickups"} <= set(jobs)
    assert not any(name.startswith("start_") for name in jobs)


def test_writes_a_report(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path / "flow")
    monkeypatch.setattr(sys, "argv", ["tripscope", "zone_net_flow", "--tables", small, "--out", out])
    cli.main()
    assert spark.read.parquet(out).count() > 0
