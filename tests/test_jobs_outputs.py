"""The end-to-end jobs write every table they promise, equal to the
standalone reports, and their CSV exports read back unchanged."""

from __future__ import annotations

from conftest import rows_of
from tripscope.plans import jobs as JB
from tripscope.plans import time_reports as TR
from tripscope.plans import zone_reports as ZR
from tripscope.sources import sinks as SK


def test_daily_job_tables_and_exports(spark, small, tmp_path):
    out = str(tmp_path / "daily")
    JB.daily_trip_report(spark, small, out_dir=out)
    expected = {
        "hourly_pickups": TR.hourly_pickups, "hourly_dropoffs": TR.hourly_dropoffs,
        "daily_pickups": TR.daily_pickups, "daily_dropoffs": TR.daily_dropoffs,
        "hour_profile_pickups": TR.hour_profile_pickups, "hour_profile_dropoffs": TR.hour_profile_dropoffs,
    }
    for name, job in expected.items():
        report = job(spark, small)
        assert rows_of(spark.read.parquet(f"{out}/{name}").collect()) == rows_of(report.collect()), name
        back = SK.read_report_csv(spark, f"{out}/csv/{name}", report.schema)
        assert rows_of(back.collect()) == rows_of(report.collect()), name


def test_band_job_writes_per_band_side_tables(spark, small, tmp_path):
    out = str(tmp_path / "bands")
    JB.hour_band_flow_report(spark, small, out_dir=out).collect()
    for side, job in (("pickups", ZR.band_zone_pickups), ("dropoffs", ZR.band_zone_dropoffs)):
        written = spark.read.parquet(f"{out}/band_zone_{side}")
        assert rows_of(written.collect()) == rows_of(job(spark, small).collect()), side


def test_zone_job_writes_side_tables_and_cells(spark, small, tmp_path):
    out = str(tmp_path / "zones")
    JB.zone_flow_report(spark, small, out_dir=out)
    for side, job in (("pickups", ZR.zone_pickups), ("dropoffs", ZR.zone_dropoffs)):
        written = spark.read.parquet(f"{out}/zone_{side}")
        expected = job(spark, small).drop("avg_duration")
        assert rows_of(written.collect()) == rows_of(expected.collect()), side
    cells = SK.read_cells(spark, f"{out}/cells")
    flow = ZR.zone_net_flow(spark, small)
    assert rows_of(SK.scan_cells(cells, flow.schema, "zone_id").collect()) == rows_of(flow.collect())


def test_staging_rerun_on_the_export(spark, small, tmp_path):
    from pyspark.sql import functions as F
    out = str(tmp_path / "staged")
    source = spark.read.parquet(f"{small}/green_trips.parquet")
    first = JB.stage_trips_parquet(spark, small, out_dir=out).count()
    again = JB.stage_trips_parquet(spark, small, out_dir=out)
    assert first == again.count() == source.count()
    # A partial run (one date) replaces that date only and leaves the others as they were.
    one_day = source.where(F.to_date("lpep_pickup_datetime") == F.lit("2020-02-03").cast("date")) \
        .withColumn("pick_date", F.lit("2020-02-03").cast("date"))
    SK.stage_parquet(one_day, out)
    assert spark.read.parquet(out).count() == source.count()
