"""Streaming reports equal their batch counterparts, over several
micro-batches and across a stop and resume with new files arriving."""

from __future__ import annotations

import sys
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tripscope.plans import gps_reports as GR
from tripscope.plans import time_reports as TR
from tripscope.plans import zone_reports as ZR
from tripscope.streaming import idle_gaps as SIG
from tripscope.streaming import reports as ST


def split_tables(spark, source, target, name, parts, first=None):
    """Copy one table into ``target`` as a folder of ``parts`` files (optionally only the first few)."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks[:first] if first else chunks):
        chunk.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def copy_table(spark, source, target, name):
    spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_hourly_pickups_over_batches_and_resume(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    split_tables(spark, small, tables, "green_trips", 4, first=2)
    ST.streaming_hourly_pickups(spark, tables, out_dir=out).collect()
    df = spark.read.parquet(f"{small}/green_trips.parquet")
    rest = df.randomSplit([1.0] * 4, seed=11)[2:]
    for chunk in rest:
        chunk.coalesce(1).write.mode("append").parquet(f"{tables}/green_trips.parquet")
    resumed = ST.streaming_hourly_pickups(spark, tables, out_dir=out)
    assert rows_of(resumed.collect()) == rows_of(TR.hourly_pickups(spark, tables).collect())


def test_zone_net_flow_stream_equals_batch(spark, small, tmp_path):
    tables = str(tmp_path / "tables")
    split_tables(spark, small, tables, "green_trips", 3)
    streamed = ST.streaming_zone_net_flow(spark, tables, out_dir=str(tmp_path / "out"))
    batch = ZR.zone_net_flow(spark, tables).select(*streamed.columns)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_gps_quarantine_sinks_partition_the_input(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    split_tables(spark, small, tables, "gps_trips", 3)
    good = ST.streaming_gps_quarantine(spark, tables, out_dir=out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert rows_of(good.collect()) == rows_of(GR.parse_gps_trips(spark, tables).collect())
    assert good.count() + bad.count() == spark.read.parquet(f"{tables}/gps_trips.parquet").count()


@pytest.mark.parametrize("parts", [1, 3])
def test_idle_gaps_stream_equals_batch(spark, small, tmp_path, parts):
    tables = str(tmp_path / "tables")
    split_tables(spark, small, tables, "gps_trips", parts)
    copy_table(spark, small, tables, "borough_features")
    streamed = SIG.streaming_driver_idle_gaps(spark, tables, out_dir=str(tmp_path / "out"))
    assert rows_of(streamed.collect()) == rows_of(GR.driver_idle_gaps(spark, tables).collect())


def test_idle_gaps_stream_resumes_with_late_files(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    copy_table(spark, small, tables, "borough_features")
    split_tables(spark, small, tables, "gps_trips", 4, first=2)
    SIG.streaming_driver_idle_gaps(spark, tables, out_dir=out).collect()
    df = spark.read.parquet(f"{small}/gps_trips.parquet")
    for chunk in df.randomSplit([1.0] * 4, seed=11)[2:]:
        chunk.coalesce(1).write.mode("append").parquet(f"{tables}/gps_trips.parquet")
    resumed = SIG.streaming_driver_idle_gaps(spark, tables, out_dir=out)
    assert rows_of(resumed.collect()) == rows_of(GR.driver_idle_gaps(spark, tables).collect())


def test_long_running_stream_with_processing_time_trigger(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    split_tables(spark, small, tables, "green_trips", 2)
    query = ST.start_hourly_pickups(spark, tables, out, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(ST.hourly_pickups_result(spark, out).collect()) == rows_of(
        TR.hourly_pickups(spark, tables).collect())


def test_idle_gaps_stream_with_state_eviction(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    copy_table(spark, small, tables, "borough_features")
    split_tables(spark, small, tables, "gps_trips", 3)
    # A bound longer than the data's span: every trip counts, and days are evicted as the watermark passes.
    SIG.run_to_end(SIG.start_driver_idle_gaps(spark, tables, out, lateness="100000 days"))
    got = SIG.driver_idle_gaps_result(spark, out)
    assert rows_of(got.collect()) == rows_of(GR.driver_idle_gaps(spark, tables).collect())


def test_idle_gaps_log_compaction_keeps_the_result(spark, small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    copy_table(spark, small, tables, "borough_features")
    split_tables(spark, small, tables, "gps_trips", 4, first=2)
    SIG.streaming_driver_idle_gaps(spark, tables, out_dir=out).collect()
    assert SIG.compact_driver_idle_gaps(spark, out) is not None
    df = spark.read.parquet(f"{small}/gps_trips.parquet")
    for chunk in df.randomSplit([1.0] * 4, seed=11)[2:]:
        chunk.coalesce(1).write.mode("append").parquet(f"{tables}/gps_trips.parquet")
    resumed = SIG.streaming_driver_idle_gaps(spark, tables, out_dir=out)
    assert rows_of(resumed.collect()) == rows_of(GR.driver_idle_gaps(spark, tables).collect())


def test_a_short_day_takes_few_calls():
    day = pd.DataFrame({"license": ["a"], "pickup_s": [5], "dropoff_s": [9], "dropoff_x": [1.0], "dropoff_y": [2.0], "borough": ["x"]})
    state = SimpleNamespace(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: None, update=lambda value: None)
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        found = list(SIG._day_update(("La", 0), iter([day]), state))
    finally:
        sys.setprofile(None)
    assert [r for f in found for r in f.values.tolist()] == [["La", 0, "day", "a", None, None, 5, 9, "x"]]
    assert len(calls) < 2000


def test_a_driver_day_reaches_its_state_as_one_column(spark):
    trips = spark.createDataFrame(
        [(None, 86400 * 3 + 5, 86400 * 3 + 9, 1.0, 2.0, "x"), ("N", 7, 8, 1.5, 2.5, "NA")],
        "license string, pickup_s long, dropoff_s long, dropoff_x double, dropoff_y double, borough string").withColumns(
        {"pickup_ts": F.timestamp_seconds("pickup_s"), "dropoff_ts": F.timestamp_seconds("dropoff_s")}).drop("pickup_s", "dropoff_s")
    days = SIG._driver_days(trips)
    assert days.columns == ["_driver", "_bucket", "trip"]
    assert [(d, b, tuple(t)) for d, b, t in days.collect()] == [
        ("N", 3, (None, 86400 * 3 + 5, 86400 * 3 + 9, 1.0, 2.0, "x")), ("LN", 0, ("N", 7, 8, 1.5, 2.5, "NA"))]


@pytest.mark.parametrize("lateness", [None, "100000 days"])
def test_idle_gaps_stream_over_null_licences_and_repeated_rows(spark, small, tmp_path, lateness):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    copy_table(spark, small, tables, "borough_features")
    # made-up trips: hour of pickup and dropoff of each
    trips = [(None, 1, 2), (None, 5, 6), ("a", 1, 2), ("a", 1, 2), ("a", 30, 31), ("N", 3, 4), ("", 3, 4), ("", 2, 4)]
    at = [str(datetime(2013, 1, 1) + timedelta(hours=h)) for h in range(32)]
    rows = [{"hack_license": who, "pickup_datetime": at[a], "dropoff_datetime": at[b]} for who, a, b in trips]
    raw = spark.createDataFrame(rows, "hack_license string, pickup_datetime string, dropoff_datetime string").withColumns(
        {f"{end}_{side}": F.lit("1.5") for end in ("pickup", "dropoff") for side in ("longitude", "latitude")})
    for part in (raw.where("pickup_datetime >= '2013-01-01 03'"), raw.where("pickup_datetime < '2013-01-01 03'")):
        part.coalesce(1).write.mode("append").parquet(f"{tables}/gps_trips.parquet")
        SIG.run_to_end(SIG.start_driver_idle_gaps(spark, tables, out, lateness=lateness))
    hour = 3600
    assert rows_of(SIG.driver_idle_gaps_result(spark, out).collect()) == rows_of(
        [(None, "NA", 3 * hour), ("a", "NA", -hour), ("a", "NA", 28 * hour), ("", "NA", -hour)])
