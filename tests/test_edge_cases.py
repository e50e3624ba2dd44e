"""Hand-built rows that pin the semantics of the operators."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.time import duration_seconds
from tripscope.operators import cleaning as CL
from tripscope.operators import enrich as E
from tripscope.operators import flow as FL
from tripscope.operators import rollups as R
from tripscope.operators import sessions as SE
from tripscope.sources import gps as G
from tripscope.sources import sinks as SK
from tripscope.sources import trips as TRP

UTC = timezone.utc
TRIP_DDL = ("pickup_ts timestamp, dropoff_ts timestamp, pickup_zone int, dropoff_zone int, "
            "passenger_count int, fare_amount double, tip_amount double, total_amount double")


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def utc(value: datetime) -> datetime:
    """A collected timestamp (naive, in the Python process zone) as a UTC instant."""
    return value.astimezone(UTC)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_DDL)


def trip(p, d, pz=1, dz=2, pc=1, fare=10.0, tip=0.0, total=10.0):
    """A made-up trip row for the test."""
    return (ts(p), ts(d), pz, dz, pc, fare, tip, total)


def test_null_fare_not_counted_but_feeds_other_metrics(spark):
    df = trips(spark, [trip("2020-02-01 08:00:00", "2020-02-01 08:10:00", pc=1, fare=10.0),
                       trip("2020-02-01 08:20:00", "2020-02-01 08:30:00", pc=2, fare=None)])
    row = R.hourly(df, "pickup").first()
    assert row.trip_count == 1 and row.passenger_count == 3


def test_daily_duration_mean_of_hourly_means_and_weighted(spark):
    df = trips(spark, [trip("2020-02-01 08:00:00", "2020-02-01 08:10:00")]
               + [trip("2020-02-01 09:00:00", "2020-02-01 09:20:00")] * 3)
    hourly = R.hourly_partials(df, "pickup")
    assert R.daily(hourly, "pickup").first().avg_duration == 900
    assert R.daily(hourly, "pickup", weighted=True).first().avg_duration == 1050


def test_cutoff_is_strict(spark):
    df = trips(spark, [trip("2020-01-01 00:00:00", "2020-01-01 00:10:00"),
                       trip("2020-01-01 00:00:01", "2020-01-01 00:10:00")])
    kept = E.filter_after(df).collect()
    assert [utc(r.pickup_ts) for r in kept] == [ts("2020-01-01 00:00:01")]


def test_bands_by_pickup_hour_inclusive(spark):
    df = trips(spark, [trip("2020-02-01 05:59:59", "2020-02-01 06:30:00"),
                       trip("2020-02-01 06:00:00", "2020-02-01 11:00:00"),
                       trip("2020-02-01 09:59:59", "2020-02-01 10:30:00"),
                       trip("2020-02-01 10:00:00", "2020-02-01 10:30:00")])
    banded = E.with_bands(df).collect()
    assert sorted(utc(r.pickup_ts) for r in banded) == [ts("2020-02-01 06:00:00"), ts("2020-02-01 09:59:59")]
    assert {r.band for r in banded} == {"morning"}


def test_band_net_fare_is_pickup_minus_dropoff(spark):
    df = trips(spark, [trip("2020-02-01 07:00:00", "2020-02-01 07:10:00", pz=5, dz=6, fare=30.0),
                       trip("2020-02-01 07:00:00", "2020-02-01 07:10:00", pz=6, dz=5, fare=10.0)])
    rows = {r.zone_id: r for r in FL.band_net_flow(df).collect()}
    assert rows[5].net_fare_amount == 20.0 and rows[6].net_fare_amount == -20.0


def test_one_sided_zone_and_all_null_passengers(spark):
    df = trips(spark, [trip("2020-02-01 07:00:00", "2020-02-01 07:10:00", pz=1, dz=2, pc=None)])
    rows = {r.zone_id: r for r in FL.zone_net_flow(df).collect()}
    assert rows[1].pickup_passenger_count is None and rows[1].dropoff_trip_count is None
    assert rows[1].net_trip_count is None and rows[2].pickup_trip_count is None


def test_money_is_exact_to_the_cent(spark):
    df = trips(spark, [trip("2020-02-01 07:00:00", "2020-02-01 07:10:00", fare=0.1),
                       trip("2020-02-01 07:05:00", "2020-02-01 07:10:00", fare=0.2)])
    assert R.by_zone(df).first().fare_amount == 0.3


def test_duration_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = trips(spark, [trip("2020-03-08 06:50:00", "2020-03-08 08:10:00")])
        assert df.select(duration_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))).first()[0] == 4800
        parts = E.add_time_parts(df).first()
        assert parts.pick_hour == 6 and str(parts.pick_date) == "2020-03-08"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


# Made up for the test: one well-formed GPS row, varied field by field below.
GPS_ROW = dict(medallion="M", hack_license="D1", vendor_id="V", rate_code="1", store_and_fwd_flag=None,
               pickup_datetime="2013-01-07 08:05:00", dropoff_datetime="2013-01-07 08:15:00",
               passenger_count="1", trip_time_in_secs="600", trip_distance="1.0",
               pickup_longitude="-73.9", pickup_latitude="40.7",
               dropoff_longitude="-73.95", dropoff_latitude="40.75")


def gps(spark, changes):
    rows = [{**GPS_ROW, **c} for c in changes]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in G.RAW_COLUMNS])
    return spark.createDataFrame([tuple(r[c] for c in G.RAW_COLUMNS) for r in rows], schema)


def test_missing_and_malformed_fields_differ(spark):
    raw = gps(spark, [{"pickup_longitude": None},
                      {"pickup_longitude": "abc"},
                      {"pickup_datetime": "2013-02-30 08:00:00"},
                      {"dropoff_datetime": "2013-1-7 8:05:00"},
                      {"dropoff_latitude": " 40.5 "},
                      {"pickup_latitude": "1e400x"},
                      {"pickup_datetime": "2013-01-07 24:00:00"},
                      {"pickup_datetime": None}])
    good = G.parse_gps_trips(raw).collect()
    bad = {r.error for r in G.quarantine_gps_rows(raw).collect()}
    assert len(good) == 3 and len(good) + 5 == raw.count()
    assert bad == {"pickup_longitude", "pickup_datetime", "dropoff_datetime", "pickup_latitude"}
    assert sorted(r.pickup_x for r in good)[-1] == 0.0
    assert any(r.dropoff_y == 40.5 for r in good)
    assert any(utc(r.pickup_ts).timestamp() == 0 for r in good)


def test_first_failing_field_is_reported(spark):
    raw = gps(spark, [{"dropoff_latitude": "n/a", "pickup_datetime": "2013-01-07T08:05:00"}])
    assert G.quarantine_gps_rows(raw).first().error == "pickup_datetime"


@pytest.mark.parametrize("seconds,hours,kept", [(-3600, -1, False), (-3599, 0, True),
                                                 (14399, 3, True), (14400, 4, False)])
def test_whole_hours_truncate_toward_zero(spark, seconds, hours, kept):
    start = ts("2013-01-07 08:00:00")
    df = spark.createDataFrame([(start, datetime.fromtimestamp(start.timestamp() + seconds, UTC))],
                               "pickup_ts timestamp, dropoff_ts timestamp")
    assert CL.duration_histogram(df).first().hours == hours
    assert (CL.filter_valid_duration(df).count() == 1) == kept


def test_idle_gaps_keep_negative_and_stats_drop_them(spark):
    df = spark.createDataFrame([
        ("D", ts("2013-01-07 08:00:00"), ts("2013-01-07 08:10:00"), "A"),
        ("D", ts("2013-01-07 08:20:00"), ts("2013-01-07 08:40:00"), "A"),
        ("D", ts("2013-01-07 08:35:00"), ts("2013-01-07 08:50:00"), "A"),
    ], "license string, pickup_ts timestamp, dropoff_ts timestamp, borough string") \
        .withColumns({"dropoff_x": F.lit(1.0), "dropoff_y": F.lit(1.0)})
    gaps = SE.driver_gaps(df)
    assert sorted(r.seconds for r in gaps.collect()) == [-300, 600]
    stats = SE.idle_stats(gaps).first()
    assert stats.mean_seconds == 600 and stats.stddev_seconds is None


def test_gaps_bridge_bucket_edges_and_null_licences(spark):
    rows = [(None, ts("2013-01-07 23:50:00"), ts("2013-01-07 23:55:00")),
            (None, ts("2013-01-09 00:10:00"), ts("2013-01-09 00:20:00")),
            ("X", ts("2013-01-07 23:00:00"), ts("2013-01-07 23:30:00")),
            ("X", ts("2013-01-08 01:00:00"), ts("2013-01-08 01:30:00"))]
    df = spark.createDataFrame(rows, "license string, pickup_ts timestamp, dropoff_ts timestamp") \
        .withColumns({"dropoff_x": F.lit(1.0), "dropoff_y": F.lit(1.0)})
    got = sorted((r.license or "", r.seconds) for r in SE.driver_gaps(df).collect())
    assert got == [("", 87300), ("X", 5400)]
    seq = sorted((r.license or "", r.trip_seq) for r in SE.driver_sequence(
        df.withColumns({"pickup_x": F.lit(0.0), "pickup_y": F.lit(0.0)})).collect())
    assert seq == [("", 1), ("", 2), ("X", 1), ("X", 2)]


def test_other_layout_is_rejected(spark, small):
    yellow = spark.read.parquet(f"{small}/yellow_trips.parquet")
    with pytest.raises(TRP.LayoutError):
        TRP.green_from(yellow)
    green = spark.read.parquet(f"{small}/green_trips.parquet")
    with pytest.raises(TRP.LayoutError):
        TRP.yellow_from(green)


def test_csv_header_mismatch_is_rejected(spark, tmp_path, small):
    yellow = spark.read.parquet(f"{small}/yellow_trips.parquet").limit(5)
    yellow.write.option("header", True).csv(str(tmp_path / "y"))
    with pytest.raises(Exception):
        TRP.read_green_trips_csv(spark, str(tmp_path / "y")).collect()


def test_cells_skip_nulls_and_scan_restores_them(spark):
    df = spark.createDataFrame([(1, 5, None, 2.5)], "k int, a bigint, b bigint, c double")
    cells = SK.to_cells(df, "k")
    assert sorted(r.qualifier for r in cells.collect()) == ["a", "c"]
    back = SK.scan_cells(cells, df.schema, "k").first()
    assert back.asDict() == {"k": 1, "a": 5, "b": None, "c": 2.5}


def test_cell_upsert_replaces_instead_of_duplicating(spark, tmp_path):
    store = str(tmp_path / "cells")
    first = spark.createDataFrame([("1", "cf", "a", "x"), ("1", "cf", "b", "y")], SK.CELL_SCHEMA)
    SK.upsert_cells(store, first, spark)
    again = SK.upsert_cells(store, spark.createDataFrame([("1", "cf", "a", "z")], SK.CELL_SCHEMA), spark)
    assert sorted((r.qualifier, r.value) for r in again.collect()) == [("a", "z"), ("b", "y")]


def test_csv_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 2.5), (2, 3, None)], "a bigint, b bigint, c double")
    SK.write_report_csv(df, str(tmp_path / "r"), single_file=True)
    back = SK.read_report_csv(spark, str(tmp_path / "r"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        SK.write_report_csv(df, str(tmp_path / "r"))


def test_staging_rerun_does_not_double_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-03")], "v int, d string") \
        .withColumn("pick_date", F.col("d").cast("date")).drop("d")
    out = str(tmp_path / "stage")
    SK.stage_parquet(df.where("v < 3"), out)
    SK.stage_parquet(df.where("v < 3"), out)
    again = SK.stage_parquet(df.where("v > 1"), out)
    assert sorted(r.v for r in again.collect()) == [1, 2, 3]


def test_write_once_skips_replays_and_ignores_unfinished_attempts(spark, tmp_path):
    from tripscope.sources import attempts as A
    store = str(tmp_path / "log")
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    # An attempt stopped before it finished: files present, no _SUCCESS marker.
    rows.write.parquet(f"{store}/batch=0/attempt=stopped")
    (tmp_path / "log" / "batch=0" / "attempt=stopped" / "_SUCCESS").unlink()
    assert A.finished(spark, store, "batch") == {}
    assert A.write_once(rows, store, "batch", 0) is True
    assert A.write_once(rows, store, "batch", 0) is False
    empty = spark.createDataFrame([], rows.schema)
    assert [tuple(r) for r in A.read_finished(spark, store, "batch", empty).collect()] == [(1, "a", 0)]
    assert (tmp_path / "log" / "batch=0" / "attempt=stopped").exists()


def test_quantile_classes_share_ties_and_keep_nulls(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 1, 5, 9, 9, None])], "zone_id int, v long")
    got = {r.zone_id: r["class"] for r in FL.zone_quantile_classes(df, "v", k=5).collect()}
    assert got[0] == got[1] == got[2] == got[3] and got[5] == got[6] and got[7] is None
    assert got[0] < got[4] <= got[5] <= 5 and min(v for v in got.values() if v) >= 1


def test_intensity_of_constant_and_null_values(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (3, None)], "zone_id int, v long")
    assert {r.zone_id: r.intensity for r in FL.zone_intensity(df, "v").collect()} == {1: None, 2: None, 3: None}
    df = spark.createDataFrame([(1, -2), (2, 0), (3, 6)], "zone_id int, v long")
    assert {r.zone_id: r.intensity for r in FL.zone_intensity(df, "v").collect()} == {1: 0.0, 2: 0.25, 3: 1.0}


def test_daily_job_rejects_an_export_in_another_layout(spark, small, tmp_path):
    from tripscope.plans import jobs as JB
    tables = tmp_path / "tables"
    spark.read.parquet(f"{small}/yellow_trips.parquet").write.parquet(str(tables / "green_trips.parquet"))
    with pytest.raises(TRP.LayoutError):
        JB.daily_trip_report(spark, str(tables), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_trailing_newline_is_malformed(spark):
    from tripscope.functions.parsing import strict_double, strict_utc_timestamp
    rows = spark.createDataFrame([("2013-01-01 10:00:00\n", "1.5\n"), ("2013-01-01 10:00:00", "1.5 ")], "t string, x string")
    got = rows.select(strict_utc_timestamp(F.col("t")).isNull().alias("t"), strict_double(F.col("x")).isNull().alias("x")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_staging_writes_few_files_for_a_date(spark, tmp_path):
    df = spark.range(0, 16000, numPartitions=16).select(
        "id", F.expr("date_add(date'2020-01-01', cast(id % 31 as int))").alias("pick_date"))
    SK.stage_parquet(df, str(tmp_path / "stage"))
    assert len(list((tmp_path / "stage").glob("*/*.parquet"))) <= 40
