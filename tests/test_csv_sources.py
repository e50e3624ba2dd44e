"""CSV inputs read to the same rows as the Parquet tables."""

from __future__ import annotations

import pytest

from conftest import rows_of
from tripscope.plans import jobs, time_reports
from tripscope.sources import gps as G
from tripscope.sources import trips as TRP


def to_csv(spark, small, name, target):
    (spark.read.parquet(f"{small}/{name}.parquet").write.option("header", True)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(target))


def test_trip_exports_from_csv(spark, small, tmp_path):
    for name, csv_reader, reader in (("green_trips", TRP.read_green_trips_csv, TRP.read_green_trips),
                                     ("yellow_trips", TRP.read_yellow_trips_csv, TRP.read_yellow_trips)):
        target = str(tmp_path / name)
        to_csv(spark, small, name, target)
        got = csv_reader(spark, target)
        assert got.columns == [n for n, _ in TRP.CANONICAL]
        assert rows_of(got.collect()) == rows_of(reader(spark, f"{small}/{name}.parquet").collect())


def test_zone_lookup_from_csv_keeps_placeholders(spark, small, tmp_path):
    target = str(tmp_path / "zones")
    to_csv(spark, small, "zone_lookup", target)
    got = TRP.read_zone_lookup_csv(spark, target).collect()
    assert rows_of(got) == rows_of(TRP.read_zone_lookup(spark, f"{small}/zone_lookup.parquet").collect())
    assert {"NA", "N/A", "Unknown"} <= {v for r in got for v in (r.zone, r.service_zone, r.borough)}


def test_gps_feed_from_csv(spark, small, tmp_path):
    target = str(tmp_path / "gps")
    raw = spark.read.parquet(f"{small}/gps_trips.parquet")
    # Empty strings and nulls are indistinguishable in CSV, so write nulls as an explicit marker.
    raw.write.option("header", True).option("nullValue", "\\N").csv(target)
    csv = spark.read.option("header", True).option("nullValue", "\\N").csv(target)
    assert rows_of(G.parse_gps_trips(csv).collect()) == rows_of(G.parse_gps_trips(raw).collect())
    assert G.read_gps_csv(spark, target).columns == G.RAW_COLUMNS


def test_reports_run_over_raw_exports(spark, small, tmp_path):
    to_csv(spark, small, "green_trips", str(tmp_path / "green_trips.csv"))
    got = jobs.daily_trip_report(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert rows_of(got.collect()) == rows_of(time_reports.daily_pickups(spark, small).collect())


def test_an_export_of_the_other_fleet_is_rejected(spark, small, tmp_path):
    to_csv(spark, small, "yellow_trips", str(tmp_path / "green_trips.csv"))
    with pytest.raises(Exception, match="(?i)header|column"):
        time_reports.daily_pickups(spark, str(tmp_path)).collect()
