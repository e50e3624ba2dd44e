"""Each report against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from tripscope.plans import gps_reports as GR
from tripscope.plans import time_reports as TR
from tripscope.plans import zone_reports as ZR


@pytest.mark.parametrize("job,sql", [
    (ZR.zone_net_flow, ZR.ZONE_NET_FLOW_SQL),
    (TR.daily_pickups, TR.DAILY_PICKUPS_SQL),
    (GR.driver_trip_sequence, GR.DRIVER_TRIP_SEQUENCE_SQL),
    (GR.parse_gps_trips, GR.PARSE_GPS_TRIPS_SQL),
], ids=["zone_net_flow", "daily_pickups", "driver_trip_sequence", "parse_gps_trips"])
def test_matches_sql_medium(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)


def test_quarantine_matches_sql(spark, small):
    assert_matches_sql(GR.quarantine_gps_rows(spark, small), small, GR.QUARANTINE_GPS_ROWS_SQL)
