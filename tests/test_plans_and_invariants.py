"""Plan shape and invariants: filters reach the scan, the trip path has no
Python evaluation, grid joins have no Cartesian product, totals agree
across rollups, and neither partitioning nor grid size changes a result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tripscope.operators import sessions as SE
from tripscope.operators import spatial as SP
from tripscope.plans import gps_reports as GR
from tripscope.plans import spatial_reports as SPR
from tripscope.plans import time_reports as TR
from tripscope.plans import zone_reports as ZR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [TR.hourly_pickups, TR.daily_pickups, ZR.zone_net_flow, ZR.band_net_flow,
                                 TR.fleet_daily_pickups])
def test_trip_reports_push_the_cutoff_and_stay_in_the_jvm(spark, small, job):
    text = job(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(lpep_pickup_datetime" in text or "GreaterThan(tpep_pickup_datetime" in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_grid_joins_have_no_cartesian_product(spark, small):
    for df in (SPR.zone_adjacency(spark, small), SPR.zone_borough_distance(spark, small),
               GR.dropoff_borough_lookup(spark, small)):
        text = plan(df)
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_additive_totals_agree_across_rollups(spark, small):
    cols = ["trip_count", "passenger_count", "fare_amount", "tip_amount", "total_amount"]

    def totals(df):
        row = df.agg(*[F.sum(c).alias(c) for c in cols]).first()
        return [round(row[c], 2) if isinstance(row[c], float) else row[c] for c in cols]

    reference = totals(TR.hourly_pickups(spark, small))
    for df in (TR.daily_pickups(spark, small), TR.hour_profile_pickups(spark, small),
               TR.hourly_dropoffs(spark, small), TR.daily_dropoffs(spark, small),
               ZR.zone_pickups(spark, small), ZR.zone_dropoffs(spark, small)):
        assert totals(df) == reference
    flow = ZR.zone_net_flow(spark, small)
    for side in ("pickup_", "dropoff_"):
        assert totals(flow.select(*[F.col(side + c).alias(c) for c in cols])) == reference


def test_point_location_does_not_depend_on_cell_size(spark, small):
    trips = GR.parsed(spark, small).select("dropoff_x", "dropoff_y")
    boroughs = GR.ranked_boroughs(spark, small)
    results = [rows_of(SP.locate_points(trips, "dropoff_x", "dropoff_y", boroughs, F.col("borough"),
                                        cell=c).collect()) for c in (0.003, 0.01, 0.2)]
    assert results[0] == results[1] == results[2]


def test_shape_pairs_do_not_depend_on_cell_size(spark, small):
    zones, boroughs = SPR._zones(spark, small), SPR._boroughs(spark, small)
    found = []
    for cell in (0.005, 0.02, 0.5):
        pairs = SP.candidate_pairs(zones, boroughs, cell=cell).select("a_feature_no", "b_feature_no").collect()
        assert len(pairs) == len(set(pairs))
        found.append(sorted(pairs))
    assert found[0] == found[1] == found[2]


def test_driver_windows_do_not_depend_on_bucket_or_partitioning(spark, small):
    trips = GR.cleaned(spark, small)
    base = rows_of(SE.driver_gaps(trips).select("license", "seconds").collect())
    for bucket, parts in ((3600, 3), (7 * 86400, 1), (86400, 11)):
        got = SE.driver_gaps(trips.repartition(parts), bucket_seconds=bucket).select("license", "seconds")
        assert rows_of(got.collect()) == base
    seq = SE.driver_sequence(trips, bucket_seconds=3600).select("license", "trip_seq", "pickup_ts")
    assert rows_of(seq.collect()) == rows_of(SE.driver_sequence(trips).select(
        "license", "trip_seq", "pickup_ts").collect())
