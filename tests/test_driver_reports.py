"""Driver reports against a brute-force pandas computation: trips cleaned
by the same filters, dropoff boroughs found by testing every borough shape
in priority order with the numpy point test."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tripscope.functions import planar
from tripscope.operators import cleaning as CL
from tripscope.operators import spatial as SP
from tripscope.plans import gps_reports as GR


def label(spark, folder, xs, ys) -> np.ndarray:
    layers = (GR.ranked_boroughs(spark, folder).withColumn("edges", SP._flat_edges(F.col("geometry")))
              .orderBy("priority").select("borough", "edges").collect())
    out = np.array(["NA"] * len(xs), dtype=object)
    for row in reversed(layers):
        out[planar.locate(xs, ys, planar.as_edges(row.edges)) == planar.INSIDE] = row.borough
    return out


def trips_frame(spark, folder, df) -> pd.DataFrame:
    pdf = df.select("license", F.unix_seconds("pickup_ts").alias("p"), F.unix_seconds("dropoff_ts").alias("d"),
                    "dropoff_x", "dropoff_y").toPandas()
    pdf["borough"] = label(spark, folder, pdf["dropoff_x"].to_numpy(), pdf["dropoff_y"].to_numpy())
    return pdf


def brute_gaps(spark, folder) -> pd.DataFrame:
    pdf = trips_frame(spark, folder, GR.cleaned(spark, folder))
    pdf["driver"] = pdf["license"].fillna("")
    pdf["is_null"] = pdf["license"].isna()
    pdf = pdf.sort_values(["is_null", "driver", "p", "d", "dropoff_x", "dropoff_y"], kind="mergesort")
    out = []
    for _, g in pdf.groupby(["is_null", "driver"], sort=False):
        p, d, b = g["p"].to_numpy(), g["d"].to_numpy(), g["borough"].to_numpy()
        lic = g["license"].iloc[0]
        out += [(None if pd.isna(lic) else lic, b[i], int(p[i + 1] - d[i])) for i in range(len(g) - 1)]
    return pd.DataFrame(out, columns=["license", "borough", "seconds"])


def as_rows(df: pd.DataFrame):
    return sorted(tuple("" if v is None else v for v in row) for row in df.astype(object).where(df.notna(), None)
                  .to_numpy().tolist())


def test_idle_gaps_and_report_match_brute_force(spark, small):
    expected = brute_gaps(spark, small)
    got = GR.driver_idle_gaps(spark, small).toPandas()
    assert as_rows(got) == as_rows(expected)
    report = {r.borough: r for r in GR.driver_idle_report(spark, small).collect()}
    positive = expected[expected.seconds > 0].groupby("borough")["seconds"]
    assert set(report) == set(positive.groups)
    for borough, values in positive:
        r = report[borough]
        assert math.isclose(r.mean_seconds, values.mean(), rel_tol=1e-12)
        if len(values) > 1:
            assert math.isclose(r.stddev_seconds, values.std(ddof=1), rel_tol=1e-9)
        else:
            assert r.stddev_seconds is None


def test_borough_counts_match_brute_force(spark, small):
    valid = CL.filter_valid_duration(GR.parsed(spark, small))
    stages = {"after_duration": valid, "after_nonzero": CL.filter_nonzero_coords(valid)}
    got = {(r.stage, r.borough): r.trips for r in GR.borough_dropoff_counts(spark, small).collect()}
    expected = {}
    for stage, df in stages.items():
        for borough, n in trips_frame(spark, small, df)["borough"].value_counts().items():
            expected[(stage, borough)] = int(n)
    assert got == expected
