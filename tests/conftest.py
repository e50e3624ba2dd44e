"""Shared fixtures: one local Spark session (UTC, 8 shuffle partitions) and
DuckDB connections over the data set folders named by TEST_DATA_DIR."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["green_trips", "yellow_trips", "gps_trips", "zone_lookup", "zone_features", "borough_features"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]").appName("tripscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str):
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(res.fetchall())
