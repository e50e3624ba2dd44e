"""Locating the tables of one data set folder.

A data set folder holds one Parquet table per name (``green_trips``,
``yellow_trips``, ``gps_trips``, ``zone_lookup``, ``zone_features``,
``borough_features``), each either a file ``NAME.parquet`` or a folder of
part files with that name.  Where that is missing, the raw export may stand in its
place: headed CSV, as a file ``NAME.csv`` or a folder of that name.  Trips are
looked for last in the folder ``trip_exports``, which holds CSV files of both fleets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripscope.sources.attempts import hadoop_path


#: Folder of CSV exports of both fleets.
TRIP_EXPORTS = "trip_exports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def export_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The Parquet table, or the CSV export or folder of exports where only that exists."""
    table, export = table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv"
    mixed = [f"{tables_dir.rstrip('/')}/{TRIP_EXPORTS}"] if name in ("green_trips", "yellow_trips") else []
    for path in (table, export, *mixed):
        _, place, files = hadoop_path(spark, path)
        if files.exists(place):
            return path
    return table
