"""tripscope: trip-record analytics on Spark.

The library turns city-cab trip exports, a raw GPS trip feed, a zone lookup
and GeoJSON zone and borough shapes into time, zone, flow, comparison,
driver-idle and spatial reports.  Every operator is a ``DataFrame ->
DataFrame`` function built from the public PySpark API, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.

Sub-packages:

* ``functions``  column expressions: metrics, UTC time parts, strict parsing,
  planar geometry.
* ``sources``    readers and writers: trip exports, zone lookup, GPS feed,
  GeoJSON features, CSV reports, Parquet staging, wide-column cells.
* ``operators``  filters, rollups, flow joins, comparisons, driver sessions,
  point location and spatial joins.
* ``plans``      end-to-end jobs over a folder of tables, one per report.
* ``streaming``  Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
