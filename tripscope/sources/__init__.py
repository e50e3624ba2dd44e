"""Readers and writers: trip exports, the zone lookup, the GPS feed, GeoJSON
features, CSV reports, date-partitioned Parquet staging, the wide-column
cell table and write-once output folders."""
