"""DataFrame -> DataFrame operators: filters and enrichment, rollups, flow,
borough comparisons, GPS cleaning, driver sessions, point location and
spatial joins."""
