"""Checks of the trip exports against their data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.time import utc_date

#: Rules on coded columns: the column, and the codes that the data dictionary knows.
CODES = {
    "vendor": ("vendorid", ["1", "2"]),
    "store_flag": ("store_and_fwd_flag", ["Y", "N"]),
    "rate_code": ("ratecodeid", [1, 2, 3, 4, 5, 6]),
    "payment_type": ("payment_type", [1, 2, 3, 4, 5, 6]),
    "trip_type": ("trip_type", [1, 2]),
}
#: Rules that hold for one fleet only.
ONLY = {"trip_type": "green"}
YEARS, LAST_MONTH = (2019, 2020), 6


def dealt(trips: DataFrame) -> DataFrame:
    """The trips with equal rows in one partition.

    Whole rows are compared after this: a table of all distinct rows of a file
    part would take many times its size, as files are compressed.
    """
    return trips.repartition("pickup_zone", "dropoff_zone", "pickup_ts", "dropoff_ts")


def broken_rules(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of canonical trips with ``fleet`` that break a rule, each with ``rules``, the names of all that it breaks.

    Of a fleet's rows that are equal in every column, one is the trip and the
    others break the rule ``repeat``.  Equal rows meet as a count, so that very
    many of them don't burden one task before they are written.
    """
    known = zones.select("zone_id").where("zone_id is not null").distinct()
    rows = dealt(trips).groupBy(*trips.columns).agg(F.count("*").alias("_copies"))
    for end in ("pickup", "dropoff"):
        rows = rows.join(known.select(F.col("zone_id").alias(f"{end}_zone"), F.lit(True).alias(f"_{end}_known")), f"{end}_zone", "left")
    day = utc_date(F.col("pickup_ts"))
    broken: dict[str, Column] = {name: ~F.col(column).isin(codes) for name, (column, codes) in CODES.items()}
    for name, fleet in ONLY.items():
        broken[name] &= F.col("fleet") == fleet
    broken |= {"zone": F.col("_pickup_known").isNull() | F.col("_dropoff_known").isNull(),
               "period": ~(F.year(day).isin(*YEARS) & (F.month(day) <= LAST_MONTH)),
               "time_order": F.col("dropoff_ts") < F.col("pickup_ts")}
    names = F.array_compact(F.array(*(F.when(broken[n], F.lit(n)) for n in broken)))
    rows = rows.withColumn("_names", names).where((F.size("_names") > 0) | (F.col("_copies") > 1))
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    rules = F.when(F.col("_copy") > 1, F.array_append("_names", F.lit("repeat"))).otherwise(F.col("_names"))
    return rows.select(*trips.columns, rules.alias("rules")).where(F.size("rules") > 0)


def audit_counts(trips: DataFrame, broken: DataFrame) -> DataFrame:
    """Per fleet, month and rule: rows checked, rows that break the rule (from ``broken``), and rows whose code is missing."""
    month = F.trunc(utc_date(F.col("pickup_ts")), "month").alias("month")
    rules = [*CODES, "zone", "period", "time_order", "repeat"]
    months = trips.groupBy("fleet", month).agg(
        F.count("*").alias("checked"), *(F.count_if(F.col(column).isNull()).alias(name) for name, (column, _) in CODES.items()))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), (F.col(r) if r in CODES else F.lit(0).cast("long")).alias("missing")) for r in rules)))
    table = months.select("fleet", "month", "checked", each.alias("r")).select("fleet", "month", "checked", "r.*")
    for name, fleet in ONLY.items():
        table = table.where((F.col("rule") != name) | (F.col("fleet") == fleet))
    counts = broken.select(F.col("fleet").alias("_fleet"), month.alias("_month"), F.explode("rules").alias("_rule")).groupBy("_fleet", "_month", "_rule").agg(F.count("*").alias("_broken"))
    same = F.col("month").eqNullSafe(F.col("_month")) & (F.col("fleet") == F.col("_fleet")) & (F.col("rule") == F.col("_rule"))
    return table.join(counts, same, "left").select(
        "fleet", "month", "rule", "checked", F.coalesce("_broken", F.lit(0)).cast("long").alias("broken"), "missing")
