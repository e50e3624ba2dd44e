"""Run a report job from the command line.

    python -m tripscope JOB --tables DIR [--out DIR] [--master URL] [--show N]

JOB is one of the end-to-end jobs (which write their tables under --out) or
any report, whose result is written as Parquet to --out, or shown with
--show when --out is omitted.
"""

from __future__ import annotations

import argparse
import inspect

from tripscope.plans import borough_reports, gps_reports, jobs, shape_reports, spatial_reports
from tripscope.plans import time_reports, zone_reports
from tripscope.session import build_session
from tripscope.streaming import idle_gaps, reports

MODULES = (jobs, time_reports, zone_reports, borough_reports, gps_reports, shape_reports,
           spatial_reports, reports, idle_gaps)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            runs_to_end = not name.startswith(("_", "start_"))
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and runs_to_end:
                found.setdefault(name, fn)
    return found


def main() -> None:
    jobs_ = available()
    parser = argparse.ArgumentParser(prog="python -m tripscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs_))
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--out", help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", help="Spark master URL; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    args = parser.parse_args()
    spark = build_session(args.master)
    fn = jobs_[args.job]
    takes_out = "out_dir" in inspect.signature(fn).parameters
    if takes_out and args.out:
        result = fn(spark, args.tables, out_dir=args.out)
    else:
        result = fn(spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
