"""Command line: run the standard jobs against table folders.

    python -m cohortlab report  --tables DIR --out DIR       write every report result as CSV
    python -m cohortlab load    --sheet DIR  --store DIR     validate and load a count sheet
    python -m cohortlab ensure  --sheet DIR  --store DIR     load only if no populated version
    python -m cohortlab quality --sheet DIR                  print the violation report
    python -m cohortlab export  --tables DIR --out DIR       analysis table partitioned by project
    python -m cohortlab query NAME --tables DIR [--out DIR]  write one job's result as Parquet

`--master` sets the Spark master (for local runs); on a cluster, submit with
spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import sys

from cohortlab.plans import loading, merging, report_job, sheet_jobs, stream_jobs, trial_report
from cohortlab.session import build_session
from cohortlab.sources.store import VersionedStore
from cohortlab.sources.tables import read_count_sheet

JOB_MODULES = (trial_report, sheet_jobs, merging, stream_jobs)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("report")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    for name in ("load", "ensure"):
        p = sub.add_parser(name)
        p.add_argument("--sheet", required=True)
        p.add_argument("--store", required=True)
    p = sub.add_parser("quality")
    p.add_argument("--sheet", required=True)
    p = sub.add_parser("export")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "report":
        report_job.run_report(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "load":
        store = VersionedStore(spark, args.store)
        try:
            version = loading.load_count_sheet(read_count_sheet(spark, args.sheet), store)
        except loading.LoadRefused as exc:
            print(exc, file=sys.stderr)
            return 2
        print(f"published {version}")
        loading.version_counts(spark, store).show(truncate=False)
    elif args.command == "ensure":
        store = VersionedStore(spark, args.store)
        try:
            loading.ensure_loaded(read_count_sheet(spark, args.sheet), store).show(truncate=False)
        except loading.LoadRefused as exc:
            print(exc, file=sys.stderr)
            return 2
    elif args.command == "quality":
        sheet_jobs.quality_report(spark, args.sheet).show(100, truncate=False)
    elif args.command == "export":
        report_job.export_by_project(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "query":
        df = _job(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
