"""Run one job from the command line.

    python -m dwellstat refresh_all_indicators /data/landed --master local[8]
    python -m dwellstat median_home_value /data/landed --output /data/out/median_home_value --format csv

    python -m dwellstat export /data/published --output /data/csv

Without ``--output`` the first rows are shown. ``--list`` names every job.
``export`` writes every table published under a folder as a CSV file.
"""

from __future__ import annotations

import argparse
import inspect

from dwellstat.plans import jobs


def available_jobs() -> dict:
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"] and len(params) == 2:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dwellstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. refresh_all_indicators")
    parser.add_argument("folder", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--output", default=None, help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    refresh = parser.add_argument_group("refresh", "the job 'refresh' updates the tables under a lasting folder")
    refresh.add_argument("--publish-root", help="folder of the published tables; each run builds on what it finds there")
    refresh.add_argument("--vintages", type=int, nargs="+", help="release years; all landed ones by default")
    refresh.add_argument("--state", help="two-digit state code")
    refresh.add_argument("--county", help="three-digit county code")
    refresh.add_argument("--places", nargs="+", help="first words of the names of places to follow; all by default")
    refresh.add_argument("--publish", action="store_true", help="publish the tables; without it they are only counted")
    args = parser.parse_args(argv)
    known = available_jobs() | {"refresh": None, "export": None}
    if args.list or not args.job:
        for name in sorted(known):
            print(name)
        return
    if args.job not in known or not args.folder:
        parser.error(f"need a known job and a folder; jobs: {', '.join(sorted(known))}")

    from pyspark.sql import SparkSession

    from dwellstat.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.appName("dwellstat").getOrCreate()
    if args.job == "refresh":
        if args.publish and not args.publish_root:
            parser.error("refresh --publish needs --publish-root")
        result = jobs.refresh_dashboard(spark, args.folder, args.publish_root, args.vintages, args.state, args.county,
                                        args.places, dry_run=not args.publish)
    elif args.job == "export":
        if not args.output:
            parser.error("export needs --output")
        print(*jobs.export_published(spark, args.folder, args.output), sep="\n")
        return
    else:
        result = known[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
