"""Command line: run one job over a landing zone and store or show its result.

    python -m rentlens gold_inflation_adjusted_rent /data/landing --out /data/answers/adjusted_rent
    python -m rentlens --list
"""

from __future__ import annotations

import argparse
import inspect

from rentlens import jobs


def job_names() -> list[str]:
    """Public job functions of :mod:`rentlens.jobs` taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing", nargs="?", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--out", help="store the result as Parquet here (replacing it); otherwise show rows")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.landing:
        parser.error("give a job from --list and a landing folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rentlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.landing)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
