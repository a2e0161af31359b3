"""Run a named job from the command line.

    python -m tidemark JOB FOLDER [--out PATH] [--show N] [--set NAME=VALUE ...]

JOB is any function of ``tidemark.plans`` taking (spark, folder); FOLDER holds
the stored tables. The result is written as Parquet to PATH, or its first N
rows are shown. ``--set`` gives a parameter of the job, such as the ``base``
folder with which an ingest goes on where it stopped.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import (feed_jobs, ledger_jobs, log_jobs, replay_jobs, restart_jobs, station_jobs, stream_jobs,
                            table_jobs)

MODULES = [log_jobs, ledger_jobs, replay_jobs, feed_jobs, table_jobs, stream_jobs, restart_jobs,
           station_jobs]


def named_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = inspect.signature(fn).parameters
            complete = all(p.default is not p.empty for p in list(params.values())[2:])
            if fn.__module__ == mod.__name__ and complete and list(params)[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def parameters(job, given: list[str]) -> dict:
    """NAME=VALUE texts as arguments of ``job``; whole numbers where the default is one."""
    known, found = inspect.signature(job).parameters, {}
    for name, _, value in (text.partition("=") for text in given):
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        found[name] = int(value) if isinstance(known[name].default, int) else value
    return found


def main(argv=None) -> None:
    jobs = named_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run a named tidemark job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    given = parameters(jobs[args.job], args.set)
    spark = (SparkSession.builder.appName(f"tidemark-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs[args.job](spark, args.folder, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
