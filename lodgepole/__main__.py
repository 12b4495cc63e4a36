"""Command line: run the refresh or any job.

    python -m lodgepole refresh SOURCE_DIR SCHEMA
    python -m lodgepole run JOB SOURCE_DIR [--out PATH] [--show N]
    python -m lodgepole list

On a cluster, submit this module with spark-submit (the package on the Python path, for
example through --py-files); master, resources and the warehouse come from the submit.

`run` writes the job's result as Parquet to --out, or prints its first rows with --show.
"""

from __future__ import annotations

import argparse
import inspect

from lodgepole.plans import jobs
from lodgepole.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job taking (spark, source_dir) and returning a DataFrame, by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the refresh, a job, or the job list."""
    parser = argparse.ArgumentParser(prog="lodgepole")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="publish the seven layer tables into a schema")
    ref.add_argument("source_dir")
    ref.add_argument("schema")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return

    from lodgepole.session import get_session

    spark = get_session()
    if args.command == "refresh":
        jobs.full_refresh(spark, args.source_dir, args.schema).show(truncate=False)
        return
    df = available_jobs()[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
