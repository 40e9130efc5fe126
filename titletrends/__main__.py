"""Run one job from the command line and write its result as Parquet.

    python -m titletrends weekly_keywords /data/tables /data/out/weekly \\
        --checkpoint-dir /shared/work --master local[8]

Without an output path the first rows are printed instead. ``--store-root`` names
the lasting store that a loading or keyword job works on. On a cluster, run
it through ``spark-submit`` and pass a shared ``--checkpoint-dir``.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import io_jobs, keyword_jobs, quality_jobs, record_jobs, report_jobs, store_jobs, stream_jobs
from .session import apply_job_conf, build_session

JOB_MODULES = [keyword_jobs, record_jobs, store_jobs, report_jobs, quality_jobs, io_jobs,
               stream_jobs]


def job_names() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, tables_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = job_names()
    parser = argparse.ArgumentParser(prog="titletrends", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--store-root", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {}
    if args.store_root:
        if "store_root" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} works on no store")
        options["store_root"] = args.store_root
    if args.master:
        spark = build_session(args.master, args.shuffle_partitions, checkpoint_dir=args.checkpoint_dir)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
        apply_job_conf(spark)
    result = job(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
