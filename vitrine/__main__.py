"""Command line: list the jobs, run one, or query a published warehouse.

    python -m vitrine list
    python -m vitrine run kpi_net_revenue /data/extracts --show 20
    python -m vitrine run refresh_warehouse /data/extracts \\
        --checkpoint-dir /shared/vitrine-work
    python -m vitrine run store_daily_performance /data/extracts --output /out/store_daily
    python -m vitrine query /shared/warehouse "SELECT count(*) FROM fact_store_sales"
"""

from __future__ import annotations

import argparse
import inspect
import sys

_HELPERS = {"warehouse", "flagship_country_code"}


def job_names() -> dict[str, str]:
    from vitrine import jobs
    found = {}
    for name, fn in vars(jobs).items():
        if (inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                and not name.startswith("_") and name not in _HELPERS):
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if len(params) >= 2 and not required:
                found[name] = (fn.__doc__ or "").strip().splitlines()[0]
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding one <table>.parquet per extract "
                                    "(the landing folder for stream jobs)")
    run.add_argument("--checkpoint-dir", help="shared folder for job outputs and checkpoints")
    query = sub.add_parser("query", help="run SQL over the live tables of a published warehouse")
    query.add_argument("root", help="folder that the warehouse was published under")
    query.add_argument("sql")
    for command in (run, query):
        command.add_argument("--output", help="write the result as Parquet here")
        command.add_argument("--show", type=int, default=20, help="rows to print when not writing")
        command.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    names = job_names()
    if args.command == "list":
        for name, doc in sorted(names.items()):
            print(f"{name:36s} {doc}")
        return 0
    if args.command == "run" and args.job not in names:
        print(f"unknown job {args.job!r}; see 'python -m vitrine list'", file=sys.stderr)
        return 2

    from vitrine import jobs
    from vitrine.session import create_session
    from vitrine.sources.sinks import read_query
    if args.command == "query":
        spark = create_session("vitrine-query", args.master)
        result = read_query(spark, args.root, args.sql)
    else:
        conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
        spark = create_session(f"vitrine-{args.job}", args.master, conf)
        if args.checkpoint_dir:
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
        result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
