"""Command line: run one query over a folder of raw tables and write its result.

    python -m taxlens list
    python -m taxlens analytic_base s3://bucket/audit/raw --out s3://bucket/audit/out/analytic_base
    python -m taxlens annual_audit_run /data/raw --show 20

Queries are the public functions of the job modules whose first two
parameters are (spark, root). Results are written as Parquet to a new
folder (``--out``; an existing folder is an error, never overwritten),
or shown (``--show``); the storing jobs also write their own tables below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from taxlens.jobs import annual, case_files, runs, scoring, streams, toll
from taxlens.session import build_session

MODULES = [annual, toll, scoring, runs, case_files, streams]


def catalog() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taxlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    queries = catalog()
    if args.query == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries or not args.root:
        parser.error("unknown query or missing root; try 'list'")
    spark = build_session(args.master, args.shuffle_partitions)
    df = queries[args.query](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
