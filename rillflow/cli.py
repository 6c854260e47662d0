"""Command-line runner: compute one query over a folder of input tables and write the result.

    python -m rillflow list
    python -m rillflow run three_way_join_net --tables /data/feeds --out /data/out/three_way
"""

from __future__ import annotations

import argparse
import inspect

from rillflow.plans import enrich, feeds, ingest, orders, streams, three_way, users, visits, window_job

_MODULES = [feeds, users, visits, orders, ingest, window_job, streams, enrich, three_way]


def available() -> dict:
    """Every query function of the plans: public functions taking ``(spark, tables_dir)``."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rillflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'rillflow list'")
    from rillflow.session import build_session

    spark = build_session(master=args.master)
    queries[args.query](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    return 0
