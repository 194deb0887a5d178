"""Run one job from the command line and write its result as Parquet.

    python -m wakeline build_trail /data/tables /data/out/trail [--as-of "2024-11-10 00:00:00"]
    python -m wakeline --list
"""

from __future__ import annotations

import argparse
import inspect

from wakeline.operators.sizing import temporary_tables
from wakeline.plans import feed, fleet, landings, snapshots, tracks, trail
from wakeline.session import build_session
from wakeline.streaming import pings as ping_streams
from wakeline.streaming import refresh

JOB_MODULES = (feed, tracks, fleet, landings, trail, snapshots, ping_streams, refresh)


def jobs() -> dict:
    """Every job: a public function of (spark, tables folder, ...) defined in a job module."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.setdefault(name, fn)
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="output folder (Parquet)")
    parser.add_argument("--as-of", dest="as_of", help="run clock, UTC")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:32s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.tables and args.out):
        parser.error("a job needs a tables folder and an output folder")
    spark = build_session(args.master) if args.master else build_session()
    fn = registry[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    with temporary_tables(spark):
        fn(spark, args.tables, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
