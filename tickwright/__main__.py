"""Run one named job from the command line.

    spark-submit -m tickwright daily_refresh /data/landed --out /data/out/returns
    python -m tickwright multi_horizon_returns /data/landed --show

The job's rows are written as Parquet (or CSV with ``--format csv``) to
``--out``, replacing it, or printed with ``--show``. Jobs that store tables
of their own write them under ``spark.checkpoint.dir``, which on a cluster
must be set (``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickwright import queries


def jobs() -> dict:
    """Every job of ``tickwright.queries`` that takes (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_") or name == "job_folder":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    p = argparse.ArgumentParser(prog="tickwright", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=sorted(known))
    p.add_argument("landed", help="folder holding the landed Parquet tables")
    p.add_argument("--out", help="write the job's rows here, replacing it")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--show", type=int, nargs="?", const=20, help="print this many rows")
    p.add_argument("--master", help="Spark master, when not started by spark-submit")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = p.parse_args(argv)

    from tickwright.session import build_session
    conf = dict(c.split("=", 1) for c in args.conf)
    spark = build_session(args.master, f"tickwright-{args.job}", conf)
    df = known[args.job](spark, args.landed)
    if args.out:
        w = df.write.mode("overwrite")
        if args.format == "csv":
            w.option("header", True).csv(args.out)
        else:
            w.parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
