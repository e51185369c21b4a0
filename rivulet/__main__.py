"""Command line: ``python -m rivulet refresh DATA_DIR OUTPUT_DIR`` runs the whole chain.

``python -m rivulet run NAME DATA_DIR OUTPUT_DIR`` runs one job and writes its
result as semicolon-separated text.
"""

from __future__ import annotations

import argparse

from rivulet.jobs import distributions, harmonized, pipeline, sources, streams
from rivulet.session import build_session
from rivulet.sources.text import write_delimited


def _jobs() -> dict:
    found = {}
    for module in (sources, harmonized, distributions, streams):
        for name in dir(module):
            obj = getattr(module, name)
            if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == module.__name__ \
                    and name.islower() and not name.endswith("_sql"):
                found[name] = obj
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run the whole chain, skipping stages already complete")
    r.add_argument("data_dir")
    r.add_argument("output_dir")
    one = sub.add_parser("run", help="run one job and write its result")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        rows = pipeline.river_monitoring_refresh(spark, args.data_dir, args.output_dir).count()
        print(f"monthly rows: {rows}")
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; choose from {', '.join(sorted(jobs))}")
        write_delimited(jobs[args.name](spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
