"""Run one query over a folder of raw tables from the command line.

    python -m tidewire QUERY DATA_DIR [--out PATH] [--show N] [--master URL]

QUERY is a batch query (tidewire.plans.queries), a stream run
(tidewire.streaming.runs), a rebuild or replay (tidewire.plans.rebuild), a
correction (tidewire.plans.corrections) or a writing job run (tidewire.plans.jobs,
``<name>_query``).  With --out the result is written as Parquet; otherwise the first
--show rows are printed.
"""

from __future__ import annotations

import argparse

from tidewire.plans import corrections, jobs, queries, rebuild
from tidewire.session import build_session
from tidewire.streaming import runs


def resolve(name: str):
    for module, attr in ((queries, name), (runs, name), (rebuild, name), (corrections, name), (jobs, f"{name}_query")):
        fn = getattr(module, attr, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewire", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, app_name=f"tidewire-{args.query}")
    df = resolve(args.query)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
