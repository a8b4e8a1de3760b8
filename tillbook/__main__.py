"""Command line: run one query over a folder of input tables.

    python -m tillbook QUERY DATA_DIR --checkpoint-dir SHARED_DIR [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``--checkpoint-dir`` names the shared folder for checkpoints and
job outputs when the session does not already set ``spark.checkpoint.dir``.

    python -m tillbook nightly_run DATA_DIR --warehouse-dir PATH --results-dir PATH

builds the warehouse and writes all reports to folders that last. A failed step ends the
command with an error status.
"""

from __future__ import annotations

import argparse
import inspect

from tillbook import queries
from tillbook.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    known = available()
    p = argparse.ArgumentParser(prog="tillbook", description=__doc__.splitlines()[0])
    p.add_argument("query", choices=sorted(known))
    p.add_argument("data_dir")
    p.add_argument("--checkpoint-dir")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--warehouse-dir", help="nightly_run: the warehouse to build or renew")
    p.add_argument("--results-dir", help="nightly_run: folder for reports and batch results")
    args = p.parse_args(argv)
    folders = {k: v for k in ("warehouse_dir", "results_dir") if (v := getattr(args, k))}
    if folders and args.query != "nightly_run":
        p.error("--warehouse-dir and --results-dir belong to nightly_run")
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    df = known[args.query](spark, args.data_dir, **folders)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
