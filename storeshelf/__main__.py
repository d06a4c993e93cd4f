"""Run one query or job by name over a folder of catalogue tables.

    python -m storeshelf <name> <data_dir> [--out PATH] [--show N]

Without --out the result is shown; with --out it is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from storeshelf.plans import jobs, queries
from storeshelf.session import build_session


def _lookup(name: str):
    for module in (jobs, queries):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query or job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storeshelf")
    parser.add_argument("name", help="query or job name, e.g. price_tier_breakdown or nightly_refresh")
    parser.add_argument("data_dir", help="folder with listings.parquet, listing_files.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session()
    df = _lookup(args.name)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
