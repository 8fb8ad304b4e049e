"""Run one job on a folder of raw tables from the command line.

    python -m shelfstats <job> <folder> [--out PATH] [--master URL] [--show N]
                         [--state PATH] [--lateness-days N]

<job> is the name of a job in ``shelfstats.plans`` (for example
build_final_dataset or describe_prices_by_category); ``--list`` prints them.
With ``--out`` the result is written as Parquet, otherwise ``--show`` rows
are printed.  ``--state`` names the folder in which a job that continues from
run to run keeps its tables and checkpoint.
"""

from __future__ import annotations

import argparse
import inspect

from shelfstats.plans import acquisition, analysis, pipeline, quality, refresh, streams
from shelfstats.session import build_session

_MODULES = (pipeline, analysis, acquisition, quality, refresh, streams)
_HELPERS = {
    "dataset_stages", "clean_table", "stored", "refreshed_ledger", "seeded_ledger", "run_refresh_cycle",
    "landed_rows", "ingest_new_pages", "merge_new_observations", "extend_directory", "searched_lines",
}


def jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfstats")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--state")
    parser.add_argument("--lateness-days", type=int)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(available))}")
    options = {k: v for k, v in (("state", args.state), ("lateness_days", args.lateness_days)) if v is not None}
    unknown = set(options) - set(inspect.signature(available[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
