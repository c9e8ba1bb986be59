"""Run one job from the command line and write its result.

    python -m docketflow JOB DATA_DIR [--out PATH] [--format parquet|csv] [--master URL]
    python -m docketflow --list

JOB is the name of a function in ``docketflow.plans`` (for example
``regional_monthly_statistics`` or ``daily_intake``).  The result goes to ``--out``, or
to a new folder under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from docketflow.plans import boundaries, census, feeds, filings, intake, ledger, master, reports

MODULES = [reports, master, feeds, filings, ledger, census, boundaries, intake]


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="docketflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    from docketflow.session import build_session, new_output_dir
    from docketflow.sources.writers import write_csv, write_parquet
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    out = args.out or new_output_dir(spark, f"cli/{args.job}")
    (write_csv if args.format == "csv" else write_parquet)(result, out)
    print(out)


if __name__ == "__main__":
    main()
