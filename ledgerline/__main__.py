"""Run one job from the command line.

    python -m ledgerline month_close /data/bank/detail --run-date 2018-02-01
    python -m ledgerline balance_range /data/bank/detail --start 2018-01-01 --end 2018-01-31 --out /data/out/bal
    python -m ledgerline load_file /data/bank/detail --table ft_balance_f --file /data/in/balances.csv --root /data/bank/wh

The job's result is shown, or written as Parquet with ``--out``. Jobs that keep
tables write them under ``--root`` or the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.plans import jobs

DATE_OPTIONS = ("day", "start", "end", "run_date", "seed_day")


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with one <table>.parquet per detail table or extract")
    for option in DATE_OPTIONS:
        parser.add_argument(f"--{option.replace('_', '-')}", dest=option)
    parser.add_argument("--table", help="detail table that load_file fills")
    parser.add_argument("--file", help="delimited file that load_file reads")
    parser.add_argument("--encoding", help="code page of that file, UTF-8 by default")
    parser.add_argument("--root", help="warehouse folder for jobs that write")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in (*DATE_OPTIONS, "table", "file", "encoding", "root") if getattr(args, k) and k in accepted}
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
