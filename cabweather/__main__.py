"""Run one job: ``python -m cabweather JOB TABLES_DIR [--as-of DATE] [--out PATH]``.

The result is written as Parquet to ``--out`` (replacing it), or its first
rows are shown.  ``python -m cabweather --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from cabweather.jobs import JOBS
from cabweather.session import local_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cabweather")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return
    fn = JOBS[args.job]
    spark = local_session(args.cores)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
