"""Run one job from the command line.

    python -m tillwright JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is any function of ``tillwright.jobs`` (``full_mart_build``,
``dim_customers``, ``data_quality_report`` ...); ``SOURCE_DIR`` is the folder
holding the raw ``ret_*.parquet`` tables.  The result is stored as Parquet at
``--out`` (replacing what is there) or its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tillwright import jobs
from tillwright.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillwright", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="store the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
