"""Run one job from the command line.

    python -m voltaic <query> <data_dir> [--show N] [--out PATH] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is
written as Parquet to PATH (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect

from voltaic.plans import jobs
from voltaic.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and fn.__module__ == jobs.__name__:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m voltaic", description="Run a voltaic job.")
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"voltaic-{args.query}", args.master)
    df = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
