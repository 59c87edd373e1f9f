"""Run one job from the command line and print the first rows of its result.

    python -m filmlake refresh_title_catalog /data/raw
    python -m filmlake cast_of_title /data/raw --param title=Harbor --param after=2005 --show 20
"""

from __future__ import annotations

import argparse
import inspect

from filmlake import jobs
from filmlake.session import build_session


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    if "," in text:
        return [t for t in text.split(",") if t]
    return text


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="filmlake", description="Run one catalogue job.")
    p.add_argument("job", choices=job_names())
    p.add_argument("source", help="folder holding the raw tables")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--master", default=None, help="Spark master, when not set by the environment")
    args = p.parse_args(argv)
    params = dict(kv.split("=", 1) for kv in args.param)
    spark = build_session(app=f"filmlake-{args.job}", master=args.master)
    df = getattr(jobs, args.job)(spark, args.source, **{k: _value(v) for k, v in params.items()})
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
