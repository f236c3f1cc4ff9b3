"""Run one job from the command line and write its result as Parquet.

    python -m snaplinks <job> <tables folder> <output folder>
    python -m snaplinks --list

Jobs are the functions of ``snaplinks.plans`` that take (spark, root).
"""

from __future__ import annotations

import inspect
import sys

from snaplinks.plans import analytics, facts, links, loads, streams

MODULES = (links, facts, analytics, loads, streams)


def jobs() -> dict:
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame") or getattr(
                sig.return_annotation, "__name__", ""
            ) == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "root"] and returns_frame:
                out[name] = fn
    return out


def main(argv: list[str]) -> int:
    table = jobs()
    if len(argv) == 1 and argv[0] == "--list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in table:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"snaplinks-{argv[0]}").getOrCreate()
    table[argv[0]](spark, argv[1]).write.mode("overwrite").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
