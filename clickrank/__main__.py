"""Command line: ``python -m clickrank JOB DATA_DIR [--show N]`` runs one job and prints its rows.

``python -m clickrank list`` prints the job names.
"""

from __future__ import annotations

import argparse

from clickrank.context import local_session
from clickrank.plans import catalogue


def main() -> None:
    parser = argparse.ArgumentParser(prog="clickrank")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    jobs = catalogue()
    if args.job == "list":
        for name, (fn, sql) in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = local_session(cores=args.cores)
    df = jobs[args.job][0](spark, args.data_dir)
    df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
