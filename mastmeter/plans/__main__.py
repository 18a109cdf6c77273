"""Run one plan on an export. Without arguments, list the plans."""

import argparse
import sys
from collections.abc import Sequence

from mastmeter.plans.catalog import PLANS
from mastmeter.session import create_cluster_session
from mastmeter.sources.scratch import temporary_scratch


def main(argv: Sequence[str]) -> None:
    if not argv:
        for name, plan in PLANS.items():
            print(f"{name:31} {plan.__doc__.splitlines()[0]}")
        return
    parser = argparse.ArgumentParser(
        prog="python -m mastmeter.plans", description=__doc__
    )
    parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    parser.add_argument(
        "export", metavar="EXPORT", help="the folder with one NAME.parquet per table"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    args = parser.parse_args(argv)
    with create_cluster_session(args.plan) as spark, temporary_scratch(spark):
        result = PLANS[args.plan](spark, args.export)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main(sys.argv[1:])
