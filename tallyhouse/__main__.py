"""Run one job from the command line: ``python -m tallyhouse --help``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from tallyhouse.functions.days import DayRange
from tallyhouse.plans.catalogue import Job, discover_jobs
from tallyhouse.session import build_session


def day_range(text: str) -> DayRange:
    """Parse ``DAY`` or ``FIRST..LAST``, where either bound may be omitted."""
    first, separator, last = text.partition("..")
    bounds = (first, last if separator else first)
    return DayRange(*(date.fromisoformat(bound) if bound else None for bound in bounds))


# Job parameters exposed as CLI options, mapped to their argparse settings.
OPTIONS: dict[str, dict[str, Any]] = {
    "source_dir": {"required": True, "help": "folder of the raw Parquet tables"},
    "warehouse_dir": {
        "help": "folder of the derived tables; without it they are not kept"
    },
    "days": {"type": day_range, "help": "DAY or FIRST..LAST"},
    "run_day": {"type": date.fromisoformat, "help": "the day as of which to report"},
    "utc_hour": {"type": datetime.fromisoformat, "help": "the hour to publish"},
    "first_hour": {"type": datetime.fromisoformat, "help": "first UTC hour to load"},
    "last_hour": {"type": datetime.fromisoformat, "help": "last UTC hour to load"},
    "instant": {"type": datetime.fromisoformat, "help": "the UTC moment to look up"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the UTC moment up to which to watch",
    },
    "force": {"action": "store_true", "help": "rebuild days that are marked ready too"},
}


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each supported parameter."""
    parser = argparse.ArgumentParser("tallyhouse", description="Run a warehouse job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    jobs = discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    n_rows = args.pop("show")
    output_path = args.pop("output")
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    result.show(n_rows)


if __name__ == "__main__":
    main()
