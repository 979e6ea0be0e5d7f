"""Run a job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from stridelake.plans import (
    analyse,
    curate,
    extract,
    learn,
    load,
    monitor,
    stages,
    stream,
)
from stridelake.session import build_session
from stridelake.sources.api import ApiSettings

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (extract, load, stages, curate, monitor, analyse, stream, learn)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# The argparse options for each supported job parameter.
_OPTIONS = {
    "output_dir": {
        "help": "where the job writes; by default a new folder in spark.checkpoint.dir"
    },
    "count": {"type": int, "help": "activities per run or athlete"},
    "batches": {"type": int, "help": "how many batches new runs are split into"},
    "strict": {
        "action": "store_true",
        "help": "fail before writing if any input is rejected",
    },
    "load_id": {
        "help": "a name for this load; one that the table has already is not appended again"
    },
    "skip_stored": {
        "action": "store_true",
        "help": "fetch no document that the bronze table has",
    },
    "loaded_at": {
        "type": _instant,
        "help": "the load time to stamp, in ISO 8601; UTC unless it has an offset",
    },
    "rows_per_bucket": {
        "type": int,
        "help": "about how many stored rows a batch reads to look up one key",
    },
    "searches": {
        "nargs": "+",
        "metavar": "WORDS",
        "help": "the searches, each a text whose words must all occur",
    },
    "base_url": {"help": "the address of the API"},
    "api": {
        "type": lambda text: ApiSettings.from_environment(**json.loads(text)),
        "metavar": "JSON",
        "help": 'API settings, such as \'{"max_pages": 5, "requests_per_second": 0.2}\'',
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option in inspect.signature(job).parameters:
            if option in _OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    result_path = args.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
