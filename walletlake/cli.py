"""Command-line interface with one subcommand per job. Options are derived from the job's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from walletlake.catalog import JOBS, JobRegistry
from walletlake.dates import as_date
from walletlake.session import build_session
from walletlake.streaming.runner import TriggerConfig

_HELP = {
    "output_dir": "folder for the tables that the job writes; give DATA_DIR to update it in place."
    " Without it the job is a trial run in a scratch folder",
    "inbox_dir": "folder of deliveries as <feed>/<yyyy-MM-dd>/<files>; default: the table feed_lines",
    "documents_dir": "folder of JSON documents as <store>/<files>; default: the table store_documents",
    "definitions_file": "JSON file of segment names and SQL conditions; default: the standard segments",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if isinstance(default, TriggerConfig):
        parser.add_argument(
            "--every",
            help='keep running with this trigger interval, such as "1 minute"',
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
        help_text = (
            f"compact the store after so many batches; default: {default.compact_every}"
        )
        parser.add_argument(
            "--compact-every", type=int, default=default.compact_every, help=help_text
        )
        return
    is_date = name == "as_of" or name.endswith("_date")
    arg_type = as_date if is_date else str if default is None else type(default)
    help_text = _HELP.get(
        name, "optional" if default is None else f"default: {default}"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=arg_type, default=default, help=help_text
    )


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for `walletlake JOB DATA_DIR [options]`."""
    parser = argparse.ArgumentParser(
        prog="walletlake", description="Customer records and analytics for an e-wallet."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run one job, and save its result or show the first rows."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("walletlake").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"),
            options.pop("files_per_batch"),
            options.pop("compact_every"),
        )
    result_df = jobs[name](build_session(f"walletlake {name}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(100, truncate=60)
