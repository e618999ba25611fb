"""Command-line interface: run a job by name or manage an output folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from sponsorlens.plans.compaction import compact_tables
from sponsorlens.session import create_session
from sponsorlens.sources.warehouse import Warehouse

# Any public function in these modules whose first two parameters are `spark` and `source` is a job.
JOB_MODULES = (
    "plans.loading",
    "plans.imports",
    "plans.checks",
    "plans.cleaning",
    "plans.duplicates",
    "plans.kpi_table",
    "plans.exports",
    "plans.refresh",
    "plans.adhoc",
    "reports.jobs",
    "streaming.jobs",
    "models.jobs",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions in `JOB_MODULES` and return them keyed by name."""
    return {
        name: member
        for module in (import_module(f"sponsorlens.{path}") for path in JOB_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parsed = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sponsorlens").setLevel(logging.INFO)
    parsed.command(parsed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sponsorlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "source",
        nargs="+",
        help="input folders; the first that holds a table supplies it",
    )
    run_parser.add_argument("--output", help="the folder to publish to")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a job's option",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run)

    folders_parser = subparsers.add_parser(
        "folders", help="list where each published data set's files lie"
    )
    folders_parser.add_argument("output")
    folders_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders no longer in use instead",
    )
    folders_parser.set_defaults(command=_list_folders)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables that many appends left in small files"
    )
    compact_parser.add_argument("output")
    compact_parser.add_argument("table", nargs="+")
    compact_parser.set_defaults(command=_compact)
    return parser


def _option(assignment: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON (e.g. `5` or `[3, 87]`) and falling back to a string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _list_jobs(parsed: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(parsed: argparse.Namespace) -> None:
    """Run a job. If `--output` is set and the job takes no `output`, publish its result as `reports/<job>`."""
    spark = create_session()
    job = jobs()[parsed.job]
    options = dict(parsed.set)
    has_output_param = "output" in inspect.signature(job).parameters
    if has_output_param:
        options["output"] = parsed.output
    result_df = job(spark, parsed.source, **options)
    if parsed.output and not has_output_param:
        [result_df] = (
            Warehouse(spark, parsed.output)
            .publish({f"reports/{parsed.job}": result_df})
            .values()
        )
    result_df.show(parsed.rows, truncate=40)


def _list_folders(parsed: argparse.Namespace) -> None:
    warehouse = Warehouse(create_session(), parsed.output)
    active_folders = (
        folder for name in warehouse.data_sets() for folder in warehouse.folders(name)
    )
    for folder in warehouse.unused_folders() if parsed.unused else active_folders:
        print(folder)


def _compact(parsed: argparse.Namespace) -> None:
    compact_tables(Warehouse(create_session(), parsed.output), parsed.table)
