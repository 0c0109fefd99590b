"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import asdict

from cohortlens.jobs import ingest, live, model_checks, reports, scoring
from cohortlens.operators.cohorts import STUDY_COHORT, Cohort
from cohortlens.plans import catalog
from cohortlens.schema import PANEL
from cohortlens.session import get_session

COMMANDS = {
    "rebuild": ingest.rebuild_store,
    "append": ingest.append_delivery,
    "copy": ingest.copy_store,
    "quarantine": ingest.quarantine_delivery,
    "orphans": ingest.quarantine_orphans,
    "audit": ingest.audit_store,
    "merge-panel": ingest.merge_panel_feed,
    "frequencies": reports.frequency_report,
    "baseline": reports.baseline_report,
    "responders": reports.responder_report,
    "dashboard": reports.refresh_dashboard,
    "validate-model": model_checks.validate_model,
    "study": reports.run_study,
    "train": scoring.train_response_model,
    "score": scoring.score_subjects,
    "stream-load": live.stream_load,
    "stream-compare": live.stream_compare,
    "stream-frequencies": live.stream_frequencies,
    "stream-trend": live.stream_trend,
    "stream-quality": live.stream_quality,
    "stream-visits": live.stream_visits,
    "stream-changes": live.stream_changes,
    "query": catalog.run_query,
}

_OPTIONS = {
    "delivery": {"help": "file or folder with the delivered rows"},
    "delivery_format": {
        "help": "format of the delivery (default: %(default)s)",
        "choices": ingest.DELIVERY_FORMATS,
    },
    "allow_empty": {
        "help": "accept a delivery without rows, which leaves an empty store",
        "action": "store_true",
    },
    "again": {
        "help": "load the delivery even if the store has already taken in these files",
        "action": "store_true",
    },
    "buckets": {
        "help": "buckets of each large table (default: one per core)",
        "type": int,
    },
    "store": {"help": "location of the trial store"},
    "source": {"help": "a store, or a folder with one <table>.parquet per table"},
    "output": {"help": "folder for the result tables"},
    "panel_feed": {"help": "Parquet feed of counts per sample and cell type"},
    "long_store": {"help": "location of the long-format table"},
    "model": {"help": "folder of the saved classifier"},
    "inbox": {"help": "folder in which Parquet deliveries arrive"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": catalog.QUERIES,
        "metavar": "NAME",
    },
    "data_dir": {
        "help": "a store or a folder of tables, with the raw feeds that the query reads"
    },
}

_QUERY_OPTIONS = {
    "subject": {"help": "id of the one subject to look up"},
    "population": {"help": "cell population", "choices": PANEL},
    "day": {"help": "days since the start of treatment", "type": int},
    "where": {"help": "SQL condition on the rows"},
    "sort_by": {"help": "column to sort by"},
    "descending": {
        "help": "direction of the sort",
        "action": argparse.BooleanOptionalAction,
    },
    "page": {"help": "page number, from 1", "type": int},
    "width": {"help": "width of a bin", "type": float},
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_query_options(subparser: argparse.ArgumentParser) -> None:
    for option, settings in _QUERY_OPTIONS.items():
        query_names = ", ".join(
            name
            for name in catalog.QUERIES
            if option in catalog.get_query_options(name)
        )
        argument_kwargs = settings | {"help": f"{settings['help']} (for {query_names})"}
        subparser.add_argument(
            _to_cli_flag(option), default=argparse.SUPPRESS, **argument_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving options and help text from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="cohortlens", description="Cohort analytics for immune cell counts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name == "cohort":
                for field, default in asdict(STUDY_COHORT).items():
                    subparser.add_argument(
                        _to_cli_flag(field),
                        default=default,
                        help="of the cohort (default: %(default)s)",
                    )
            elif parameter.kind is parameter.VAR_KEYWORD:
                _add_query_options(subparser)
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    _to_cli_flag(parameter.name),
                    required=True,
                    **_OPTIONS[parameter.name],
                )
            else:
                subparser.add_argument(
                    _to_cli_flag(parameter.name),
                    default=parameter.default,
                    **_OPTIONS[parameter.name],
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        subparser.add_argument(
            "--log-level", default="ERROR", help="of Spark's own log (default: ERROR)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report. On missing input or an unknown query option, print an error and return 1."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    rows_to_show = options.pop("show")
    if "cohort" in inspect.signature(job).parameters:
        options["cohort"] = Cohort(
            **{field: options.pop(field) for field in asdict(STUDY_COHORT)}
        )
    spark = get_session()
    spark.sparkContext.setLogLevel(options.pop("log_level"))
    try:
        job_result = job(spark, **options)
    except (FileNotFoundError, catalog.UnknownOption) as error:
        print(f"cohortlens: {error}", file=sys.stderr)
        return 1
    for line in job_result.report:
        print(line)
    if rows_to_show > 0:
        job_result.result.show(rows_to_show, truncate=False)
    return 0
