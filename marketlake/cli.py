"""Run a data lake job and print its result as a single line of JSON for a scheduler to parse."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from marketlake.functions.clock import today
from marketlake.functions.periods import DEFAULT_PERIOD, PERIODS
from marketlake.plans.adoption import ImportReport, import_files
from marketlake.plans.audit import audit_silver
from marketlake.plans.backfill import backfill
from marketlake.plans.compaction import compact_bronze
from marketlake.plans.evening import publish_report, refresh_and_publish
from marketlake.plans.full_frames import extend_silver, rebuild_frames
from marketlake.plans.ingest import ingest_day
from marketlake.plans.refresh import bootstrap, catch_up, refresh
from marketlake.plans.repair import apply_late_corrections
from marketlake.plans.silver import run_silver
from marketlake.plans.top_up import top_up
from marketlake.registry import named_queries
from marketlake.settings import DEFAULT_SILVER_MODE, SILVER_MODES
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from marketlake.sources.parquet import writer
from marketlake.streaming.launch import STREAM_JOBS, run_stream

log = logging.getLogger(__name__)


def export_query(
    landing: Landing | None,
    lake: Lake | None,
    name: str,
    output: str,
    as_of: date | None = None,
) -> None:
    """Write the result of a registered query to a new Parquet directory.

    If a lake is given, its bronze table, corrections and files replace the landing exports.
    """
    query = named_queries()[name]
    spark = SparkSession.active()
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    if as_of and not accepts_as_of:
        raise ValueError(f"{name} does not report on one date")
    tables = Landing(spark, landing and landing.folder, lake)
    writer(
        query(spark, tables, **({"as_of": as_of or today()} if accepts_as_of else {}))
    ).save(output)


def import_source(lake: Lake, source: str, origin: str | None = None) -> ImportReport:
    """Import Parquet files of any layout into daily bronze partitions and reconcile row counts."""
    return import_files(
        lake, {origin or source.rstrip("/").rpartition("/")[2]: source}
    )[0]


_REQUIRED_DATE = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "landing": {"required": True, "help": "folder of the landed tables"},
    "lake": {"required": True, "help": "root folder of the lake"},
    "as_of": {
        **_REQUIRED_DATE,
        "required": False,
        "help": "default: today at the exchange",
    },
    "first": _REQUIRED_DATE,
    "last": _REQUIRED_DATE,
    "through": _REQUIRED_DATE,
    "fetched_since": _REQUIRED_DATE,
    "period": {"choices": PERIODS, "default": DEFAULT_PERIOD},
    "mode": {"choices": SILVER_MODES, "default": DEFAULT_SILVER_MODE},
    "max_days": {"type": int, "help": "write at most this many days in this run"},
    "source": {"required": True, "help": "Parquet file, or folder of such files"},
    "origin": {"help": "name to store with the rows; default: the source's last part"},
    "job": {"required": True, "choices": STREAM_JOBS},
    "every": {
        "metavar": "INTERVAL",
        "help": "such as '1 minute'; default: stop when up to date",
    },
    "name": {"required": True, "choices": sorted(named_queries()), "metavar": "QUERY"},
    "output": {"required": True, "help": "folder to create"},
}

# Maps each command to its job function and the options passed to it as keyword arguments.
_COMMANDS = {
    "refresh": (refresh, ["landing", "lake", "as_of"]),
    "evening": (refresh_and_publish, ["landing", "lake", "as_of"]),
    "report": (publish_report, ["lake", "as_of"]),
    "catch-up": (catch_up, ["landing", "lake", "first", "last"]),
    "ingest": (ingest_day, ["landing", "lake", "as_of"]),
    "backfill": (backfill, ["landing", "lake", "period", "as_of", "max_days"]),
    "silver": (run_silver, ["lake", "mode", "as_of"]),
    "extend": (extend_silver, ["lake", "as_of"]),
    "rebuild-frames": (rebuild_frames, ["lake", "through"]),
    "restate": (apply_late_corrections, ["landing", "lake", "fetched_since"]),
    "bootstrap": (bootstrap, ["landing", "lake", "as_of"]),
    "top-up": (top_up, ["landing", "lake", "fetched_since"]),
    "import": (import_source, ["lake", "source", "origin"]),
    "audit": (audit_silver, ["lake"]),
    "compact": (compact_bronze, ["lake"]),
    "stream": (run_stream, ["landing", "lake", "job", "every"]),
    "query": (export_query, ["landing", "lake", "name", "output", "as_of"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 0 for success and 1 for failure."""
    options = vars(_build_parser().parse_args(argv))
    job, _ = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)

    spark = SparkSession.builder.appName("marketlake").getOrCreate()
    for name, source_cls in (("landing", Landing), ("lake", Lake)):
        if options.get(name):
            options[name] = source_cls(spark, options[name])
    try:
        report = job(**options)
    except Exception as error:
        log.exception("%s failed", job.__name__)
        print(json.dumps({"status": "failed", "error": str(error)}))
        return 1
    print(json.dumps({"status": "success", "report": report}, default=_plain))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        for option in options:
            argument = subparser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option]
            )
            if job is export_query and option in ("landing", "lake"):
                argument.required = False
        if job is export_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = _format_query_catalogue()
    return parser


def _format_query_catalogue() -> str:
    lines = (
        f"  {name:26}{_get_job_summary(query)}"
        for name, query in sorted(named_queries().items())
    )
    return "\n".join(["queries:", *lines])


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0].replace("``", "")


def _plain(value: object) -> object:
    if not dataclasses.is_dataclass(value):
        return str(value)
    return {f.name: getattr(value, f.name) for f in dataclasses.fields(value) if f.repr}
