"""Command-line interface: ``python -m loopledger sync | run | jobs | compact | superseded``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import stat
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loopledger.operators.selection import Selection
from loopledger.plans import (
    estimates,
    exports,
    history,
    learning,
    network,
    quality,
    service,
    stages,
    store,
    streams,
    syncs,
)
from loopledger.session import build_session
from loopledger.sources.database import HttpDatabase
from loopledger.sources.document_store import DocumentStore
from loopledger.sources.live_store import LiveStore
from loopledger.sources.publishing import CommitLog
from loopledger.sources.tables import DatabaseSource
from loopledger.sync import sync

JOB_MODULES = (
    syncs,
    history,
    exports,
    store,
    service,
    network,
    quality,
    streams,
    estimates,
    learning,
    stages,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public plan function that takes ``data_dir`` and returns a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments are reported before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("loopledger").setLevel(logging.INFO)
    try:
        command = options.prepare(options)
    except (ValueError, OSError) as error:
        parser.error(str(error))
    command()


def read_settings(path: str) -> dict:
    """Read a JSON settings file. It may contain passwords, so it must be accessible only to its owner."""
    if os.stat(path).st_mode & (stat.S_IRWXG | stat.S_IRWXO):
        raise ValueError(f"{path} is open to other users; restrict it with chmod 600")
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _prepare_sync(options: argparse.Namespace) -> Callable[[], None]:
    settings = read_settings(options.settings) if options.settings else {}
    settings |= _get_provided_options(
        options, "source", "store", "export", "detector_id", "years"
    )
    source, target = settings.get("source"), settings.get("store")
    if not source or not target:
        raise ValueError("name both the source and the store")
    selection = {name: settings.get(name) for name in ("detector_id", "years")}
    Selection.of(**selection)
    if isinstance(source, dict):
        source = DatabaseSource(**source)
    if isinstance(target, dict):
        target = LiveStore(HttpDatabase(**target))

    def run() -> None:
        spark = build_session(options.master)
        export_path = settings.get("export")
        target_store = (
            DocumentStore(spark, target, export_path)
            if export_path and isinstance(target, str)
            else target
        )
        sync(spark, source, target_store, **selection).groupBy(
            "status"
        ).count().orderBy("status").show()

    return run


def _prepare_job(options: argparse.Namespace) -> Callable[[], None]:
    job = discover_jobs()[options.job]
    job_kwargs = _get_provided_options(
        options, "out_dir", "detector_id", "years", "start", "end", "strict", "view"
    )
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise ValueError(f"{options.job} takes no {' or '.join(unsupported)}")
    Selection.of(options.detector_id, options.years)

    def run() -> None:
        result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
        if options.result:
            result_df.write.parquet(options.result)
        else:
            result_df.show()

    return run


def _prepare_compaction(options: argparse.Namespace) -> Callable[[], None]:
    return lambda: DocumentStore(
        build_session(options.master), options.path
    ).table.compact()


def _prepare_superseded(options: argparse.Namespace) -> Callable[[], None]:
    return lambda: print(
        *CommitLog(build_session(options.master), options.path).superseded(), sep="\n"
    )


def _list_jobs() -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[cluster_parser])
    common_parser.add_argument("--id", dest="detector_id", help="only this detector")
    year_group = common_parser.add_mutually_exclusive_group()
    year_group.add_argument(
        "--since",
        dest="years",
        type=int,
        metavar="YEAR",
        help="this year and all later ones",
    )
    year_group.add_argument(
        "--years", type=int, nargs="*", metavar="YEAR", help="exactly these years"
    )

    parser = argparse.ArgumentParser(
        prog="loopledger", description="Jobs on freeway detector metadata."
    )
    subparsers = parser.add_subparsers(required=True)

    sync_parser = subparsers.add_parser(
        "sync", parents=[common_parser], help="merge detector history into a store"
    )
    sync_parser.add_argument("--source", help="a folder of tables or a JDBC URL")
    sync_parser.add_argument(
        "--store", help="a folder or the URL of a document database"
    )
    sync_parser.add_argument(
        "--export",
        help="Parquet files of documents from which a new folder store starts",
    )
    sync_parser.add_argument(
        "--settings", help="a JSON file with any of these options, and credentials"
    )
    sync_parser.set_defaults(prepare=_prepare_sync)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of tables")
    run_parser.add_argument(
        "--out-dir", help="where a job that writes keeps its output"
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the returned rows; otherwise the first are shown",
    )
    run_parser.add_argument("--start", help="the first key of a document range")
    run_parser.add_argument("--end", help="the last key of a document range")
    run_parser.add_argument("--view", help="the name under which a view is published")
    run_parser.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on an unreadable postmile",
    )
    run_parser.set_defaults(prepare=_prepare_job)

    for name, prepare, help_text in (
        (
            "compact",
            _prepare_compaction,
            "rewrite a folder store into one folder, in buckets that suit its size",
        ),
        (
            "superseded",
            _prepare_superseded,
            "list the data folders of an output that are no longer in force",
        ),
    ):
        maintenance_parser = subparsers.add_parser(
            name, parents=[cluster_parser], help=help_text
        )
        maintenance_parser.add_argument("path")
        maintenance_parser.set_defaults(prepare=prepare)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        prepare=lambda _: _list_jobs
    )
    return parser
