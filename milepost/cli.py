"""Analytics for highway position reports. Give a command with --help to see its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from milepost.catalog import get_builtin_queries
from milepost.jobs.csv_reports import CsvRun
from milepost.jobs.ingest import run_ingest
from milepost.parameters import SpeedCheck
from milepost.plans.standard import (
    Output,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.session import cluster_session
from milepost.sources.tables import write_table
from milepost.streaming.feeds import line_stream
from milepost.streaming.ingest import IngestStream
from milepost.streaming.job import StreamJob
from milepost.streaming.standard import StandardStream
from milepost.streaming.strict import StrictStream


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments (``sys.argv`` by default) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    parser = _parser()
    options = parser.parse_args(arguments)
    try:
        options.run(options)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.error(str(error))


def _build_exit_outputs(options: argparse.Namespace) -> list[Output]:
    return [(exit_count_plan(), options.exits_output)]


def _build_speeder_outputs(options: argparse.Namespace) -> list[Output]:
    check = SpeedCheck(
        options.start_segment,
        options.end_segment,
        options.window_seconds,
        options.speed_limit,
    )
    return [(speeder_list_plan(check), options.speeders_output)]


def _build_segment_outputs(options: argparse.Namespace) -> list[Output]:
    return [
        (vehicle_speed_plan(options.segment), options.speeds_output),
        (fastest_vehicle_plan(options.segment), options.fastest_output),
    ]


def _run_job(options: argparse.Namespace) -> None:
    outputs = options.outputs(options)
    _validate_mode_options(options)
    if options.stream_folder:
        lines = _read_input_stream(options)
        stream_cls = StrictStream if options.strict else StandardStream
        max_files = options.files_per_batch
        job = stream_cls(
            lines,
            options.stream_folder,
            outputs,
            options.delay_seconds,
            bool(max_files),
        )
        if options.withdraw:
            job.withdraw(job.offending_files())
        _run_stream(job, options)
    else:
        _run_batch(options, outputs, resume=False)


def _run_all_jobs(options: argparse.Namespace) -> None:
    outputs = (
        _build_exit_outputs(options)
        + _build_speeder_outputs(options)
        + _build_segment_outputs(options)
    )
    _run_batch(options, outputs, resume=True)


def _run_batch(
    options: argparse.Namespace, outputs: Sequence[Output], resume: bool
) -> None:
    run = CsvRun(
        cluster_session(), options.input, options.strict, options.quarantine, resume
    )
    results = run.produce(outputs)
    if not any(path for _, path in outputs):
        for result in results:
            result.show()


def _run_ingest(options: argparse.Namespace) -> None:
    spark = cluster_session()
    run_ingest(
        spark, options.input, options.store, strict=options.strict
    ).manifest().show()


def _run_stream_ingest(options: argparse.Namespace) -> None:
    _run_stream(IngestStream(_read_input_stream(options), options.store), options)


def _read_input_stream(options: argparse.Namespace) -> DataFrame:
    reader_options = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    return line_stream(cluster_session(), options.input, **reader_options)


def _validate_mode_options(options: argparse.Namespace) -> None:
    if options.withdraw and not (options.strict and options.stream_folder):
        raise ValueError("--withdraw needs --strict and a --stream-folder")
    if options.stream_folder and options.quarantine:
        raise ValueError(
            "a stream always sets rejected lines aside in its --stream-folder"
        )
    has_stream_options = (
        options.until or options.delay_seconds or options.files_per_batch
    )
    if has_stream_options and not options.stream_folder:
        raise ValueError(
            "--until, --delay-seconds and --files-per-batch need a --stream-folder"
        )


def _run_stream(job: StreamJob, options: argparse.Namespace) -> None:
    if options.until == "end":
        job.finish()
    elif options.until == "caught-up":
        job.catch_up()
    else:
        job.start(options.interval)
        job.spark.streams.awaitAnyTermination()


def _run_query(options: argparse.Namespace) -> None:
    queries = get_builtin_queries()
    if options.name not in queries:
        raise ValueError(
            f"there is no query {options.name!r}; the list command shows them all"
        )
    result = queries[options.name](cluster_session(), options.data_dir)
    if options.output:
        write_table(result, options.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *option_groups: Callable, **defaults: Callable
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(**defaults)
        for add_options in option_groups:
            add_options(subparser)

    input_options = (_add_input_option, _add_strict_option, _add_quarantine_option)
    for name, help_text, add_job_options, build_outputs in (
        (
            "exits",
            "count exit reports per expressway and hour",
            _add_exit_options,
            _build_exit_outputs,
        ),
        (
            "speeders",
            "list eastbound speeders per window",
            _add_speeder_options,
            _build_speeder_outputs,
        ),
        (
            "segment",
            "average vehicle speeds in a segment",
            _add_segment_options,
            _build_segment_outputs,
        ),
    ):
        stream_options = (_add_window_stream_options, _add_stream_options)
        add_command(
            name,
            help_text,
            *input_options,
            add_job_options,
            *stream_options,
            run=_run_job,
            outputs=build_outputs,
        )
    job_options = (_add_exit_options, _add_speeder_options, _add_segment_options)
    add_command(
        "all",
        "run those three in one pass, resumably",
        *input_options,
        *job_options,
        run=_run_all_jobs,
    )
    store_options = (_add_input_option, _add_store_option)
    add_command(
        "ingest",
        "load new files into a typed table",
        *store_options,
        _add_strict_option,
        run=_run_ingest,
    )
    add_command(
        "watch",
        "load files as they arrive",
        *store_options,
        _add_stream_options,
        run=_run_stream_ingest,
    )
    add_command(
        "query",
        "run a ready-made query on a folder of tables",
        _add_query_options,
        run=_run_query,
    )
    add_command("list", "name the ready-made queries", run=_list_queries)
    return parser


def _add_input_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="text files, or a .parquet archive of them"
    )


def _add_strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on any unreadable line"
    )


def _add_quarantine_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--quarantine", help="new folder for the unreadable lines")


def _add_store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder of the table and its manifest"
    )


def _add_exit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--exits-output", help="CSV of first_time,xway,lane,n_reports")


def _add_speeder_options(parser: argparse.ArgumentParser) -> None:
    for name in (
        "--start-segment",
        "--end-segment",
        "--window-seconds",
        "--speed-limit",
    ):
        parser.add_argument(name, type=int, required=True)
    parser.add_argument(
        "--speeders-output", help="CSV of first_time,xway,n_speeders,vids"
    )


def _add_segment_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--segment", type=int, required=True)
    parser.add_argument("--speeds-output", help="CSV of vid,xway,avg_speed per hour")
    parser.add_argument(
        "--fastest-output", help="CSV of vid,xway,max_avg_speed per ten hours"
    )


def _add_window_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stream-folder", help="follow the input as a stream, with its state here"
    )
    parser.add_argument(
        "--delay-seconds", type=int, default=0, help="wait for late reports"
    )
    parser.add_argument(
        "--withdraw",
        action="store_true",
        help="leave out the files that halted a strict stream",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", default="10 seconds", help="how often to look for new files"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="take a backlog in steps, oldest first"
    )
    parser.add_argument(
        "--until",
        choices=("caught-up", "end"),
        help="stop once the present files are done; 'end' also emits the open windows, for good",
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name")
    parser.add_argument(
        "--data-dir", required=True, help="folder of the NAME.parquet tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
