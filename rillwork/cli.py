"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from rillwork.jobs import (
    changelogs,
    inserts,
    loads,
    models,
    readings,
    sensor_streams,
    statements,
    topics,
    windows,
    words,
)
from rillwork.session import build_session
from rillwork.streaming.runner import Pace

JOBS: tuple[Callable, ...] = (
    words.count_words,
    words.count_words_running,
    words.count_socket_words,
    words.keep_word_totals,
    words.count_words_per_window,
    words.find_frequent_words,
    sensor_streams.load_readings,
    sensor_streams.merge_overlapping_files,
    sensor_streams.export_sensor,
    sensor_streams.filter_and_track_maxima,
    sensor_streams.window_readings,
    sensor_streams.hash_ids,
    sensor_streams.split_ids,
    sensor_streams.track_means,
    sensor_streams.track_top_two,
    loads.select_from_csv,
    loads.validate_lines,
    loads.load_clean_files,
    loads.export_csv,
    loads.print_table,
    loads.follow_output,
    loads.shard_readings,
    readings.archive_by_day,
    readings.drop_retransmissions,
    readings.upsert_latest,
    readings.keep_maxima,
    readings.track_maxima,
    readings.reduce_temperatures,
    statements.run_sql,
    statements.track_sql_groups,
    statements.run_sql_windows,
    statements.run_sql_frames,
    statements.run_sql_on_lines,
    statements.run_sql_on_table,
    inserts.run_inserts,
    changelogs.forward_inserts,
    changelogs.materialize,
    changelogs.apply_upserts,
    changelogs.total_bands,
    changelogs.write_history,
    changelogs.read_history,
    changelogs.audit,
    windows.stream_mean_by_rows,
    windows.stream_mean_by_time,
    windows.stream_cumulative_mean,
    windows.collect_late,
    windows.count_on_time,
    windows.repair_counts,
    windows.window_statistics,
    windows.count_per_window,
    windows.rank_hottest,
    windows.estimate_active_sensors,
    topics.consume_text,
    topics.publish_lines,
    topics.ingest_readings,
    topics.total_words,
    topics.relay_window_counts,
    models.train_forecast,
    models.score_forecast,
)


class _Named(argparse.Action):
    """Collects ``NAME=TEXT`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        mapping = dict(value.partition("=")[::2] for value in values)
        if len(mapping) < len(values) or not all(mapping.values()):
            parser.error(
                f"{option_string} takes NAME=TEXT, each with a name of its own"
            )
        setattr(namespace, self.dest, mapping)


# Maps a parameter's type annotation to argparse settings. Callable parameters are only available from Python.
_OPTIONS = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"nargs": "+", "action": _Named, "metavar": "NAME=TEXT"},
}

# Options for the ``Pace`` passed as a streaming job's ``pace`` argument.
_PACE_OPTIONS = {
    "files_per_batch": {
        "type": int,
        "help": "cut a backlog of files into micro-batches of this many",
    },
    "messages_per_batch": {
        "type": int,
        "help": "cut a broker's backlog into micro-batches of this many messages",
    },
    "interval": {
        "help": "keep running, and look for input this often, such as '10 seconds'"
    },
}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    params = inspect.signature(job).parameters
    for name, param in params.items():
        if param.annotation in _OPTIONS:
            is_required = param.default is inspect.Parameter.empty
            default_kwargs = {"default": param.default, "help": "default: %(default)s"}
            extra_kwargs = {"required": True} if is_required else default_kwargs
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                **_OPTIONS[param.annotation],
                **extra_kwargs,
            )
    for name, option_kwargs in _PACE_OPTIONS.items():
        if "pace" in params and (name != "messages_per_batch" or "group" in params):
            subparser.add_argument(f"--{_to_kebab_case(name)}", **option_kwargs)
    subparser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rillwork", description="Keyed analytics on tables and streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    rows_to_show = args.pop("show")
    if trigger_options := {
        name: args.pop(name) for name in _PACE_OPTIONS if name in args
    }:
        args["pace"] = Pace(**trigger_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rillwork").setLevel(logging.INFO)
    result = job(build_session(f"rillwork {job.__name__}"), **args)
    for name, df in (
        result if isinstance(result, dict) else {"result": result}
    ).items():
        if rows_to_show and df is not None:
            print(name)
            df.show(rows_to_show, truncate=False)
