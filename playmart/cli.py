"""Load, validate and query a music streaming warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from playmart.jobs import JOBS
from playmart.plans import corrections, incremental, landing, rebuild, strict, transfer
from playmart.plans.reset import reset
from playmart.plans.screening import read_log_source
from playmart.quality.warehouse import check_star
from playmart.reports.adhoc import run_sql
from playmart.schema import ARTISTS, LOG_EVENTS, REJECTS, SONGS, STAR_TABLES
from playmart.scratch import scratch_scope
from playmart.session import build_session
from playmart.sources.database import Database
from playmart.star.facts import MATCHERS, find_song
from playmart.streaming import arrivals, dedup, live, loads
from playmart.warehouse.constraints import ConstraintViolation
from playmart.warehouse.exports import copy_star, open_star
from playmart.warehouse.maintenance import compact, unused_folders
from playmart.warehouse.manifest import WriteConflict
from playmart.warehouse.namespace import register_namespace
from playmart.warehouse.store import Warehouse

Arguments = argparse.Namespace

TABLES = {table.name: table for table in STAR_TABLES}
LANDING_LOADERS = {
    "files": landing.land_files,
    "lines": landing.land_lines,
    "records": landing.land_song_records,
    "events": landing.land_log_events,
    "faults": landing.quarantine,
}
EVENT_STREAMS = {
    "plays": loads.follow_plays,
    "users": loads.follow_users,
    "distinct-events": dedup.follow_distinct_events,
    "hourly-plays": live.follow_hourly_plays,
    "trending-songs": live.follow_trending_songs,
    "listening-sessions": live.follow_listening_sessions,
}
STREAM_TABLES = (
    dedup.DISTINCT_EVENTS,
    live.SONG_COUNTS,
    live.TRENDING_SONGS,
    live.LISTENING_SESSIONS,
)


def _warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _reset(args: Arguments) -> None:
    """Drop all tables and create the five empty star schema tables."""
    reset(_warehouse(args), args.namespace)


def _import_tables(args: Arguments) -> None:
    """Initialize the warehouse from exported tables. They are copied once and partitioned by day and bucket."""
    copy_star(_warehouse(args), args.source)


def _load(args: Arguments) -> None:
    """Reset the warehouse, then load the catalog and the logs."""
    matcher = MATCHERS[args.match]
    rebuild.rebuild(
        _warehouse(args),
        args.catalog,
        args.logs,
        resume=args.resume,
        strict=args.strict,
        match=matcher,
    )


def _load_catalog(args: Arguments) -> None:
    """Overwrite the songs and artists tables."""
    rebuild.rebuild_catalog(
        _warehouse(args), args.catalog, strict=args.strict, by_line=args.by_line
    )


def _load_bundles(args: Arguments) -> None:
    """Overwrite the songs and artists tables from JSON Lines files, and report the result for each file."""
    _write_or_show(
        rebuild.rebuild_catalog_from_jsonl(_warehouse(args), args.catalog), args
    )


def _load_logs(args: Arguments) -> None:
    """Overwrite the time, users and songplays tables."""
    rebuild.rebuild_logs(
        _warehouse(args), args.logs, strict=args.strict, match=MATCHERS[args.match]
    )


def _load_valid_logs(args: Arguments) -> None:
    """Overwrite the time, users and songplays tables using only fully valid log files."""
    _write_or_show(strict.load_valid_files(_warehouse(args), args.logs), args)


def _merge(args: Arguments) -> None:
    """Merge new catalog and log data into the existing tables."""
    incremental.merge_sources(
        _warehouse(args), args.catalog, args.logs, MATCHERS[args.match]
    )


def _append(args: Arguments) -> None:
    """Atomically append a Parquet table's rows to a warehouse table, matching columns by position."""
    warehouse = _warehouse(args)
    strict.bulk_append(
        warehouse,
        TABLES[args.table],
        warehouse.spark.read.parquet(args.source),
        args.columns,
    )


def _add_facts(args: Arguments) -> None:
    """Insert facts from a Parquet table, preserving their ids. In strict mode, load only fully valid batches."""
    warehouse = _warehouse(args)
    source_df = warehouse.spark.read.parquet(args.source)
    if args.strict:
        _write_or_show(strict.append_valid_batches(warehouse, source_df), args)
    else:
        incremental.merge_facts(warehouse, source_df)


def _backfill(args: Arguments) -> None:
    """Backfill missing song and artist ids for facts loaded from the given logs."""
    warehouse = _warehouse(args)
    corrections.backfill_facts(
        warehouse, read_log_source(warehouse.spark, args.logs).accepted
    )


def _find_song(args: Arguments) -> None:
    """Look up the song and artist ids by title, artist name and duration."""
    star = open_star(build_session(), args.warehouse)
    _write_or_show(
        find_song(
            star.read(SONGS), star.read(ARTISTS), args.title, args.artist, args.duration
        ),
        args,
    )


def _import_plays(args: Arguments) -> None:
    """Stage pipe-delimited plays, then insert the new ones into the time and songplays tables."""
    warehouse = _warehouse(args)
    transfer.import_plays(warehouse, args.source, by_line=args.by_line)
    transfer.load_staged_plays(warehouse, MATCHERS[args.match])


def _export_plays(args: Arguments) -> None:
    """Export valid plays from the logs as pipe-delimited files."""
    transfer.export_plays(
        read_log_source(build_session(), args.logs).accepted, args.target
    )


def _reload_day(args: Arguments) -> None:
    """Overwrite one UTC day of facts from redelivered logs."""
    warehouse = _warehouse(args)
    corrections.reload_day(
        warehouse,
        read_log_source(warehouse.spark, args.logs).accepted,
        args.day,
        MATCHERS[args.match],
    )


def _land(args: Arguments) -> None:
    """Ingest a directory's raw files or lines, parsed records or events, or invalid log lines into a Parquet table."""
    LANDING_LOADERS[args.what](build_session(), args.source, args.target)


def _watch_logs(args: Arguments) -> None:
    """Parse log files into an event table as they arrive."""
    arrivals.ingest_log_files(
        build_session(), args.source, args.target, args.interval
    ).awaitTermination()


def _run_stream(args: Arguments) -> None:
    """Run a streaming query that updates tables from an event table or, for the catalog, from new song files."""
    warehouse = _warehouse(args)
    if args.stream == "catalog":
        start_query = loads.follow_catalog
        df = arrivals.stream_song_files(warehouse.spark, args.source)
    else:
        start_query = EVENT_STREAMS[args.stream]
        df = arrivals.stream_table(warehouse.spark, args.source, LOG_EVENTS)
    start_query(warehouse, df, args.interval).awaitTermination()


def _check(args: Arguments) -> int:
    """Validate keys, required values and types. Exit with status 1 if any check fails."""
    results = check_star(open_star(build_session(), args.warehouse))
    _write_or_show(results, args)
    return 0 if results.filter("violations > 0").isEmpty() else 1


def _sql(args: Arguments) -> None:
    """Run SQL against the songplays, users, songs, artists and time tables."""
    _write_or_show(
        run_sql(open_star(build_session(), args.warehouse), args.text, args.values),
        args,
    )


def _register(args: Arguments) -> None:
    """Register the current snapshot under a namespace in the Spark catalog."""
    register_namespace(_warehouse(args).snapshot(), args.namespace)


def _publish(args: Arguments) -> None:
    """Copy the star schema tables to a database over JDBC."""
    star = open_star(build_session(), args.warehouse)
    properties = json.loads(args.properties.read_text()) if args.properties else None
    transfer.publish_star(
        star, Database(star.spark, args.url, properties, args.connections)
    )


def _compact(args: Arguments) -> None:
    """Compact the small files left by repeated loads, and list unreferenced directories."""
    warehouse = _warehouse(args)
    for table in (*STAR_TABLES, REJECTS, *STREAM_TABLES):
        compact(warehouse, table)
    print(*unused_folders(warehouse.snapshot()), sep="\n")


def _run(args: Arguments) -> None:
    """Run a built-in job on a data directory or a warehouse."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    parsers = {int: int, date: date.fromisoformat}
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.job} has no setting {name}")
        job_kwargs[name] = parsers.get(parameters[name].annotation, str)(raw_value)
    _write_or_show(job(build_session(), args.folder, **job_kwargs), args)


def _list_jobs(_: Arguments) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


OPTIONS = {
    "what": {"choices": LANDING_LOADERS},
    "stream": {"choices": ["catalog", *EVENT_STREAMS]},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the jobs command lists",
    },
    "day": {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
    "table": {"choices": TABLES},
    "duration": {"type": float, "help": "in seconds"},
    "--columns": {
        "nargs": "+",
        "help": "the table's columns to fill, in order; by default all",
    },
    "--by-line": {
        "action": "store_true",
        "help": "take each line of a file as one record",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as cutoff=2025-06-02",
    },
    "--namespace": {
        "help": "a namespace in Spark's catalog to drop and create as well"
    },
    "--resume": {
        "action": "store_true",
        "help": "go on after the last commit of an interrupted load",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a faulty row instead of setting it aside",
    },
    "--match": {
        "choices": MATCHERS,
        "default": "loose",
        "help": "how plays find their songs and artists",
    },
    "--interval": {
        "help": "keep polling this often, as in '5 minutes'; by default stop once caught up"
    },
    "--values": {
        "type": json.loads,
        "default": (),
        "help": "a JSON object for :name or an array for ? markers",
    },
    "--properties": {
        "type": Path,
        "help": "a JSON file of connection properties such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel connections per table",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
}
_RESULT_OPTIONS = ("--output", "--rows")
COMMANDS: dict[str, tuple[Callable[[Arguments], int | None], Sequence[str]]] = {
    "reset": (_reset, ["warehouse", "--namespace"]),
    "adopt": (_import_tables, ["warehouse", "source"]),
    "load": (
        _load,
        ["warehouse", "catalog", "logs", "--resume", "--strict", "--match"],
    ),
    "load-catalog": (_load_catalog, ["warehouse", "catalog", "--strict", "--by-line"]),
    "load-bundles": (_load_bundles, ["warehouse", "catalog", *_RESULT_OPTIONS]),
    "load-logs": (_load_logs, ["warehouse", "logs", "--strict", "--match"]),
    "load-faultless": (_load_valid_logs, ["warehouse", "logs", *_RESULT_OPTIONS]),
    "merge": (_merge, ["warehouse", "catalog", "logs", "--match"]),
    "append": (_append, ["warehouse", "table", "source", "--columns"]),
    "add-facts": (_add_facts, ["warehouse", "source", "--strict", *_RESULT_OPTIONS]),
    "backfill": (_backfill, ["warehouse", "logs"]),
    "find-song": (
        _find_song,
        ["warehouse", "title", "artist", "duration", *_RESULT_OPTIONS],
    ),
    "import-plays": (_import_plays, ["warehouse", "source", "--match", "--by-line"]),
    "export-plays": (_export_plays, ["logs", "target"]),
    "reload-day": (_reload_day, ["warehouse", "logs", "day", "--match"]),
    "land": (_land, ["what", "source", "target"]),
    "watch-logs": (_watch_logs, ["source", "target", "--interval"]),
    "follow": (_run_stream, ["stream", "warehouse", "source", "--interval"]),
    "check": (_check, ["warehouse", *_RESULT_OPTIONS]),
    "sql": (_sql, ["warehouse", "text", "--values", *_RESULT_OPTIONS]),
    "register": (_register, ["warehouse", "namespace"]),
    "publish": (_publish, ["warehouse", "url", "--properties", "--connections"]),
    "compact": (_compact, ["warehouse"]),
    "run": (_run, ["job", "folder", "--set", *_RESULT_OPTIONS]),
    "jobs": (_list_jobs, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("playmart")
    logger.setLevel(logging.INFO)
    try:
        with scratch_scope():
            return args.handler(args) or 0
    except (ConstraintViolation, WriteConflict) as exc:
        logger.error("%s", exc)
        return 1
