"""Build the star schema from its sources. A rebuild overwrites tables, so reruns create no duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.plans.reporting import LoadReport, Writes, loading, write_validated_source
from playmart.plans.reset import reset
from playmart.plans.screening import (
    ValidatedSource,
    read_catalog_source,
    read_log_source,
)
from playmart.reports.overview import count_rows
from playmart.schema import (
    SOURCE_POSITION_FIELDS,
    ARTISTS,
    LOG_EVENTS,
    LOG_LINES,
    SONG_FILES,
    SONG_RECORDS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import materialize, scratch_scope
from playmart.session import run_concurrently
from playmart.sources.tables import table_path
from playmart.star.catalog import get_latest_records, get_latest_artists
from playmart.star.facts import (
    REPEATED_TEXTS,
    Matcher,
    build_facts,
    describe_facts,
    match_loosely,
)
from playmart.star.play_times import build_time_dimension
from playmart.star.users import get_latest_users
from playmart.warehouse.constraints import ConstraintViolation
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Transaction, Warehouse

# Manifest note keys that record the source paths of the last catalog and log rebuilds.
CATALOG_SOURCE = "catalog_source"
LOG_SOURCE = "log_source"

CATALOG_FILE_STATS = Table(
    "catalog_file_accounts",
    {
        "file_path": "string",
        "records": "bigint",
        "set_aside": "bigint",
        "songs": "bigint",
        "artists": "bigint",
    },
)


def _raise_on_rejects(validated: ValidatedSource) -> None:
    if (
        reject := validated.rejected.select(*SOURCE_POSITION_FIELDS, "reason")
        .orderBy(*SOURCE_POSITION_FIELDS)
        .first()
    ):
        location = (
            reject.file_path
            if reject.line_no is None
            else f"{reject.file_path}, line {reject.line_no}"
        )
        raise ConstraintViolation(
            f"{validated.rejected.count()} faulty rows; the first is {location}: {reject.reason}"
        )


def build_log_table_writes(
    txn: Transaction, plays: DataFrame, match: Matcher = match_loosely
) -> Writes:
    """Return three independent write callables that overwrite time, users and songplays from ``plays``."""

    def write_facts() -> int:
        facts = build_facts(plays, txn.read(SONGS), txn.read(ARTISTS), match=match)
        return txn.replace(
            SONGPLAYS, facts, distinct_keys=True, repetitive=REPEATED_TEXTS
        ).rows

    return {
        SONGPLAYS.name: write_facts,
        TIME.name: lambda: txn.replace(
            TIME, build_time_dimension(plays), distinct_keys=True
        ).rows,
        USERS.name: lambda: txn.replace(
            USERS, get_latest_users(plays), distinct_keys=True
        ).rows,
    }


def _replace_catalog(
    txn: Transaction, source: str, validated: ValidatedSource
) -> tuple[LoadReport, DataFrame]:
    """Overwrite songs and artists, and return the load report and the latest record for each song."""
    latest_records = materialize(get_latest_records(validated.accepted), "records")
    writes = {
        SONGS.name: lambda: txn.replace(SONGS, latest_records, distinct_keys=True).rows,
        ARTISTS.name: lambda: txn.replace(
            ARTISTS, get_latest_artists(latest_records), distinct_keys=True
        ).rows,
    }
    txn.manifest.notes[CATALOG_SOURCE] = source
    return write_validated_source(txn, "catalog", validated, writes), latest_records


def rebuild_catalog(
    warehouse: Warehouse, source: str, *, strict: bool = False, by_line: bool = False
) -> LoadReport:
    """Atomically overwrite songs and artists from the catalog at ``source``.

    Invalid records go to the rejects table; with ``strict``, any invalid record fails the load. With ``by_line``,
    files are read as JSON Lines.
    """
    with loading(warehouse, "catalog") as txn:
        validated = read_catalog_source(warehouse.spark, source, by_line=by_line)
        if strict:
            _raise_on_rejects(validated)
        return _replace_catalog(txn, source, validated)[0]


def rebuild_catalog_from_jsonl(warehouse: Warehouse, source: str) -> DataFrame:
    """Overwrite songs and artists from JSON Lines files, and return stats for every file, including empty ones.

    The stats count total ``records``, rejected records (``set_aside``), and the ``songs`` and ``artists`` loaded.
    """
    with loading(warehouse, "catalog") as txn:
        validated = read_catalog_source(warehouse.spark, source, by_line=True)
        _, latest_records = _replace_catalog(txn, source, validated)
        dfs_by_metric = {
            "accepted": validated.accepted,
            "set_aside": validated.rejected,
            "songs": latest_records,
            "artists": get_latest_artists(latest_records),
        }
        indicators = (
            df.select("file_path", lit(1).alias(name))
            for name, df in dfs_by_metric.items()
        )
        counts = (count(name).alias(name) for name in dfs_by_metric)
        file_stats = (
            union_all([validated.files, *indicators]).groupBy("file_path").agg(*counts)
        )
        txn.replace(
            CATALOG_FILE_STATS,
            file_stats.withColumn("records", col("accepted") + col("set_aside")),
        )
    return warehouse.snapshot().read(CATALOG_FILE_STATS)


def rebuild_logs(
    warehouse: Warehouse,
    source: str,
    *,
    strict: bool = False,
    match: Matcher = match_loosely,
) -> LoadReport:
    """Atomically overwrite time, users and songplays from the logs at ``source``.

    Plays are matched against the warehouse's current catalog. Invalid lines go to the rejects table; with
    ``strict``, any invalid line fails the load.
    """
    with loading(warehouse, "logs") as txn:
        validated = read_log_source(warehouse.spark, source)
        if strict:
            _raise_on_rejects(validated)
        txn.manifest.notes[LOG_SOURCE] = source
        return write_validated_source(
            txn,
            "logs",
            validated,
            build_log_table_writes(txn, validated.accepted, match),
        )


def rebuild(
    warehouse: Warehouse,
    catalog_source: str,
    log_source: str,
    *,
    resume: bool = False,
    strict: bool = False,
    match: Matcher = match_loosely,
) -> list[LoadReport]:
    """Reset the warehouse, load the catalog, then load the logs.

    With ``resume``, an interrupted rebuild from the same sources continues from its last commit.
    """
    progress = warehouse.snapshot().manifest.notes if resume else {}
    reports = []
    if progress.get(CATALOG_SOURCE) != catalog_source:
        reset(warehouse)
        reports.append(rebuild_catalog(warehouse, catalog_source, strict=strict))
    if reports or progress.get(LOG_SOURCE) != log_source:
        reports.append(rebuild_logs(warehouse, log_source, strict=strict, match=match))
    return reports


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song files into a new warehouse, and return each stored song with its artist."""
    warehouse = create_shallow_clone(spark, data_dir)
    rebuild_catalog(warehouse, table_path(data_dir, SONG_FILES))
    snapshot = warehouse.snapshot()
    return skew_join(snapshot.read(SONGS), snapshot.read(ARTISTS), ARTISTS.key, "left")


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines using the existing catalog, and return the facts joined to users and time."""
    warehouse = create_shallow_clone(spark, data_dir, SONGS, ARTISTS)
    rebuild_logs(warehouse, table_path(data_dir, LOG_LINES))
    dimension_columns = {
        "last_name": (USERS, "last_name"),
        "user_level": (USERS, "level"),
        "week": (TIME, "week"),
        "weekday": (TIME, "weekday"),
    }
    return describe_facts(warehouse.snapshot().read, dimension_columns)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from both raw sources, and return the facts joined to all four dimensions."""
    warehouse = create_shallow_clone(spark, data_dir)
    rebuild(
        warehouse, table_path(data_dir, SONG_FILES), table_path(data_dir, LOG_LINES)
    )
    dimension_columns = {
        "title": (SONGS, "title"),
        "artist_name": (ARTISTS, "name"),
        "user_level": (USERS, "level"),
        "weekday": (TIME, "weekday"),
    }
    return describe_facts(warehouse.snapshot().read, dimension_columns)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a rebuild after it writes time and users, then resume it.

    Returns the row counts visible to readers in the ``stopped`` and ``resumed`` phases.
    """
    warehouse = create_shallow_clone(spark, data_dir)
    catalog_source = table_path(data_dir, SONG_RECORDS)
    log_source = table_path(data_dir, LOG_EVENTS)

    def count_visible_rows(phase: str) -> DataFrame:
        return count_rows(warehouse.snapshot()).select(lit(phase).alias("phase"), "*")

    reset(warehouse)
    rebuild_catalog(warehouse, catalog_source)
    with scratch_scope():
        uncommitted_writes = build_log_table_writes(
            warehouse.begin(), read_log_source(spark, log_source).accepted
        )
        run_concurrently(
            spark,
            {table.name: uncommitted_writes[table.name] for table in (TIME, USERS)},
        )
    stopped_counts = count_visible_rows("stopped")

    rebuild(warehouse, catalog_source, log_source, resume=True)
    return stopped_counts.unionByName(count_visible_rows("resumed"))
