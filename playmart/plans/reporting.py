"""Reporting, logging and reject tracking shared by all loads."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.plans.screening import ValidatedSource
from playmart.schema import REJECTS
from playmart.session import run_concurrently
from playmart.warehouse.store import Transaction, Warehouse

log = logging.getLogger(__name__)

Writes = Mapping[str, Callable[[], int]]


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one source: files found, newly rejected rows, and rows written per table."""

    source: str
    files: int
    rejected: int
    written: Mapping[str, int]


@contextmanager
def loading(warehouse: Warehouse, source: str) -> Iterator[Transaction]:
    """Open a transaction for loading one source, and log whether it committed or failed."""
    try:
        with warehouse.transaction() as txn:
            yield txn
    except Exception:
        log.error("Loading the %s failed; nothing of it was published", source)
        raise
    log.info("Published the %s as version %d", source, txn.manifest.version)


def append_rejects(txn: Transaction, rejected: DataFrame) -> int:
    """Append rejected rows to the rejects table, skipping those recorded by an earlier run."""
    return txn.append(REJECTS, rejected.subtract(txn.read(REJECTS))).rows


def write_validated_source(
    txn: Transaction, source: str, validated: ValidatedSource, writes: Writes
) -> LoadReport:
    """Concurrently run a source's table writes, append its rejects and count its files."""
    audit_tasks = {
        "files": validated.files.count,
        "rejected": lambda: append_rejects(txn, validated.rejected),
    }
    results = run_concurrently(txn.spark, {**writes, **audit_tasks})
    report = LoadReport(source, results.pop("files"), results.pop("rejected"), results)
    log.info(
        "Found %d files of the %s and set %d rows aside",
        report.files,
        source,
        report.rejected,
    )
    return report
