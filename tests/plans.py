"""Helpers for inspecting Spark physical plans and their metrics."""

import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from typing import NamedTuple

from pyspark.sql import DataFrame

_PLAN_ANTIPATTERNS = {
    "a join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "rows passing through Python": r"EvalPython|InPandas|InArrow",
    "a window over a whole table": r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition",
}


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def find_plan_antipatterns(*dfs: DataFrame) -> list[str]:
    plan = "".join(map(plan_of, dfs))
    return [
        description
        for description, pattern in _PLAN_ANTIPATTERNS.items()
        if re.search(pattern, plan)
    ]


def _walk_executed_plan(node) -> Iterator:
    yield node
    children = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    for child in children:
        yield from _walk_executed_plan(child)


class Exchange(NamedTuple):
    """Schema and row count of a shuffle or broadcast exchange."""

    columns: str
    rows: int


def collect_exchanges(
    dfs: list[DataFrame], node_name: str = "Exchange"
) -> list[Exchange]:
    """Execute the DataFrames and return their shuffles, or their broadcasts if ``node_name`` is ``BroadcastExchange``."""
    exchanges = []
    metric = "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
    for df in dfs:
        df = df.select("*")
        df.collect()
        for node in _walk_executed_plan(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == node_name:
                exchanges.append(
                    Exchange(
                        node.schema().catalogString(), node.longMetric(metric).value()
                    )
                )
    return exchanges


def count_shuffled_rows_with_column(column: str, dfs: list[DataFrame]) -> int:
    """Execute the DataFrames and return the total row count of the shuffles that include ``column``."""
    return sum(
        shuffle.rows
        for shuffle in collect_exchanges(dfs)
        if re.search(rf"\b{column}:", shuffle.columns)
    )


def measure_shuffle_bytes(rows: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""
    rows = rows.select("*")
    rows.collect()
    nodes = _walk_executed_plan(rows._jdf.queryExecution().executedPlan())
    return sum(
        node.longMetric("dataSize").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def measure_max_scan_and_shuffle_rows(
    dfs: list[DataFrame], folder: str
) -> tuple[int, int]:
    """Execute the DataFrames and return the row counts of the largest Parquet scan of ``folder`` and the largest shuffle."""
    scan_counts, shuffle_counts = [0], [0]
    for df in dfs:
        df = df.select("*")
        df.collect()
        for node in _walk_executed_plan(df._jdf.queryExecution().executedPlan()):
            is_scan = node.nodeName().startswith("Scan parquet")
            if is_scan and folder in node.relation().location().rootPaths().toString():
                scan_counts.append(node.longMetric("numOutputRows").value())
            elif node.nodeName() == "Exchange":
                shuffle_counts.append(node.longMetric("shuffleRecordsWritten").value())
    return max(scan_counts), max(shuffle_counts)
