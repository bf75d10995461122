"""Run Python on executors, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.executors import ship_library
from playmart.llm.arrays import lengths_to_offsets, run_start_mask
from playmart.llm.frames import unique_column_name

# Columns of equal length, in the order of a schema: Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

BATCH_SIZE = 2 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Give the columns the names and exact types of a schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def bounded_slices(values: pa.Array, size: int) -> list[slice]:
    """Cut strings or lists into stretches that exceed ``size`` bytes or elements by at most one value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def map_arrow_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Turn the batches of each task into any number of batches with the columns ``ddl``."""
    ship_library(rows.sparkSession)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (record_batch(columns, schema) for columns in work(batches))

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, ddl)


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    ddl: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the columns ``ddl``, which ``compute`` makes from one Arrow array per input.

    Only the inputs travel to Python. ``compute`` gets about ``size`` bytes of the first one at a time.
    """
    ship_library(rows.sparkSession)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for stretch in bounded_slices(batch.field(0), size):
                yield record_batch(
                    compute(*batch[stretch].flatten()), schema
                ).to_struct_array()

    run.__name__ = getattr(compute, "func", compute).__name__
    # The function is deterministic; the mark keeps the optimizer from copying it into later filters.
    function = arrow_udf(run, ddl).asNondeterministic()
    packed = struct(
        *(column.alias(f"input_{number}") for number, column in enumerate(inputs))
    )
    result = unique_column_name(rows, "computed")
    computed = rows.withColumn(result, function(packed))
    return computed.withColumns(
        {name: col(result)[name] for name in schema.names}
    ).drop(result)


def row_by_row(function: Callable[..., tuple]) -> Callable[..., Columns]:
    """Adapt a function of one row's values, which returns a tuple, to ``with_computed``."""

    def compute(*arrays: pa.Array) -> Columns:
        return list(zip(*map(function, *(array.to_pylist() for array in arrays))))

    compute.__name__ = getattr(function, "func", function).__name__
    return compute
