"""Running plain Python row functions inside Spark tasks, batch by batch.

Documents reach Python as Arrow batches and leave as Arrow batches. A function
sees an iterator of tuples, so it never holds more than one small slice of a
batch, whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows taken out of an Arrow batch, or put into one, at a time.
SLICE_ROWS = 128


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, rows_together: int = SLICE_ROWS
) -> DataFrame:
    """Apply ``function`` to the rows of each partition; ``schema`` (DDL) describes the tuples it yields.

    Arrays of int arrive as numpy arrays, other values as Python's own.
    Only the columns of ``df`` are sent to Python, so select the needed ones
    first. An empty partition calls the function with an empty iterator.
    ``rows_together`` result rows leave in one batch; large rows need fewer.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield from zip(*map(_values, part.columns), strict=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in function(tuples(batches)):
            held.append(row)
            if len(held) >= rows_together:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def _values(column: pa.Array) -> list:
    if column.type == pa.list_(pa.int32()):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: runs of anything but space and the control characters 9 to 13."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """:func:`words` with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
