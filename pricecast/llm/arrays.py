"""The handling of Arrow batches and NumPy arrays that the operators' tasks share."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Work that multiplies its input takes it in slices of this many bytes, or of a single row.
SLICE_BYTES = 2 << 20


def with_computed_columns(
    rows: DataFrame,
    columns: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the ``columns`` of a schema, computed by slices, and drop those ``consumed``.

    A scalar function would hold its results for a whole batch of ten thousand long texts.
    """
    added = StructType.fromDDL(columns)
    given = rows.drop(*added.names)
    names = given.columns
    schema = StructType([*given.drop(*consumed).schema, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batch.rename_columns(names) for batch in batches):
            kept = batch.drop_columns(list(consumed)).columns
            yield pa.record_batch([*kept, *compute(batch)], schema.names)

    # mapInArrow would take a name with a dot for a nested field.
    return given.toDF(*(f"c{at}" for at in range(len(names)))).mapInArrow(run, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most :data:`SLICE_BYTES`."""
    for batch in batches:
        if batch.nbytes <= SLICE_BYTES or len(batch) == 1:
            yield batch
        else:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every member of the given ranges: the index of its range, and its value."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) + (starts - (np.cumsum(counts) - counts))[owner]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings laid end to end, and the offsets that cut them apart."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    cuts = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return np.frombuffer(data or b"", np.uint8)[cuts[0] : cuts[-1]], cuts - cuts[0]


def to_single_row_list(values: np.ndarray) -> pa.Array:
    """A list column with a single row that holds ``values``."""
    return pa.ListArray.from_arrays([0, values.size], values.ravel())


def list_at(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    """One value of a list column."""
    return batch[column][row].values.to_numpy()
