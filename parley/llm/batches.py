"""Text columns as flat byte arrays, a bounded piece at a time.

Spark hands a task its rows as Arrow batches. The operators of this package
work on the UTF-8 bytes of many texts at once, so ``text_slices`` cuts each
batch into slices of half a megabyte and gives their bytes without copying.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Hashing every string of a slice takes about 70 times its size in memory.
SLICE_BYTES = 512 << 10


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and the n + 1 offsets between them."""
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = texts.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, their texts' bytes, offsets from 0). A slice holds about
    ``slice_bytes`` of text, or one longer text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = flat_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (
                batch.slice(first, last - first),
                data[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last


def map_texts(
    df: DataFrame,
    column: str,
    new: dict[str, T.DataType],
    make: Callable[[], Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add the columns ``new``, computed from a text column, to every row.

    ``make`` runs once per task and returns the function that gives the new
    columns of a slice. An input column whose name a new one takes (in any
    case) is replaced; those in ``drop`` are left out.
    """
    taken = {name.lower() for name in (*new, *drop)}
    kept = [f.name for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType([*(df.schema[k] for k in kept), *(T.StructField(k, t) for k, t in new.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for rows, data, bounds in text_slices(batches, column):
            arrays = [rows.column(k) for k in kept]
            arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(rows, data, bounds)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *new])

    return df.mapInArrow(run, schema)
