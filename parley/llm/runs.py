"""Streaming over sorted rows: runs of equal keys, of any length.

Spark hands a task its rows as Arrow batches. After ``repartition`` by a key
and ``sortWithinPartitions`` the rows of a key follow one another, perhaps
over many batches. ``runs`` gives them key by key, one slice at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc

BATCH_ROWS = 4096


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """(key, slices of its rows) for each run of rows with equal ``key``; nulls
    are equal. Slices of a run must be read before the next run is asked for."""

    def slices():
        for batch in batches:
            if batch.num_rows:
                runs, start = pc.run_end_encode(batch.column(key)), 0
                for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                    yield value, batch.slice(start, end - start)
                    start = end

    for value, found in groupby(slices(), lambda pair: pair[0]):
        yield value, (part for _, part in found)


class RowSpool:
    """Rows to be read again. Beyond ``limit`` bytes they wait in an unnamed
    file of the task, which goes when the task ends, however it ends."""

    def __init__(self, limit: int = 32 << 20):
        self.limit, self.held, self.size, self.file, self.written = limit, [], 0, None, None

    def add(self, rows: pa.RecordBatch) -> None:
        self.held.append(rows)
        self.size += rows.nbytes
        if self.size > self.limit:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.written = pa.ipc.new_stream(self.file, rows.schema)
            for part in self.held:
                self.written.write_batch(part)
            self.held, self.size = [], 0

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self.file is not None:
            self.written.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
        yield from self.held


class RowWriter:
    """Collects rows given as tuples and hands them on in batches of bounded
    size. ``columns`` are written as Spark reads them: ``id long, text string``."""

    def __init__(self, columns: str, limit: int = 8 << 20):
        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        types |= {"boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
        self.schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(","))])
        self.limit, self.rows, self.size = limit, [], 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size
        if len(self.rows) >= BATCH_ROWS or self.size > self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(values, f.type) for values, f in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.size = [], 0
