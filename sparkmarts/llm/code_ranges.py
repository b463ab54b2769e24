"""Hashes that meet on workers by ranges, packed so that many of them travel in one row.

A hash is cut to a 48-bit code. A worker sorts the codes of a lot of texts and packs those of
each range into one row, with further values for each code. The rows of a range then come
together on one worker, which sees every code of its range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmarts.llm.text_arrays import whole_groups

CODE_BITS = 48


def codes_of(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - CODE_BITS)


def packed(values: np.ndarray) -> bytes:
    """All highest bytes of the values, then all second ones and so on: those of sorted or small values compress well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, ::-1].T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows that ``packed`` made of arrays of this kind."""
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(row.as_buffer(), np.uint8).reshape(size, -1).T[:, ::-1] for row in column]
    return np.ascontiguousarray(np.concatenate(rows)).reshape(-1).view(kind)


def dealt(ranges: int, codes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Sorted codes with their values, packed into one row per range of codes."""
    cuts = np.searchsorted(codes, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << CODE_BITS) // ranges))
    lows, highs = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(codes)]])
    some = np.flatnonzero(highs > lows)
    return pa.RecordBatch.from_pydict({"group": pa.array(some, pa.int64())} | {
        name: pa.array([packed(column[lows[k]:highs[k]]) for k in some], pa.binary()) for name, column in {"codes": codes, **values}.items()})


def by_range(texts: DataFrame, ranges: int, read: Callable, answer: Callable, schema: str, *values: str) -> DataFrame:
    """What ``answer`` makes of all that ``read`` deals out from the texts; ``values`` are those that go with the codes."""
    rows = texts.mapInArrow(read, ", ".join(["group long", *(f"{name} binary" for name in ("codes", *values))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            yield answer(table)
    return rows.repartition(ranges, "group").sortWithinPartitions("group").mapInArrow(run, schema)
