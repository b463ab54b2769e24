"""A bitmap of fixed size that tells workers which hashes may matter elsewhere.

However many hashes there are, it takes 2 ** bits bits. A hash that isn't in the set
may pass by chance, the more often the fuller the bitmap, so whatever passes needs an
exact check. A code that takes several slots passes by chance far more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sparkmarts.llm.code_ranges import CODE_BITS
from sparkmarts.llm.text_arrays import mix

PROBES = 3


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - bits)).astype(np.int64)


def share_bitmap(taken: DataFrame, bits: int) -> Broadcast:
    """Broadcast a bitmap, given the slots (``slot``: long) that are taken or the parts that ``part_of_bitmap`` made."""
    bitmap = np.zeros((1 << bits) // 64, np.int64)
    if "slot" in taken.columns:
        words = taken.groupBy(F.shiftright("slot", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    else:
        for batch in taken.toArrow().to_batches():
            for word, part in zip(batch["word"].to_pylist(), batch["bits"]):
                part = np.frombuffer(part.as_buffer(), np.int64)
                bitmap[word:word + len(part)] |= part
    return taken.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def among(shared: Broadcast, asked: np.ndarray) -> np.ndarray:
    """Whether each of the asked slots is taken."""
    bitmap = np.frombuffer(shared.value, np.uint8)
    return (bitmap[asked >> 3] >> (asked & 7).astype(np.uint8) & 1).astype(bool)


def probes(codes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The slots of each code, all in one word of the bitmap. Words follow the order of the codes."""
    word = codes >> np.uint64(CODE_BITS + 6 - bits) << np.uint64(6)
    return [(word | codes >> np.uint64(6 * k) & np.uint64(63)).astype(np.int64) for k in range(PROBES)]


def part_of_bitmap(codes: np.ndarray, bits: int) -> pa.RecordBatch:
    """The words of the bitmap from the least to the greatest of some codes: word (of the first), bits."""
    if not len(codes):
        return pa.RecordBatch.from_pydict({"word": pa.array([], pa.int64()), "bits": pa.array([], pa.binary())})
    slots_of = probes(codes, bits)
    low, high = slots_of[0].min() >> 6, slots_of[0].max() >> 6
    part = np.zeros((high - low + 1) * 64, bool)
    for taken in slots_of:
        part[taken - low * 64] = True
    return pa.RecordBatch.from_pydict({"word": pa.array([low], pa.int64()), "bits": pa.array([np.packbits(part, bitorder="little").tobytes()], pa.binary())})


def codes_among(shared: Broadcast, codes: np.ndarray, bits: int) -> np.ndarray:
    """Whether all slots of each code are taken."""
    return np.logical_and.reduce([among(shared, asked) for asked in probes(codes, bits)])
