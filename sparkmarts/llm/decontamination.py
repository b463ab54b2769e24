"""Benchmark passages in documents, found by q-gram counts in diagonal bands.

By the q-gram lemma, a passage of ``m`` characters with at most ``e`` edits keeps
at least ``m - q + 1 - q * e`` of its q-grams, and their places in document and
passage differ by a diagonal that drifts by at most ``e``. So the shared q-grams
of every document are counted in overlapping bands of diagonals, only bands
that meet the bound stay, and a banded alignment settles whether the whole
passage is there within its edit budget.

Texts are compared as letters and digits in lower case, with any other run of
characters as one space. Documents are read whole, in chunks, where they lie;
nothing is shuffled. The benchmark goes to the tasks in parts of bounded size,
with one pass over the documents for each part.

Short items leave no room for edits. They are found where they occur as whole words.

Defined cases: null and empty texts hold no passage, and benchmark items that are
null or shorter than ``MIN_CHARS`` normalised characters are not searched, as
such words occur in any text. Repeated items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkmarts.llm.text_arrays import chunks, powers
from sparkmarts.sources.tables import read_table

GRAM_FACTORS = (2, 2, 3)
GRAM, EDIT_RATE = 12, 0.06
#: Items from EDITED_CHARS on may have edits.
EDITED_CHARS, MIN_CHARS = 40, 5
PART_CHARS, CHUNK_BYTES = 4_000_000, 2_000_000
FILTER_BITS = 24
SPACE = 32
MATCHES = "array<struct<item_id:bigint,start:int,length:int,edits:int>>"
ODD = np.uint64(0x9E3779B97F4A7C15)

_fold: list[np.ndarray] = []


def fold_table() -> np.ndarray:
    """For each code point its lower-case letter or digit, else a space."""
    if not _fold:
        table = np.full(0x110000, SPACE, np.uint32)
        for code in range(0x30000):
            char = chr(code)
            if char.isalnum():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _fold.append(table)
    return _fold[0]


def normalised(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised characters of a chunk of texts, their places in it, and the first character of each text."""
    lead = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    starts = np.concatenate([[0], np.cumsum(lead)])[bounds]
    chars = fold_table()[np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)]
    keep = chars != SPACE
    keep[1:] |= chars[:-1] != SPACE
    places = np.flatnonzero(keep)
    return chars[places], places, starts


def grams(chars: np.ndarray) -> np.ndarray:
    """Hash of the GRAM characters from each place on."""
    total, width, factor = chars.astype(np.uint64), 1, int(ODD)
    for times in GRAM_FACTORS:
        reach = len(total) - (times - 1) * width
        total = sum(total[k * width:k * width + reach] * np.uint64(factor ** k % (1 << 64)) for k in range(times))
        width, factor = width * times, factor ** times % (1 << 64)
    return (total ^ (total >> np.uint64(32))) * ODD


class PassageIndex:
    """The q-grams of some benchmark items, and the search for these items in texts."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edit_rate: float):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.texts = [chars for _, chars in items]
        self.lengths = np.array([len(chars) for chars in self.texts])
        # A larger budget would leave no q-gram to count on.
        self.budgets = np.minimum((self.lengths * edit_rate).astype(int), (self.lengths - GRAM) // GRAM)
        self.bounds = self.lengths - GRAM + 1 - GRAM * self.budgets
        codes = [grams(chars) for chars in self.texts]
        codes_all = np.concatenate(codes)
        order = np.argsort(codes_all, kind="stable")
        self.codes = codes_all[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.codes >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, diagonal) of the bands whose q-gram count meets the bound."""
        none = np.zeros(0, np.int64)
        if len(chars) < GRAM:
            return none, none
        codes = grams(chars)
        places = np.flatnonzero(self.known[codes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.codes, codes[places], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        diagonal = np.repeat(places, times) - self.place[entry]
        width = self.budgets[item] + 1
        # Bands twice the drift wide, each overlapping the next by half, hold every match whole.
        longest = int(self.lengths.max())
        stride = len(chars) + longest + 3
        # Band 0 of an item stays empty, so that every band with q-grams has one below it.
        band = item.astype(np.int64) * stride + (diagonal + longest) // width + 1
        good = self.dense(band, stride)
        # A q-gram of the item counts once in a band, however often the text repeats it.
        near = np.isin(band, np.concatenate([good, good + 1]))
        good = self.dense(np.unique(band[near] * longest + self.place[entry[near]]) // longest, stride)
        item = good // stride
        return item, (good % stride - 1) * (self.budgets[item] + 1) - longest

    def dense(self, band: np.ndarray, stride: int) -> np.ndarray:
        """The bands that meet their item's bound together with the next one.

        The lower band may be without q-grams: an edit near an end of the passage
        leaves too few characters beyond it for one, yet moves them a diagonal down.
        """
        found, counts = np.unique(band, return_counts=True)
        if not len(found):
            return found
        lower = np.union1d(found, found - 1)
        both = np.zeros(len(lower), np.int64)
        both[np.searchsorted(lower, found)] += counts
        both[np.searchsorted(lower, found - 1)] += counts
        return lower[both >= self.bounds[lower // stride]]

    def align(self, chars: np.ndarray, item: np.ndarray, diagonal: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Least edits of each item on the diagonals of its region, with the first and last character in the text.

        The text of a region reaches from ``low`` to ``high``; characters outside count as missing.
        All regions advance together, one item character a step. Column ``c`` is
        the alignment that has drifted to diagonal ``diagonal + c``.
        """
        budget, length = self.budgets[item], self.lengths[item]
        spread = int(2 * (budget.max() + 1) + 1)
        column = np.arange(spread)
        wide = np.zeros((len(item), int(length.max())), np.uint32)
        for row, i in enumerate(item):
            wide[row, :self.lengths[i]] = self.texts[i]
        edits = np.zeros((len(item), spread), np.int64)
        first = diagonal[:, None] + column
        result, ends = np.zeros(len(item), np.int64), np.zeros((len(item), 2), np.int64)
        for step in range(int(length.max())):
            place = diagonal[:, None] + column + step
            inside = (place >= low[:, None]) & (place < high[:, None])
            other = np.where(inside, chars[np.clip(place, 0, len(chars) - 1)], 0)
            best, origin = edits + (other != wide[:, step, None]), first.copy()
            # An item character without a partner moves one diagonal down.
            skip = edits[:, 1:] + 1 < best[:, :-1]
            best[:, :-1] = np.where(skip, edits[:, 1:] + 1, best[:, :-1])
            origin[:, :-1] = np.where(skip, first[:, 1:], origin[:, :-1])
            # Text characters without a partner move up: the least of all columns to the left plus the distance.
            level = (best - column) * spread + column
            source = np.minimum.accumulate(level, axis=1) % spread
            edits = np.take_along_axis(best - column, source, 1) + column
            first = np.take_along_axis(origin, source, 1)
            done = np.flatnonzero(length == step + 1)
            if len(done):
                winner = edits[done].argmin(axis=1)
                result[done] = edits[done, winner]
                ends[done, 0] = first[done, winner]
                ends[done, 1] = diagonal[done] + winner + step
        return result, np.clip(ends[:, 0], low, high - 1), np.clip(ends[:, 1], low, high - 1)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """(row, match) for every item found, its best place in each text once."""
        for row, data, offsets in chunks(texts, CHUNK_BYTES):
            chars, places, starts = normalised(data.tobytes(), offsets)
            item, diagonal = self.regions(chars)
            if not len(item):
                continue
            # A region belongs to the text that holds its middle.
            bounds = np.searchsorted(places, starts)
            middle = np.clip(diagonal + self.budgets[item] + self.lengths[item] // 2, 0, len(chars) - 1)
            text = np.searchsorted(bounds, middle, "right") - 1
            edits, low, high = self.align(chars, item, diagonal, bounds[text], bounds[text + 1])
            first, last = places[low], places[high]
            good = edits <= self.budgets[item]
            seen = set()
            for k in np.lexsort((edits, item, text)):
                if good[k] and (text[k], item[k]) not in seen:
                    seen.add((text[k], item[k]))
                    yield row + int(text[k]), {"item_id": int(self.ids[item[k]]), "start": int(first[k] - starts[text[k]]),
                                               "length": int(last[k] - first[k] + 1), "edits": int(edits[k])}


class WordIndex:
    """Short benchmark items, and the search for them as whole words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        lengths = np.array([len(chars) for _, chars in items])
        self.by_length = {}
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            codes = np.concatenate([self.codes(items[row][1], np.zeros(1, np.int64), length) for row in rows])
            order = np.argsort(codes, kind="stable")
            self.by_length[length] = codes[order], rows[order]

    @staticmethod
    def codes(chars: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        up, down = powers(len(chars))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], dtype=np.uint64)])
        return (total[at + length] - total[at]) * down[at]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """(row, match) for every item found, its first place in each text."""
        for row, data, offsets in chunks(texts, CHUNK_BYTES):
            chars, places, starts = normalised(data.tobytes(), offsets)
            bounds = np.searchsorted(places, starts)
            edge, space = np.zeros(len(chars) + 1, bool), chars == SPACE
            edge[bounds] = True
            ends = edge | np.append(space, True)
            begins = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])[:len(chars)]))
            seen = set()
            for length, (codes, rows) in self.by_length.items():
                at = begins[begins + length <= len(chars)]
                text = np.searchsorted(bounds, at, "right") - 1
                whole = ends[at + length] & (at + length <= bounds[text + 1])
                at, text = at[whole], text[whole]
                found = self.codes(chars, at, length)
                low, high = (np.searchsorted(codes, found, side) for side in ("left", "right"))
                for k in np.flatnonzero(high > low):
                    for item in rows[low[k]:high[k]].tolist():
                        if (text[k], item) not in seen and np.array_equal(self.items[item][1], chars[at[k]:at[k] + length]):
                            seen.add((text[k], item))
                            first, last = places[at[k]], places[at[k] + length - 1]
                            yield row + int(text[k]), {"item_id": self.items[item][0], "start": int(first - starts[text[k]]),
                                                       "length": int(last - first + 1), "edits": 0}


def passage_indexes(benchmark: DataFrame, edit_rate: float) -> Iterator[PassageIndex | WordIndex]:
    """The benchmark (item_id, text) in parts of bounded size."""
    def indexes() -> Iterator[PassageIndex | WordIndex]:
        if part:
            yield PassageIndex(part, edit_rate)
        if short:
            yield WordIndex(short)

    part, short, size = [], [], 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        data = text.encode()
        chars = normalised(data, np.array([0, len(data)]))[0]
        words = chars[:-1] if len(chars) and chars[-1] == SPACE else chars
        item_id = -1 if item_id is None else item_id
        if len(chars) >= EDITED_CHARS:
            part.append((item_id, chars))
        elif len(words) >= MIN_CHARS:
            short.append((item_id, words))
        size += len(chars)
        if size >= PART_CHARS:
            yield from indexes()
            part, short, size = [], [], 0
    yield from indexes()


def search_udf(index: Broadcast):
    """Text to the passages of a broadcast index that it holds."""
    kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("edits", pa.int32())])

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, match in index.value.search(texts):
            out[row].append(match)
        return pa.array(out, pa.list_(kind))

    return search


def with_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", edit_rate: float = EDIT_RATE,
                  column: str = "passages") -> DataFrame:
    """``docs`` with the benchmark items each text holds: item_id, start and length in characters, edits."""
    found = F.array().cast(MATCHES)
    for index in passage_indexes(benchmark, edit_rate):
        found = F.concat(found, search_udf(docs.sparkSession.sparkContext.broadcast(index))(F.col(text_column)))
    return docs.withColumn(column, found)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage. Columns are kept."""
    return with_passages(docs, benchmark, column="__passages").where(F.size("__passages") == 0).drop("__passages")


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in a document: doc_id, item_id, start, length, edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.inline("passages"))
