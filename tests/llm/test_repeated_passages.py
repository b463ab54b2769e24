"""Removal of repeated passages against all windows in plain Python, on made-up texts."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sparkmarts.llm import code_ranges, hash_bitmap, repeated_passages
from sparkmarts.session import checkpoint_root

SCHEMA = "doc_id long, text string, place string, source string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows_of(text):
    words = words_of(text)
    return [tuple(words[k:k + 13]) for k in range(len(words) - 12)]


def expected(rows):
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            for window in windows_of(text):
                first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text, *_ in rows:
        words = words_of(text)
        gone = {k + i for k, window in enumerate(windows_of(text)) if doc is not None and first[window] < doc for i in range(13)}
        out.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    some = lambda n: [rng.choice(["a", "b", "é", "the", f"w{rng.randrange(3000)}"]) for _ in range(n)]
    passages = [some(rng.randint(12, 90)) for _ in range(12)] + [["same"] * 40, ["x", "y"] * 30]
    rows = []
    for i in range(150):
        words = some(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            low = rng.randrange(len(passage) // 2)
            words += passage[low:low + rng.randint(10, 90)] + some(rng.randint(0, 15))
        if len(words) > 60:
            words[50] = "changed"
        rows.append((i * 7 % 151, rng.choice([" ", "\n", " \t"]).join(words), "x", None))
    long_text = " ".join(some(40_000))
    return [*rows, rows[5], rows[5], (rows[6][0], rows[7][1], None, None), (None, rows[8][1], None, None), (900, None, None, None),
            (901, "", None, None), (902, long_text, None, None), (903, "start " + long_text, None, None), (904, " ".join(some(12)), None, None)]


def test_removed_words_are_those_of_all_repeated_windows(spark, rows):
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_spans_are_equal_to_their_sources(spark, rows):
    texts = {r[0]: words_of(r[1]) for r in rows[:150]}
    spans = repeated_passages.repeated_spans(spark.createDataFrame(rows[:150], SCHEMA)).collect()
    assert spans
    for s in spans:
        size = s.windows + 12
        assert s.source < s.doc and texts[s.doc][s.place:s.place + size] == texts[s.source][s.source_place:s.source_place + size]


def test_full_bitmaps_change_nothing(spark, rows, monkeypatch):
    def full(taken, bits):
        return spark.sparkContext.broadcast(b"\xff" * ((1 << bits) // 8))

    monkeypatch.setattr(repeated_passages, "share_bitmap", full)
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_many_ranges(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 50_000)
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(9)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_steps_leave_only_their_result_on_disk(spark, rows, monkeypatch):
    setting, share, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", hash_bitmap.share_bitmap, []
    monkeypatch.setattr(repeated_passages, "share_bitmap", lambda *args: seen.append(spark.conf.get(setting)) or share(*args))
    before, folders = spark.conf.get(setting), set(Path(checkpoint_root(spark)).glob("repeated-passages-*"))
    assert repeated_passages.repeated_spans(spark.createDataFrame(rows, SCHEMA)).count()
    made, = set(Path(checkpoint_root(spark)).glob("repeated-passages-*")) - folders
    assert [at.name for at in made.iterdir() if at.is_dir()] == ["spans"]
    assert seen == ["true", "true"] and spark.conf.get(setting) == before


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bitmap_holds_the_given_slots(spark):
    taken = [0, 1, 63, 64, 500, 1023]
    shared = hash_bitmap.share_bitmap(spark.createDataFrame([(s,) for s in taken * 2], "slot long"), 10)
    assert hash_bitmap.among(shared, np.arange(1024)).nonzero()[0].tolist() == taken


def test_few_codes_pass_a_bitmap_by_chance(spark):
    rng = np.random.default_rng(1)
    taken, others = np.sort(rng.integers(0, 1 << 48, (2, 40_000), np.uint64), axis=1)
    # The bitmap has 13 bits for each code; its parts come from two ranges of codes.
    parts = pa.Table.from_batches([hash_bitmap.part_of_bitmap(some, 19) for some in np.split(taken, [15_000])])
    shared = hash_bitmap.share_bitmap(spark.createDataFrame(parts), 19)
    assert hash_bitmap.codes_among(shared, taken, 19).all()
    assert hash_bitmap.codes_among(shared, others, 19).mean() < 0.03


def test_copies_meet_once_for_each_lot_of_texts(spark):
    text = " ".join(f"w{k}" for k in range(40))
    everything = spark.sparkContext.broadcast(b"\xff" * (1 << 9))
    nothing = spark.sparkContext.broadcast(b"\x00" * (1 << 9))
    lot = pa.RecordBatch.from_pydict({"doc": np.arange(500), "version": np.zeros(500, np.int32), "text": [text] * 500})
    met, settled = repeated_passages.read_paths(everything, nothing, 12, 1)(iter([lot]))
    assert [code_ranges.unpacked(pa.chunked_array([some["docs"]]), np.int64).tolist() for some in (met, settled)] == [[0], list(range(500))]
