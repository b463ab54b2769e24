"""Collocations against counts of all phrases in plain Python, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkmarts.llm import code_ranges, phrase_mining

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(rows, support, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= support and len(p) > 1}
        ranked = []
        for p, a in frequent.items():
            inside = [n for q, n in frequent.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q)))]
            if not any(100 * n >= 80 * a for n in inside):
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(7)
    common = ["New York City", "no  matter\twhat", "às vezes", "a a a a a", "x\x0by"]
    rows = []
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.2 else rng.choice("abcdefgh") + rng.choice(["", "B", "ß"]) for _ in range(rng.randint(0, 40))]
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", ", ", "\n", "\t"]) for w in words), rng.choice(["en", "en", "de", None, ""]), "x"))
    return [*rows, rows[3], rows[3], (None, None, None, None), (901, "", "fr", None), (902, " .\n", None, None), (903, "the end " * 50_000, "pt", None)]


def test_collocations_equal_a_full_count(spark, monkeypatch):
    rows = made_up_rows()
    # Many small shards.
    monkeypatch.setattr(phrase_mining, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(phrase_mining, "CHUNK_BYTES", 1_000)
    got = phrase_mining.collocations(spark.createDataFrame(rows, SCHEMA).repartition(7), top=40).collect()
    assert sorted(map(tuple, got)) == expected(rows, 30, 40)


def test_counts_beyond_64_bits_of_product():
    assert phrase_mining.SCALE * 10 ** 13 > 2 ** 63


def test_empty_table(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_mining.collocations(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0


def test_a_shard_deals_out_one_row_per_range():
    shard = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 50, "text": [f"the w{k} the" for k in range(100)]})
    dealt, = phrase_mining.count_phrases(None, 1, 4)(iter([shard]))
    counts = code_ranges.unpacked(pa.chunked_array([dealt["counts"]]), np.int32)
    assert dealt["group"].to_pylist() == [0, 1, 2, 3] and sorted(counts) == [1] * 100 + [100, 100]
