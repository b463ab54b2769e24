"""Operators on texts against brute force, with odd rows."""

import base64
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmarts.llm import decontamination, ngram_join, quality, sharding, source_mixing, surrogates, token_counts

SCHEMA = "doc_id long, text string, source string, note string"


def words(rng, count):
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyzuvw") * rng.randint(1, 4) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, repeated rows, empty, null, very short and very long ones."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = words(rng, rng.randint(20, 200))
        for k in range(rng.choice([1, 1, 2, 5])):
            copy = list(text)
            for _ in range(k):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy), f"s{i % 4}", "n"))
    rows += [rows[0], rows[0], (900, None, None, None), (901, "", "s1", None), (902, " \n ", "s1", None), (None, "one two", "s2", ""),
             (903, "one two", None, ""), (904, " ".join(words(rng, 30_000)), "s3", "")]
    return spark.createDataFrame(rows, SCHEMA), rows


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_join_finds_the_links_of_brute_force(docs):
    frame, rows = docs
    sets = [shingles(r[1]) for r in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = (frame.select("doc_id", "text", ngram_join.text_key("text").alias("text_key")).join(ngram_join.similar_texts(frame), "text_key"))
    key = lambda r: (str(r[0]), str(r[1]), r[2])
    assert sorted(((r.doc_id, r.text, r.n_links) for r in got.collect()), key=key) == \
        sorted(((r[0], r[1], n) for r, n in zip(rows, links)), key=key)


def test_one_row_of_each_class_stays(docs):
    frame, rows = docs
    kept = ngram_join.one_per_class(frame)
    assert kept.columns == frame.columns
    left = [shingles(r.text) for r in kept.collect()]
    assert not any(a and len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(left) for b in left[:i])
    assert all(any(a == b or len(a & b) >= 0.8 * len(a | b) for b in left) for a in (shingles(r[1]) for r in rows))


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    base = words(rng, 300)
    frame = spark.createDataFrame([(i, " ".join([*base, f"end{i}"]), None, None) for i in range(50)], SCHEMA)
    got = ngram_join.similar_texts(frame).select("class_id", "n_links").distinct().collect()
    assert got == [(0, 49)]


def test_links_of_small_families_in_parts_count_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_CHARS", 1000)
    rng = random.Random(6)
    frame = spark.createDataFrame([(2 * i + k, f"{text} end{k}", None, None) for i in range(12)
                                   for text in [" ".join(words(rng, 150))] for k in range(2)], SCHEMA)
    assert [r.n_links for r in ngram_join.similar_texts(frame).collect()] == [1] * 24


def test_rows_without_words_stand_alone(spark, tmp_path):
    texts = [None, None, "", "", "  ", "  ", "one two", "one two"]
    spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in ngram_join.document_classes(spark, str(tmp_path)).collect())
    assert got == [(i, i, 0) for i in range(6)] + [(6, 6, 1), (7, 6, 1)]
    kept = ngram_join.one_per_class(spark.read.parquet(str(tmp_path / "documents.parquet")))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(7))


def test_empty_tables(spark):
    frame = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ngram_join.one_per_class(frame).count() == 0
    assert decontamination.without_passages(frame, benchmark).count() == 0
    assert quality.accepted(frame, labels).count() == 0
    assert source_mixing.mixed_documents(frame).count() == 0
    assert sharding.assign_shards(frame).count() == 0


def edits(a, b):
    """Least edits that turn ``a`` into some part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(before + (x != y), row[j] + 1, row[j + 1] + 1)
    return min(row)


def test_passages_within_the_edit_budget_are_found(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, rng.randint(14, 60))) for _ in range(12)]
    rows = []
    for i, item in enumerate(items):
        for changes in (0, 2, 5, 9, 40):
            text = list(item)
            for _ in range(changes):
                text[rng.randrange(len(text))] = rng.choice(["", "q", "qq"])
            rows.append((len(rows), f"{' '.join(words(rng, 50))}. {''.join(text).upper()}\n{' '.join(words(rng, 50))}", None, None))
    rows += [(800, None, None, None), (801, "", None, None), (802, items[0][:len(items[0]) // 2], None, None)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "short")], "item_id long, text string")
    found = decontamination.with_passages(spark.createDataFrame(rows, SCHEMA), benchmark).select("doc_id", F.inline("passages")).collect()
    plain = lambda t: re.sub(r"[\W_]+", " ", (t or "").lower()).strip()
    want = {(r[0], i): edits(plain(item), plain(r[1])) for r in rows for i, item in enumerate(items)}
    budget = [min(int(len(plain(t)) * decontamination.EDIT_RATE), len(plain(t)) // decontamination.GRAM - 1) for t in items]
    assert {(r.doc_id, r.item_id) for r in found} == {k for k, n in want.items() if n <= budget[k[1]]}
    assert all(r.edits >= want[r.doc_id, r.item_id] for r in found)


def test_single_edits_at_both_ends_are_found_on_every_diagonal():
    rng = random.Random(4)
    plain = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    item = plain(80)
    index = decontamination.PassageIndex([(7, np.array([ord(c) for c in item], np.uint32))], decontamination.EDIT_RATE)
    changed = [item[:k] + item[k + 1:] for k in (3, 8, 72, 77)] + [item[:k] + "z" + item[k:] for k in (3, 8, 72, 77)]
    texts = [f"{plain(20 + offset)} {text} {plain(30)}" for text in changed for offset in range(2 * int(index.budgets[0]) + 2)]
    # One text a call, so that the diagonal depends on its own offset only.
    assert [[m["edits"] for _, m in index.search(pa.array([text]))] for text in texts] == [[1]] * len(texts)


def test_passages_are_found_at_the_borders_of_neighbouring_texts():
    rng = random.Random(6)
    plain = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    items = [plain(rng.randint(60, 120)) for _ in range(20)]
    index = decontamination.PassageIndex([(i, np.array([ord(c) for c in t], np.uint32)) for i, t in enumerate(items)], decontamination.EDIT_RATE)
    texts, want = [], []
    for i, item in enumerate(items):
        for text in (item[1:], item[:-1], item[2:-1], "x" + item[1:]):
            want.append((len(texts) + 1, i))
            texts += [plain(rng.randint(0, 30)), text]
    found = sorted((row, m["item_id"]) for row, m in index.search(pa.array(texts)))
    assert found == want


def test_short_items_are_found_as_whole_words(spark):
    rng = random.Random(9)
    items = ["Who is it?", "one two", "b-c d", "abcde", "word" * 9, "tiny", "Ünï côde", "one two"]
    texts = [" ".join(rng.choice([*items, "abcdef", "xone two", "one", "two", "b", "c", "d"]) for _ in range(rng.randint(0, 6))) for _ in range(120)]
    texts += [None, "", "abcde", "ABCDE.", "two\nabcde", "one"]
    plain = lambda t: re.sub(r"[\W_]+", " ", (t or "").lower()).strip()
    want = sorted((k, i) for k, t in enumerate(texts) for i, item in enumerate(items) if len(plain(item)) >= 5 and f" {plain(item)} " in f" {plain(t)} ")
    frame = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    found = decontamination.with_passages(frame, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).select("doc_id", F.inline("passages"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == want


def test_long_runs_without_spaces_take_little_time(spark):
    texts = ["x" * 1_000_000, "a@" + "b." * 100_000, "a@" + "b." * 50 + "com", "mail " + "y" * 50_000 + "@"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    started = time.monotonic()
    counts = {r.doc_id: r.n_entities for r in surrogates.with_surrogates(frame, "key").collect()}
    assert counts == {0: 0, 1: 0, 2: 1, 3: 0}
    assert time.monotonic() - started < 60


def test_quality_sample_is_widened_for_one_step_at_a_time():
    rows = 2 * quality.SAMPLE_PER_LABEL
    counts = (np.random.default_rng(1).random((rows, quality.TERMS)) ** 8).astype(np.float16)
    tracemalloc.start()
    try:
        vote = quality.NeighbourVote(counts, np.arange(rows) % 2, {0: rows, 1: rows})
        assert tracemalloc.get_traced_memory()[1] < 3 * rows * quality.TERMS * 4
    finally:
        tracemalloc.stop()
    assert vote.vectors.shape == (rows, quality.LATENT)


def test_quality_model_is_learned_outside_the_driver(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the sample came to the driver")

    monkeypatch.setattr(quality.NeighbourVote, "__init__", refuse)
    # Made-up texts, one of them twice.
    frame = spark.createDataFrame([(1, "plain words"), (2, "OTHER !!"), (2, "OTHER !!"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    vote = quality.fit(frame, labels)
    assert vote.labels.tolist() == [1, 0, 0] and vote.stands_for.tolist() == [2, 0.5, 0.5]
    assert quality.fit(frame, labels.where("doc_id = 3")) is None


def test_quality_vote_separates_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 60)) if i % 3 else " ".join(w.upper() + "!!" for w in words(rng, 60)), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    frame = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], SCHEMA)
    score = quality.quality_score(frame, labels.where(~quality.held_out()))
    got = frame.select("doc_id", quality.held_out().alias("held"), score.alias("score")).collect()
    assert all((r.score >= quality.ACCEPT) == (r.doc_id % 3 > 0) for r in got if r.held and r.doc_id < 400)
    assert [r.score for r in got if r.doc_id >= 900] == [quality.NO_EVIDENCE] * 2


def level_targets(sizes, weights, share, most):
    """Targets by repeated resharing of what is above the caps."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        level = rest / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        for s in over:
            fixed[s] = most * sizes[s]
            rest -= fixed[s]


def test_mix_comes_near_the_targets(docs):
    frame, rows = docs
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + size(r[1])
    mix = source_mixing.mix_sources(frame)
    docs_of = mix.documents.toPandas()
    targets = level_targets(sizes, source_mixing.WEIGHTS, source_mixing.SHARE, source_mixing.MAX_REPEATS)
    assert sorted(docs_of.groupby("lane").target.first()) == pytest.approx(sorted(targets.values()))
    pieces = mix.pieces().toPandas()
    taken = pieces.groupby("lane").words.sum()
    for lane, target in docs_of.groupby("lane").target.first().items():
        assert abs(taken.get(lane, 0) - target) <= 0.01 * sum(targets.values())
    by_doc = pieces.groupby(["lane", "start"]).words.sum().reset_index().merge(docs_of[docs_of["size"] > 0], on=["lane", "start"])
    assert (by_doc.words <= 2 * by_doc["size"]).all()


def test_small_sources_reach_their_own_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCKS_PER_SOURCE", 10)
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 50)), "large", None) for i in range(100)]
    rows += [(1000 + i, " ".join(words(rng, i + 1)), f"small{i}", None) for i in range(8)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = source_mixing.mix_sources(frame)
    targets = {r.lane: r.target for r in mix.documents.select("lane", "target").distinct().collect()}
    taken = {r.lane: r.words for r in mix.pieces().groupBy("lane").agg(F.sum("words").alias("words")).collect()}
    assert min(targets.values()) < mix.block_words / 10
    assert mix.slots.groupBy("slot").count().where("count > 1").isEmpty()
    assert all(0 <= taken.get(lane, 0) - target < 1 for lane, target in targets.items())
    uses = {r.doc_id: r["count"] for r in source_mixing.mixed_documents(frame).groupBy("doc_id").count().collect()}
    assert [uses.get(1000 + i) for i in range(8)] == [2] * 8


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_rows_without_keys_are_spread(spark):
    frame = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("n_chars"))
    assert sharding.assign_shards(frame, spread=["n_chars"]).select("shard").distinct().count() == len(sharding.SHARDS)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(docs, rule, tmp_path):
    ranks = [bytes([i]) for i in range(256)] + [b"ax", b"\nb", b" b", b"xy"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate(ranks)))
    frame, _ = docs
    more = frame.withColumn("text", F.concat(F.col("text"), F.lit("\nb é\n\nax")))
    for r in token_counts.with_token_counts(more, str(path), token_counts.line_cuts(F.col("text")), rule=rule).collect():
        assert sum(s.tokens for s in r.counts.sections) == pytest.approx(r.counts.tokens)
        assert "".join(r.text[s.start:s.start + s.length] for s in r.counts.sections) == (r.text or "") if r.text else r.counts.tokens == 0


def test_crossing_tokens_follow_the_rule():
    import numpy as np
    spans = np.array([0, 2]), np.array([2, 6])
    bounds = np.array([0, 3, 6])
    assert token_counts.attribute(*spans, bounds, "first").tolist() == [2, 0]
    assert token_counts.attribute(*spans, bounds, "most").tolist() == [1, 1]
    assert token_counts.attribute(*spans, bounds, "share").tolist() == [1.25, 0.75]


def test_joined_fields(spark):
    row = token_counts.joined_fields(spark.createDataFrame([("ab", None, "c")], "a string, b string, c string"), ["a", "b", "c"]).first()
    assert (row.text, row.cuts) == ("ab\n\nc", [3, 4])


def test_many_lines_take_linear_time(spark, tmp_path):
    # Every byte is its own token, so each two-character line holds two.
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + f" {i}".encode() for i in range(256)))
    frame = spark.range(1).select(F.expr("repeat('a\n', 300000)").alias("text"))
    start = time.monotonic()
    row = token_counts.with_token_counts(frame, str(path), token_counts.line_cuts(F.col("text"))).select("counts.tokens", F.size("counts.sections").alias("n")).first()
    assert tuple(row) == (600_000, 300_000) and time.monotonic() - start < 60


def luhn(number):
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_later_mentions_and_check_digits(spark):
    # Made-up people and card numbers.
    rows = [(1, "Mr. John Smith came. Smith said no; John Smith's Smithy stays, SMITH too. Mrs. Smith-Jones left, Smith-Jones that is."),
            (2, "Smith and John are strangers here."), (3, "Frau Smith"), (4, None), (5, ""),
            (6, "pay 4111 1111 1111 1111 or 5500-0000-0000-0004 or 4111111111111111")]
    made = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first, last, double = re.match(r"Mr\. (\S+) (\S+) came\. .* Mrs\. (\S+) left", made[1].text).groups()
    assert made[1].text == (f"Mr. {first} {last} came. {last} said no; {first} {last}'s Smithy stays, SMITH too. Mrs. {double} left, {double} that is.")
    assert len({first, last, double, "John", "Smith", "Smith-Jones"}) == 6 and made[1].n_entities == 6
    assert made[2].text == rows[1][1] and made[3].text == f"Frau {last}" and made[4].text is None and made[5].text == ""
    cards = re.fullmatch(r"pay (4\d{3} \d{4} \d{4} \d{4}) or (5\d{3}-\d{4}-\d{4}-\d{4}) or (4\d{15})", made[6].text).groups()
    assert all(luhn(c) for c in cards) and cards[0].replace(" ", "") == cards[2] != "4111111111111111"
