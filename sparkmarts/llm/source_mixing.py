"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and cut into blocks of equally
many words. The mix is a sequence of slots: slot ``i`` maps the golden-ratio point
``frac(i * phi)`` through the cumulative targets and so picks a source, which
keeps every stretch of the mix close to the targets. A slot's rank within its
source picks the block: after the last block the source starts over. A source
stops at its target, inside a block if need be; one that the points leave short,
as they can with a source smaller than a block, gets its last slots at the end.

Defined cases: a null source is a source of its own, last in order. A null or
wordless text has size 0 and is never taken. Sources without words get target
0, and an empty table gives an empty mix. Reruns give the same mix: ties in the
shuffle are repeated rows, which are interchangeable. Extra columns are not
read. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
WEIGHTS, SHARE, MAX_REPEATS = (3, 1, 2), 1.5, 2
BLOCKS_PER_SOURCE, MAX_BLOCK_WORDS = 1000, 1_000_000
RUNS, SLOTS_PER_RUN, CELLS = 4096, 4096, 4096
FIRST, LAST = Window.unboundedPreceding, Window.unboundedFollowing


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size) -> the same with ``lane``, the source's number, and ``target`` words.

    Sources in code-point order take ``weights`` in turn and share ``share``
    times all words. A target stops at ``max_repeats`` times its source, and
    the excess goes to the others by weight until none is above. That is the
    level L with sum(min(cap, L * weight)) = total; sorted by cap / weight, it is
    the level at the first source that stays below its cap.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    climb = Window.orderBy("ratio", "lane")
    ranked = (sizes.withColumn("lane", F.row_number().over(order))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 F.pmod(F.col("lane") - 1, F.lit(len(weights))) + 1))
              .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    left = (F.sum("source_size").over(climb.rowsBetween(FIRST, LAST)) * F.lit(float(share))
            - F.coalesce(F.sum("cap").over(climb.rowsBetween(FIRST, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(climb.rowsBetween(0, LAST))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(climb.rowsBetween(FIRST, LAST)))
            .select("source", "source_size", "lane", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def running_total(rows: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the lane's earlier rows, in order of ``run`` and then ``order``.

    Each run is summed apart and the runs are then added up, so a large lane isn't sorted in one task.
    """
    inside = Window.partitionBy("lane", "run").orderBy(*order).rowsBetween(FIRST, -1)
    ahead = Window.partitionBy("lane").orderBy("run").rowsBetween(FIRST, -1)
    runs = rows.groupBy("lane", "run").agg(F.sum(value).alias("total")).select(
        "lane", "run", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(runs, ["lane", "run"])
            .withColumn(name, F.col(name) + F.col("ahead")).drop("ahead"))


def drawn_slots(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """(slot, lane, nth): the source that each slot's point picks, and the slot's rank within it."""
    whole = Window.orderBy("lane")
    upper = F.sum("target").over(whole.rowsBetween(FIRST, 0)) / F.sum("target").over(whole.rowsBetween(FIRST, LAST))
    lanes = (targets.where("target > 0").withColumn("high", upper)
             .withColumn("low", F.coalesce(F.lag("high").over(whole), F.lit(0.0)))
             .withColumn("high", F.when(F.lead("lane").over(whole).isNull(), F.lit(1.0)).otherwise(F.col("high")))
             .select("lane", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")))
    points = (spark.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0)).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    picked = (points.join(lanes, "cell").where("low <= point and point < high")
              .select("slot", "lane", F.floor(F.col("slot") / SLOTS_PER_RUN).alias("run"), F.lit(1).alias("one")))
    return running_total(picked, ["slot"], "one", "nth").select("slot", "lane", "nth")


def schedule(drawn: DataFrame, targets: DataFrame, slots: int, sources: int, block_words: int) -> DataFrame:
    """The mix as (slot, lane, block, stop): a slot takes the words of its block that lie before ``stop``.

    Every source takes its target, rounded up to whole words. Slots past it stay
    empty, and slots that are missing for it follow after the others.
    """
    words, size, nth = F.ceil("target"), F.col("source_size"), F.col("nth")
    lanes = targets.where("target > 0").select("lane", size, words.alias("words"), F.ceil(size / block_words).alias("blocks")).withColumn(
        "needed", F.floor(F.col("words") / size) * F.col("blocks") + F.ceil(F.col("words") % size / block_words))
    have = F.coalesce("have", F.lit(0))
    missing = (lanes.join(drawn.groupBy("lane").agg(F.count("*").alias("have")), "lane", "left").where(have < F.col("needed"))
               .select("lane", have.alias("have"), F.explode(F.sequence(have, F.col("needed") - 1)).alias("nth"))
               .select((slots - 1 + (nth - F.col("have")) * sources + F.col("lane")).alias("slot"), "lane", "nth"))
    block = F.pmod("nth", "blocks")
    stop = F.least((block + 1) * block_words, size, F.col("words") - F.floor(nth / F.col("blocks")) * size)
    return drawn.union(missing).join(lanes, "lane").where("nth < needed").select("slot", "lane", block.alias("block"), stop.alias("stop"))


@dataclass
class Mix:
    """``documents``: doc_id, row_key, size, source_size, target, lane, start (first word's place in its source).
    ``slots``: slot, lane, block, stop. A block is ``block_words`` words of its lane, and a slot takes those before ``stop``."""
    documents: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The mix itself: (slot, lane, start, words), the words of each document that each slot takes."""
        words = F.lit(self.block_words)
        spans = self.documents.where("size > 0").select("lane", "start", "size", F.explode(F.sequence(
            F.floor(F.col("start") / words), F.floor((F.col("start") + F.col("size") - 1) / words))).alias("block"))
        taken = F.least(F.col("start") + F.col("size"), F.col("stop")) - F.greatest("start", F.col("block") * words)
        return spans.join(self.slots, ["lane", "block"]).select("slot", "lane", "start", taken.alias("words")).where("words > 0")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> Mix:
    """Plan the mix of ``docs`` (doc_id, source, text)."""
    work = Workspace(docs.sparkSession, "source-mixing")
    sized = work.save(docs.select("doc_id", "source", row_key().alias("row_key"),
                                  F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = work.save(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                       weights, share, max_repeats), "targets")
    total, sources = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    block_words = max(1, min(MAX_BLOCK_WORDS, int(total / (BLOCKS_PER_SOURCE * max(sources, 1)))))
    known = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop("source")
    placed = running_total(known.withColumn("run", F.pmod("row_key", F.lit(RUNS))), ["row_key", "size"], "size", "start").drop("run")
    slots = round(total / block_words)
    drawn = work.save(drawn_slots(docs.sparkSession, targets, slots), "drawn")
    return Mix(placed, work.save(schedule(drawn, targets, slots, sources, block_words), "slots"), block_words)


def row_key():
    """Shuffle key of a document row; only repeated rows share one."""
    return F.xxhash64("doc_id", "source", "text")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """Whole documents of the mix: each comes as often as its first word. Columns are kept."""
    mix = mix_sources(docs, **settings)
    stops = mix.slots.groupBy("lane", "block").agg(F.collect_list("stop").alias("stops"))
    first_word = F.size(F.filter("stops", lambda stop: stop > F.col("start")))
    times = (mix.documents.where("size > 0").withColumn("block", F.floor(F.col("start") / mix.block_words)).join(stops, ["lane", "block"])
             .withColumn("uses", first_word).where("uses > 0")
             .groupBy("row_key").agg(F.max("uses").alias("uses")).select(F.col("row_key").alias("__key"), F.col("uses").alias("__uses")))
    return (docs.withColumn("__key", row_key()).join(times, "__key")
            .withColumn("__use", F.explode(F.sequence(F.lit(1), F.col("__uses")))).select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size in words, its source's size and target, and the words that the mix takes of it."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = mix.pieces().groupBy("lane", "start").agg(F.sum("words").alias("taken"))
    # Wordless documents share their start with the next document.
    docs = mix.documents.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    return docs.join(taken, ["lane", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
