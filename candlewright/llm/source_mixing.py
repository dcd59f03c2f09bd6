"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot k takes the point frac(k * golden ratio); cumulative weights cut
the unit interval into one section per source, and the section that the point falls in says
whose turn it is. Every stretch of the mix so holds each source almost exactly by its weight.
Within a source, slots are ranked and share the source's target evenly: each takes the next words
of the source's documents in shuffled order, from the start again after the last one. A source
with a small target gets a few short slots, so that it is never left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
GOLDEN = 0.6180339887498949
RANK_RUN = 65536
#: Slots that a source has at least. Any section as wide as two slots holds a point.
LEAST_SLOTS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size and target (words) of every source; one row per source.

    Sources in code point order, null last, take the weights in turn. The targets add up to
    ``share`` times all words. A target stops at ``most`` times its source's size and what it
    would have had beyond goes to the others by weight: sources are taken in order of size over
    weight, so each one sees what the ones that stop before it leave over.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("weight", weight.cast("double"))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("left", share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(onward))
            .withColumn("place", F.row_number().over(by_need))
            .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct("place", "level")))
                        .over(everything).getField("level"))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def running_before(df: DataFrame, group: str, bucket: str, order: list[str], value, name: str) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows, where ``bucket`` leads the order.

    Buckets are summed first, so no task sorts a whole group.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    sums = sums.withColumn("_base", F.coalesce(F.sum("_sum").over(
        earlier(Window.partitionBy(group).orderBy(bucket))), F.lit(0))).drop("_sum")
    inner = F.coalesce(F.sum(value).over(earlier(Window.partitionBy(group, bucket).orderBy(*order))), F.lit(0))
    return (df.withColumn(name, inner).join(sums, [group, bucket])
            .withColumn(name, F.col(name) + F.col("_base")).drop("_base"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """slot, source_id and rank (among the source's slots, from 0) of every slot of the mix.

    ``sources`` has source_id and target; one row per source. A slot stands for about
    ``block_words`` words, or fewer in sources with less than ``LEAST_SLOTS`` times as many.
    """
    spark = sources.sparkSession
    upto = Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    width = F.greatest(F.col("target") / block_words, F.lit(float(LEAST_SLOTS)))
    sections = sources.where("target > 0").withColumn("high", F.sum(width).over(upto))
    total = sections.agg(F.max("high")).first()[0] or 0
    bounds = sections.agg(F.sort_array(F.collect_list(F.struct("high", "source_id"))).alias("bounds"))
    # One row that holds every source's section, for a lookup in each slot.
    section = F.expr("filter(bounds, b -> b.high > point * total_slots)[0]")
    slots = (spark.range(math.ceil(total)).withColumnRenamed("id", "slot")
             .withColumn("point", F.expr(f"(slot * {GOLDEN}D) % 1D")).withColumn("total_slots", F.lit(float(total)))
             .join(F.broadcast(bounds)).withColumn("section", section)
             .select("slot", F.col("section.source_id"), F.expr(f"slot div {RANK_RUN}").alias("run")))
    ranked = running_before(slots.withColumn("one", F.lit(1)), "source_id", "run", ["slot"], "one", "rank")
    return ranked.select("slot", "source_id", F.col("rank").cast("long").alias("rank"))


def mix_segments(sized: DataFrame, sources: DataFrame, block_words: int, most: int) -> DataFrame:
    """Which words of which document fill each slot: slot, row_id, first_word, n_words, offset."""
    turns = stored(schedule(sources, block_words), "schedule")
    # The source's first ``longer`` slots take one word more than the others.
    shares = (sources.join(turns.groupBy("source_id").agg(F.count("*").alias("slots")), "source_id")
              .withColumn("words", F.round("target").cast("long"))
              .selectExpr("source_id", "source", "source_size", "words", "words div slots AS each",
                          "words % slots AS longer"))
    spread = sized.join(shares, F.expr("sized_source <=> source")).drop("source")
    placed = running_before(spread.where("size > 0").withColumn("part", F.pmod("shuffle", F.lit(1024))), "source_id",
                            "part", ["shuffle", "size", "row_id"], "size", "first")
    rank_at = lambda word: (f"if({word} < longer * (each + 1), {word} div (each + 1), "
                            f"longer + ({word} - longer * (each + 1)) div greatest(each, 1))")
    read = (placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
            .withColumn("begin", F.expr("first + pass * source_size"))
            .withColumn("end", F.expr("least(begin + size, words)")).where("begin < end"))
    cut = (read.withColumn("rank", F.explode(F.expr(f"sequence({rank_at('begin')}, {rank_at('(end - 1)')})")))
           .withColumn("slot_begin", F.expr("rank * each + least(rank, longer)"))
           .withColumn("low", F.greatest("begin", "slot_begin"))
           .withColumn("high", F.expr("least(end, slot_begin + each + if(rank < longer, 1, 0))")))
    return cut.join(turns, ["source_id", "rank"]).select(
        "slot", "row_id", (F.col("low") - F.col("begin")).alias("first_word"),
        (F.col("high") - F.col("low")).alias("n_words"), (F.col("low") - F.col("slot_begin")).alias("offset"))


def sized_documents(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source, size in words, a stable shuffling key and the ``carry`` columns of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("sized_source"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), *carry)
            .withColumn("shuffle", F.xxhash64("doc_id", "sized_source", F.lit("mix")))
            .withColumn("row_id", F.monotonically_increasing_id()))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
                block_words: int = 64, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document's words.

    Returns doc_id, source, size, source_size, target (the source's) and taken (words, repeats
    counted), one row per document. No document gives more than ``most`` times its size, and runs
    over the same documents agree. Null texts and texts without words have size 0 and are never
    taken; null is a source of its own; repeated rows are mixed as separate documents.
    Extra columns are ignored, except for those named in ``carry``, which the result repeats; an
    empty table gives an empty result.
    """
    sized = stored(sized_documents(docs, carry), "sized")
    targets = source_targets(sized.withColumnRenamed("sized_source", "source"), weights, share, most)
    sources = stored(targets.withColumn("source_id", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last()))), "sources")
    taken = mix_segments(sized, sources, block_words, most).groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (sized.join(sources, F.expr("sized_source <=> source")).join(taken, "row_id", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), *carry))
