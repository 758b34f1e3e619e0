"""Mixing sources to target weights along a training curriculum.

Each source has a mean weight and a ramp: its weight over training time ``t`` in
[0, 1] is ``weight * (1 + ramp * (2 t - 1))``. The word budget is shared by weight; no
source gives more than ``max_passes`` times its words, and what it can't give is
shared again among the others.

Within a source, documents stand in a random but repeatable order, and the words
before a document are its supply position. The source's cumulative demand over time
is the integral of its weight; inverting it at the supply position gives the time at
which the document is trained on. Sorting by that time gives the curriculum.

The running word counts of a source are worked out per hash bucket and stitched by a
table of bucket totals, so a source with most of the documents is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.llm.tables import join_null_safe, word_count
from kessler.session import stored

BUDGET = 1.5
MAX_PASSES = 2
BUCKETS = 4096


def source_plan(docs: DataFrame, source: str = "source", weights=(3.0, 1.0, 2.0), ramps=(0.5, -0.5, 0.0)) -> DataFrame:
    """``(source, weight, ramp)``: sources by name, null last, with weights and ramps dealt in turn."""
    names = docs.select(F.col(source).cast("string").alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("turn", turn).select(
        "source", _in_turn(weights).alias("weight"), _in_turn(ramps).alias("ramp")
    )


def _in_turn(values) -> Column:
    return F.get(F.array(*map(F.lit, values)), (F.col("turn") % len(values)).cast("int"))


def mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often and when each document is used.

    ``plan`` holds ``source``, ``weight`` (positive) and ``ramp`` (-1 to 1), one row
    per source. ``budget`` is the mix's size as a multiple of all words, at most
    ``max_passes``. Returns for every row of ``docs``: ``doc_id``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words the mix takes, repeats counted) and
    ``positions`` (ascending training times in [0, 1], one per use), besides
    ``source`` and ``row_hash``.

    Documents are taken whole. All of a source's documents are used equally often,
    some once more. What is then left of the target is filled with further documents,
    the longest that fit first, so a source misses its target by less than its shortest
    remaining document. Null and empty texts have
    no words and are used with their neighbours. A null source is a source. Rows
    repeated in full are used equally often. Sources without a row in ``plan`` are
    left out of the mix and of the result.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(doc_id, text).alias("row_hash"),
    )
    rows = stored(
        sized.groupBy("doc_id", "source", "size", "row_hash").agg(F.count("*").alias("copies")).withColumn(
            "bucket", F.pmod("row_hash", F.lit(BUCKETS))
        ),
        "sized",
    )
    targets = stored(source_targets(rows, plan, budget, max_passes), "targets")
    in_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("source", "bucket")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
        .select("source", "bucket", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("before_bucket"))
    )
    in_bucket = (
        Window.partitionBy("source", "bucket").orderBy("row_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn(
        "before", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(in_bucket), F.lit(0))
    )
    placed = join_null_safe(placed, buckets, ["source", "bucket"])
    placed = placed.withColumn("offset", F.col("before") + F.col("before_bucket")).drop("before", "before_bucket")
    placed = join_null_safe(placed, targets, ["source"])
    words = F.col("size") * F.col("copies")
    # The others can't fill the last pass without a document longer than what it leaves out.
    needed = (words > F.col("source_size") - F.col("rest")) & (words <= F.col("rest"))
    needed_words = join_null_safe(rows, targets, ["source"]).where(needed).groupBy("source").agg(F.sum(words).alias("needed_words"))
    placed = join_null_safe(placed, needed_words, ["source"], "left")
    fits = F.col("offset") + words <= F.col("rest") - F.coalesce("needed_words", F.lit(0))
    placed = stored(placed.withColumn("extra", needed | fits), "placed")

    gaps = placed.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("extra"), words).otherwise(0))).alias("gap")
    )
    left = join_null_safe(placed.where(~F.col("extra")).withColumn("words", words), gaps, ["source"])
    fillers = stored(_fillers(left), "fillers")
    still_open = join_null_safe(
        left, fillers.groupBy("source").agg(F.sum("words").alias("filled")), ["source"], "left"
    ).withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0)))
    still_open = join_null_safe(still_open, fillers.select("source", "row_hash", "doc_id"), ["source", "row_hash", "doc_id"], "left_anti")
    miss = F.abs(F.col("words") - F.col("gap"))
    last = (
        still_open.where(miss < F.col("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "row_hash", "doc_id")).alias("last"))
        .select("source", "last.row_hash", "last.doc_id")
    )
    filling = fillers.select("source", "row_hash", "doc_id").unionByName(last).withColumn("fills", F.lit(True))
    chosen = join_null_safe(placed, filling, ["source", "row_hash", "doc_id"], "left")
    is_filler = F.coalesce("fills", F.lit(False))
    uses = F.col("passes") + (F.col("extra") | is_filler).cast("int")
    return (
        chosen.withColumn("uses", uses)
        .withColumn("use", F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1)).otherwise(F.array().cast("array<int>")))
        .withColumn("positions", F.transform("use", lambda use: _time_of(_demand(use), F.col("ramp"))))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), "positions", "source", "row_hash"
        )
    )


def _fillers(left: DataFrame) -> DataFrame:
    """``(source, row_hash, doc_id, words)``: documents that fill each source's ``gap``, the longest that fit first.

    How many documents of each length are taken follows from their counts alone; the
    documents themselves are then the first ones of that length by hash.
    """
    fitting = left.where((F.col("words") > 0) & (F.col("words") <= F.col("gap")))
    lengths = fitting.groupBy("source", "words").agg(F.count("*").alias("n"), F.first("gap").alias("gap"))
    by_length = lengths.groupBy("source").agg(
        F.first("gap").cast("double").alias("gap"), F.sort_array(F.collect_list(F.struct("words", "n")), asc=False).alias("lengths")
    )
    nothing = F.array().cast("array<struct<words:bigint,n:bigint>>")

    def take(state: Column, length: Column) -> Column:
        n = F.least(length["n"], F.floor(state["gap"] / length["words"]))
        taken = F.when(n > 0, F.array(F.struct(length["words"].alias("words"), n.alias("n")))).otherwise(nothing)
        return F.struct((state["gap"] - n * length["words"]).alias("gap"), F.concat(state["taken"], taken).alias("taken"))

    filled = F.aggregate("lengths", F.struct(F.col("gap"), nothing.alias("taken")), take)
    wanted = by_length.select("source", F.inline(filled["taken"]))
    found = join_null_safe(fitting.select("source", "words", "bucket", "row_hash", "doc_id"), wanted, ["source", "words"])
    for group in (["source", "words", "bucket"], ["source", "words"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("row_hash", "doc_id"))
        found = found.withColumn("place", place).where("place <= n")
    return found.select("source", "row_hash", "doc_id", "words")


def source_targets(rows: DataFrame, plan: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Word target of each source, with its full passes and the rest of a pass.

    Sources run dry in the order of what they can give per weight, so the common level
    at which the budget is used up is found in one pass over the sources.
    """
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    table = join_null_safe(sizes, plan.select("source", "weight", "ramp"), ["source"])
    dries_up = (max_passes * F.col("source_size") / F.col("weight")).alias("dries_up")
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy("dries_up", "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        budget * F.sum("source_size").over(everything) - F.coalesce(max_passes * F.sum("source_size").over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    levelled = table.select("*", dries_up).withColumn("level", level)
    # The first source that doesn't run dry sets the level for all after it.
    common = F.min(F.when(F.col("level") <= F.col("dries_up"), F.struct("dries_up", "source", "level"))).over(everything)
    target = F.least(
        max_passes * F.col("source_size").cast("double"), F.coalesce(common.getField("level") * F.col("weight"), F.lit(float("inf")))
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    return (
        levelled.withColumn("target", target)
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .select("source", "source_size", "ramp", "target", "passes", "rest")
    )


def _demand(use: Column) -> Column:
    """Share of its source's target that is used up before a document's ``use``-th turn, from 0."""
    words = use * F.col("source_size") + F.col("offset")
    return F.when(F.col("target") > 0, F.least(F.lit(1.0), words / F.col("target"))).otherwise(0.0)


def _time_of(share: Column, ramp: Column) -> Column:
    """The time at which a source has been asked for ``share`` of its words: the inverse of its demand."""
    return F.when(share <= 0, F.lit(0.0)).otherwise(
        2 * share / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share))
    )


def curriculum(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` uses it, range-sorted by training time."""
    uses = mixed.select(
        F.col("row_hash").alias("_row_hash"), F.col("doc_id").alias("_doc_id"), F.col("positions").alias("_positions")
    ).distinct()
    keyed = docs.withColumn("_hash", F.xxhash64(doc_id, text))
    return (
        keyed.join(uses, (F.col("_hash") == F.col("_row_hash")) & keyed[doc_id].eqNullSafe(F.col("_doc_id")))
        .withColumn("_position", F.explode("_positions"))
        .orderBy("_position", "_hash")
        .select(*[docs[c] for c in docs.columns])
    )
