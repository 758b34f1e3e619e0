"""Phrases whose words belong together, from a weighted de Bruijn graph of the corpus.

Texts are cut into pieces at punctuation and line ends. Every run of four words in a
piece is an edge between its first and its last three words; its weight is how often it
occurs.

1. Word pairs are counted by a hash of 64 bits. A phrase can't be more frequent than the
   pairs in it, so a piece also ends between two words that rarely meet. This loses no
   frequent phrase and leaves few edges.
2. Each place where a word begins gives up to four words from there on, fewer near the
   end of a piece. A shorter phrase occurs as often as edges flow out of its node, plus
   the pieces that end with it; so summing these rows by their first three, two and one
   words gives exact counts.
3. Where everything that enters a node leaves by one edge, the node is only a stop on
   the way. Such unary paths are compacted into one passage with one count.
4. A phrase is scored at its weakest cut. A phrase that mostly occurs inside a longer one
   is dropped; compacted passages stand in for the edges along them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.session import stored

MIN_COUNT = 30
TOP = 2_000
#: A phrase is dropped if this share of it, in percent, lies inside one longer phrase.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
LONGEST = 4

PIECE_END = r"[.,;:!?\n\x0B\f\r]"
WORD_GAP = r"[ \t]"

#: Text that one counted block holds, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Bits of the table of frequent pairs: 16 for each pair, up to 32 MB. A fuller table only lets more pairs through.
MOST_PAIR_BITS = 1 << 28
_BITMAP_ROW = 1 << 15


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Words of a batch ``(lang, text)``: their language, the word, the key of the pair that it begins, and
    whether the next word follows it in the same piece."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(batch.column(1)), PIECE_END)
    words = pc.split_pattern_regex(pc.list_flatten(pieces), WORD_GAP)
    piece = pc.list_parent_indices(words)
    lang = pc.take(batch.column(0), pc.take(pc.list_parent_indices(pieces), piece))
    words = pc.list_flatten(words)
    real = pc.greater(pc.binary_length(words), 0)
    words, lang, piece = pc.filter(words, real), pc.filter(lang, real), pc.filter(piece, real).to_numpy()
    follows = np.append(piece[1:] == piece[:-1], False)[: len(words)]
    hashed = _hashes(words)
    key = _hashes(lang) + hashed * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashed, -1) * np.uint64(0xC2B2AE3D27D4EB4F)
    return lang, words, key, follows


def _hashes(strings: pa.Array) -> np.ndarray:
    coded = pc.dictionary_encode(strings)
    each = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)
    return each[coded.indices.to_numpy()] if len(each) else np.empty(0, np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            read = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, read + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit table that has every pair of ``docs(lang, text)`` with ``min_count``, and few others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            _, _, key, follows = _words(batch)
            pairs, n = np.unique(key[follows], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n, pa.int32())], ["pair", "n"])

    pairs = docs.mapInArrow(counted, "pair long, n int").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.where(F.col("n") >= min_count).select("pair"), "frequent-pairs")
    size = min(MOST_PAIR_BITS, max(_BITMAP_ROW, 1 << (16 * pairs.count()).bit_length()))
    bit = F.col("pair").bitwiseAND(F.lit(size - 1).cast("long"))
    rows = (
        pairs.groupBy(F.shiftright(bit, 15).alias("row"))
        .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(_BITMAP_ROW - 1).cast("long"))).alias("bits"))
        .collect()
    )
    table = np.zeros((size // _BITMAP_ROW, _BITMAP_ROW // 8), np.uint8)
    for r in rows:
        table[r.row] = np.frombuffer(r.bits, np.uint8)
    return table.ravel()


def edge_counts(batch: pa.RecordBatch, table: np.ndarray) -> pa.Table:
    """``(lang, gram, n)``: up to four words from every word of ``(lang, text)`` on, within its piece."""
    lang, words, key, follows = _words(batch)
    bit = (key & np.uint64(8 * len(table) - 1)).astype(np.int64)
    follows = follows & (table[bit >> 3] >> (bit & 7) & 1).astype(bool)
    grams, joined = [words], np.ones(len(words), bool)
    for k in range(1, min(LONGEST, len(words))):
        joined = joined & np.append(follows[k - 1 :], np.zeros(k - 1, bool))
        shifted = pa.concat_arrays([words.slice(k), pa.nulls(k, words.type)])
        grams.append(pc.if_else(pa.array(joined), shifted, pa.scalar(None, words.type)))
    gram = pc.binary_join_element_wise(*grams, " ", null_handling="skip")
    counts = pa.table({"lang": lang, "gram": gram}).group_by(["lang", "gram"], use_threads=False).aggregate([([], "count_all")])
    return counts.select(["lang", "gram", "count_all"]).rename_columns(["lang", "gram", "n"])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, n)``: how often every word occurs, and every phrase of two to four words with ``min_count``."""
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    table = frequent_pairs(rows, min_count)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            yield from edge_counts(batch, table).combine_chunks().to_batches()

    edges = rows.mapInArrow(counted, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    begins = F.expr("transform(sequence(1, size(split(gram, ' '))), k -> substring_index(gram, ' ', k))")
    flow = edges.select("lang", "n", F.explode(begins).alias("phrase")).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return flow.where(~F.contains("phrase", F.lit(" ")) | (F.col("n") >= min_count))


def passages(counts: DataFrame) -> DataFrame:
    """``(lang, passage, n)``: the edges of ``counts`` with unary paths compacted.

    An edge follows another if the node between them is as frequent as both. Pieces begin
    and end, so such a path can't run in a circle. Every round doubles the stretch that an
    edge knows, until each knows the first edge of its path.
    """
    first, last = F.substring_index("phrase", " ", LONGEST - 1), F.substring_index("phrase", " ", 1 - LONGEST)
    edges = counts.where(_length("phrase") == LONGEST)
    nodes = counts.where(_length("phrase") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    before = edges.select("lang", F.col("phrase").alias("previous"), last.alias("node"), "n")
    after = edges.select("lang", "phrase", first.alias("node"), "n")
    linked = after.join(nodes, ["lang", "node", "n"]).join(before, ["lang", "node", "n"]).select("lang", "phrase", "previous")
    known = stored(
        edges.join(linked, ["lang", "phrase"], "left").select(
            "lang", "phrase", "n", F.coalesce("previous", "phrase").alias("head"), F.col("previous").isNotNull().cast("long").alias("steps")
        ),
        "paths",
    )
    reach = None
    while (now := known.agg(F.sum("steps")).first()[0]) != reach:
        reach = now
        further = known.select("lang", F.col("phrase").alias("head"), F.col("head").alias("far"), F.col("steps").alias("more")).where("more > 0")
        known = stored(
            known.join(further, ["lang", "head"], "left").select(
                "lang", "phrase", "n", F.coalesce("far", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            ),
            "paths",
        )
    tail = F.when(F.col("steps") > 0, F.substring_index("phrase", " ", -1)).otherwise(F.col("phrase"))
    ordered = F.array_sort(F.collect_list(F.struct("steps", tail.alias("words"))))
    return known.groupBy("lang", "head", "n").agg(F.array_join(ordered["words"], " ").alias("passage")).select("lang", "passage", "n")


def _length(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _big(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def _covered(candidates: DataFrame, paths: DataFrame) -> DataFrame:
    """``(lang, phrase, cover)``: the count of the most frequent longer phrase around a phrase."""
    longer = paths.select("lang", F.split("passage", " ").alias("words"), "n", F.lit(LONGEST - 1).alias("most")).union(
        candidates.where(_length("phrase") == 3).select("lang", F.split("phrase", " "), "n", F.lit(2))
    )
    inside = F.expr(
        "flatten(transform(sequence(2, most), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    return longer.select("lang", "n", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("cover"))


def _cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, phrase, l, r, score)``: every candidate at its weakest cut, the earliest of equals."""
    parts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")).alias("k"))
    halves = F.array(
        F.struct(F.lit(True).alias("left"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
        F.struct(F.lit(False).alias("left"), F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("part")),
    )
    counted = (
        parts.select("lang", "phrase", "a", "k", F.inline(halves))
        .join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
    )
    score = F.expr(f"({SCORE_SCALE} * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = counted.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that hold together best.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` the
    language's words. The score is ``2,000,000 a / (l + r)``, rounded down.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time.
    Phrases that tie in score and count are ordered by their UTF-8 bytes. Languages without
    a phrase of ``min_count`` have no row; extra columns are ignored.
    """
    counts = stored(phrase_counts(docs, min_count, text, lang), "phrase-counts")
    totals = counts.where(_length("phrase") == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count)
    candidates = frequent.where(_length("phrase") > 1)
    cover = _covered(candidates, passages(counts))
    inside = 100 * _big("cover") >= COVERED_PERCENT * _big("n")
    alone = candidates.join(cover, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))).select("lang", "phrase", "n")
    scored = _cuts(alone, frequent)
    # The best of each part first, so that no language is sorted whole in one task.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
