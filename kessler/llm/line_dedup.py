"""Removing runs of lines that already occurred earlier in the corpus.

Lines are hashed, and a window is the shortest run of lines with ``min_words`` words
that starts or ends at a given line. The line with the least hash in a window is its
fingerprint: the same run of lines has the same fingerprint wherever it stands, so
every repeated run of ``min_words`` words or more has one that stands at several places.

Windows around other fingerprints, which are most, are set aside. The rest are joined to
the first place where their lines occur. A match extends both ways through the windows
that begin or end at the neighbouring lines, so it reaches exactly as far as the lines
repeat. All places but the first lose these lines. Short common lines stay, unless they
lie in such a run.

Only the first place is kept per window, summed up before the shuffle, so a passage
that occurs in a third of all documents makes no pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.llm.tables import join_null_safe
from kessler.session import stored

MIN_WORDS = 50
BASE = 0x9E3779B97F4A7C15


def windows(text: str, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(line hashes, first lines, last lines)`` of a text and its distinct windows."""
    lines = text.split("\n")
    hashes = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) for line in lines], np.uint64)
    words = np.concatenate(([0], np.cumsum([len(line.split()) for line in lines])))
    every = np.arange(len(lines))
    # First line end with enough words from each start, and last start with enough before each end.
    end = np.searchsorted(words, words[:-1] + min_words) - 1
    start = np.searchsorted(words, words[1:] - min_words, "right") - 1
    forward, backward = end < len(lines), start >= 0
    first, last = np.concatenate([every[forward], start[backward]]), np.concatenate([end[forward], every[backward]])
    return hashes, *np.divmod(np.unique(first * len(lines) + last), len(lines))


def window_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(fingerprints, contents)`` of windows: the first line with the least hash, and a hash of all lines in order.

    Both come from tables over all lines, so windows that hold many blank lines cost
    no more than others.
    """
    # Contents are polynomials in BASE modulo 2**64, moved to begin at power 0.
    steps = np.full((2, len(hashes)), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    powers, back = np.cumprod(steps, axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    contents = (sums[last + 1] - sums[first]) * back[first]

    # Lines in order of hash, then place. A window's least is the lesser of two overlapping spans of a power of two.
    size, least = last - first + 1, np.empty(len(first), np.int64)
    span, width = np.unique(hashes, return_inverse=True)[1] * len(hashes) + np.arange(len(hashes)), 1
    while width <= size.max(initial=0):
        here = (size >= width) & (size < 2 * width)
        least[here] = np.minimum(span[first[here]], span[last[here] - width + 1])
        span, width = np.minimum(span[:-width], span[width:]), 2 * width
    return least % len(hashes), contents


def _window_rows(min_words: int):
    names = ["doc_id", "row_hash", "first_line", "last_line", "fingerprint_line", "fingerprint", "lines"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, first, last, at_line, least, content = [], [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                hashes, starts, ends = windows(text.as_py() or "", min_words)
                source += [i] * len(starts)
                first.append(starts)
                last.append(ends)
                fingerprints, contents = window_hashes(hashes, starts, ends)
                at_line.append(fingerprints)
                least.append(hashes[fingerprints])
                content.append(contents)
            if source:
                at = pa.array(source, pa.int32())
                hashed = [pa.array(np.concatenate(x).view(np.int64)) for x in (least, content)]
                spans = [pa.array(np.concatenate(x).astype(np.int32)) for x in (first, last, at_line)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *spans, *hashed], names)

    return rows


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, row_hash, runs)``: documents with runs of lines that occur earlier.

    ``runs`` lists ``(first_line, last_line)`` from 0, in order; runs may overlap.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, text).alias("row_hash"), F.col(text).cast("string").alias("text")
    )
    found = stored(
        rows.mapInArrow(
            _window_rows(min_words),
            "doc_id long, row_hash long, first_line int, last_line int, fingerprint_line int, fingerprint long, lines long",
        ),
        "line-windows",
    )
    stands = F.struct("doc_id", "row_hash", "fingerprint_line")
    repeated = found.groupBy("fingerprint").agg(F.min(stands).alias("least"), F.max(stands).alias("greatest"))
    repeated = repeated.where("least <> greatest").select("fingerprint")
    found = stored(found.join(repeated, "fingerprint", "left_semi"), "repeated-windows")
    # Null ids come last, so that a document with an id keeps its lines.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash", "first_line", "last_line")
    first = stored(
        found.groupBy("fingerprint", "lines").agg(F.min(place).alias("first"), F.max(place).alias("latest"))
        .where("first <> latest").drop("latest"),
        "first-places",
    )
    same_text = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.row_hash") == F.col("row_hash"))
    later = found.join(first, ["fingerprint", "lines"]).where(~same_text | (F.col("first_line") > F.col("first.last_line")))
    return later.groupBy("doc_id", "row_hash").agg(F.array_sort(F.collect_set(F.struct("first_line", "last_line"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later repeats of line runs removed from ``text``; adds ``dropped_lines``.

    Documents are ordered by ``doc_id``; the first place of a run keeps it. A document
    whose lines all occurred earlier stays with an empty text. Rows repeated in full
    count as one document and change alike. Null texts stay null, other columns stay
    as they are.
    """
    runs = repeated_lines(docs, min_words, doc_id, text).withColumnsRenamed(
        {"doc_id": "_doc_id", "row_hash": "_row_hash", "runs": "_runs"}
    )
    keyed = docs.withColumns({"_doc_id": F.col(doc_id).cast("long"), "_row_hash": F.xxhash64(doc_id, text)})
    joined = join_null_safe(keyed, runs, ["_doc_id", "_row_hash"], "left").withColumn(
        "_lines", F.when(F.col("_runs").isNotNull(), F.split(F.col(text), "\n", -1))
    )

    def lines_before(i: Column) -> Column:
        """Lines between run ``i`` and the one before; no run lies inside another, so both ends ascend."""
        start = F.coalesce(F.get("_runs", i - 1)["last_line"] + 1, F.lit(0))
        end = F.coalesce(F.get("_runs", i)["first_line"], F.size("_lines"))
        return F.slice("_lines", start + 1, F.greatest(end - start, F.lit(0)))

    kept = joined.withColumn("_kept", F.flatten(F.transform(F.sequence(F.lit(0), F.size("_runs")), lines_before)))
    changed = F.col("_runs").isNotNull()
    return kept.select(
        *[F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns],
        F.when(changed, F.size("_lines") - F.size("_kept")).otherwise(0).alias("dropped_lines"),
    )
