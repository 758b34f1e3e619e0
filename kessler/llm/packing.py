"""Packing tokenised documents into fixed-length training sequences by best-two-fit.

Documents are tokenised, closed with an end token, and only those longer than a
sequence are cut. Each piece then needs a place in a sequence. Sequences are filled
greedily with the longest piece that still fits. When none fits the gap, the
sequence's shortest piece is taken out again and replaced by the two unpacked pieces
that fill the larger gap most tightly, if they fill it better.

Pieces are dealt to blocks by a hash, and each block is packed in one task, so a
task's memory doesn't depend on the corpus. A block wastes one part-filled sequence
at most beside what its pieces leave over.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.session import stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
BLOCK_PIECES = 4096
#: Documents whose full-length pieces share a task.
LONG_DOCUMENTS = 64
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: How the vocabulary's texts are cut before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNSPLIT = r"[\s\S]+"
END_OF_TEXT = "<|endoftext|>"
#: What \s stands for in SPLIT.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: SPLIT can't match white space of about a million characters, so runs from this length on are cut out first.
LONG_SPACE = 100_000


@lru_cache(maxsize=4)
def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """Byte-level BPE from the lines of a rank file; the end-of-text mark has the next free id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=split, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(text: str, ranks: bytes, long_space: int = LONG_SPACE) -> np.ndarray:
    """Token ids of a text, however long its white space is."""
    encode = encoding(ranks).encode_to_numpy
    if len(text) < long_space:
        return encode(text, allowed_special="all")
    parts, done = [], 0
    for run in re.finditer(f"(?<!{SPACE}){SPACE}{{{long_space},}}", text):
        # The last character of a run belongs to the word after it.
        followed = run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end())
        end = run.end() - followed
        parts += [
            encode(text[done : run.start()], allowed_special="all"),
            encoding(ranks, UNSPLIT).encode_to_numpy(text[run.start() : end]),
        ]
        done = end
    return np.concatenate([*parts, encode(text[done:], allowed_special="all")])


def tokenised_pieces(
    docs: DataFrame,
    ranks_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    with_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    place: Column | None = None,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` and, if asked for, ``ids`` of every piece.

    ``place``, a number that orders the documents, is added as a column if given.

    A document's first piece takes what the others, all of full length, leave.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary of fixed size
    placed = place is not None
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids + ["place"] * placed

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(token_ids(value.as_py() or "", ranks.value), end_token).astype("<u4")
                first = (len(ids) - 1) % sequence_tokens + 1
                bounds = [0, *range(first, len(ids) + 1, sequence_tokens)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[a:b].tobytes()
                    rows.append((i, piece, a, b - a, zlib.crc32(part), part))
            at, *columns, parts = zip(*rows) if rows else [()] * 6
            arrays = [batch.column(0).take(pa.array(at, pa.int32()))] + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts], pa.list_(pa.int32())))
            if placed:
                arrays.append(batch.column(2).take(pa.array(at, pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *([] if place is None else [place.cast("long").alias("place")]))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    schema += ", place long" * placed
    return rows.mapInArrow(cut, schema)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``sequence_tokens``);
    it is read twice, so it should be a stored table. Pieces lie in a sequence without
    gaps from offset 0. Repeated rows are packed as often as they occur.
    """
    n_blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = best_two_fit(block["length"].to_numpy(), sequence_tokens)
        block["sequence_id"] = block["block"].astype(np.int64) * (1 << 32) + sequence
        block["offset"] = offset
        return block.drop(columns="block")

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_blocks)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("block").applyInPandas(place, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of pieces whose ``lengths`` ascend.

    The lengths that are still unpacked are kept as bits of one number, and mirrored
    in another, so that two lengths with a given sum are found by shifting.
    """
    starts = np.searchsorted(lengths, np.arange(capacity + 2)).tolist()
    left = np.diff(starts).tolist()
    waiting = sum(1 << n for n, count in enumerate(left) if count)
    mirrored = sum(1 << (capacity - n) for n, count in enumerate(left) if count)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def change(length: int, by: int) -> None:
        nonlocal waiting, mirrored
        left[length] += by
        if left[length] == (by > 0):
            waiting ^= 1 << length
            mirrored ^= 1 << (capacity - length)

    def two_with_sum(total: int) -> int:
        """The longer of two unpacked lengths with this sum, or 0."""
        pairs = waiting & (mirrored >> (capacity - total))
        if total % 2 == 0 and left[total // 2] == 1:
            pairs &= ~(1 << (total // 2))
        return pairs.bit_length() - 1 if pairs else 0

    number = 0
    while waiting:
        held, gap = [], capacity
        while fitting := waiting & ((2 << gap) - 1):
            longest = fitting.bit_length() - 1
            change(longest, -1)
            held.append(longest)
            gap -= longest
        if gap and waiting:
            shortest = held[-1]
            for total in range(gap + shortest, shortest, -1):
                if longer := two_with_sum(total):
                    held[-1:] = [longer, total - longer]
                    change(longer, -1)
                    change(total - longer, -1)
                    change(shortest, 1)
                    break
        at = 0
        for length in held:
            i = starts[length]
            starts[length] += 1
            sequence[i], offset[i] = number, at
            at += length
        number += 1
    return sequence, offset


def packed_documents(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every piece of every document; ``ranks_path`` defaults to the file in TOKENIZER_DIR.

    Null and empty texts are packed as their end token alone. Extra columns are ignored.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(stored(tokenised_pieces(docs, path, doc_id=doc_id, text=text), "pieces"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids)`` from packed pieces with their ``ids``; one row per sequence."""
    part = F.struct("offset", "ids", "doc_id")
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def stored_place() -> Column:
    """Number of a row in a table that was written in order: by file, then by row (up to 8 million a file)."""
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    return F.shiftleft(F.coalesce(file.try_cast("long"), F.lit(0)), 23) + F.col("_metadata.row_index")


def sequences_in_order(
    docs: DataFrame,
    ranks_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: training sequences that follow the order of ``docs``.

    ``docs`` has to be read from Parquet files that one job wrote in order. Documents
    are packed with their neighbours, ``BLOCK_PIECES`` at a time, and a sequence is
    numbered by its middle piece, so training in order of ``sequence_id`` keeps the
    order of the documents but for one block. ``doc_ids`` lists the sequence's pieces.
    Full-length pieces fill a sequence each and are put in groups of their own, so
    that very long documents don't gather in one task.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = tokenised_pieces(docs, path, sequence_tokens, with_ids=True, doc_id=doc_id, text=text, place=stored_place())

    def assemble(block: pa.Table) -> pa.Table:
        lengths, number = block["length"].to_numpy(), block["number"].to_numpy()
        ascending = np.lexsort((number, lengths))
        sequence, offset = best_two_fit(lengths[ascending], sequence_tokens)
        seats = np.lexsort((offset, sequence))
        rows, starts = ascending[seats], np.searchsorted(sequence[seats], np.arange(sequence.max() + 2))
        tokens = np.concatenate(([0], np.cumsum(lengths[rows])))[starts]
        seated, number = block.take(rows), number[rows]
        middle = [np.sort(number[a:b])[(b - a) // 2] for a, b in zip(starts, starts[1:])]
        ids = seated["ids"].combine_chunks().flatten()
        return pa.table(
            {
                "sequence_id": pa.array(middle, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), ids),
                "doc_ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), seated["doc_id"].combine_chunks()),
            }
        )

    full = F.col("length") == sequence_tokens
    blocks = [
        F.floor(F.col("place") / BLOCK_PIECES).alias("block"),
        F.when(full, F.floor(F.col("place") / LONG_DOCUMENTS)).otherwise(-1).alias("long_documents"),
    ]
    numbered = pieces.select("doc_id", "length", "ids", (F.shiftleft("place", 20) + F.col("piece")).alias("number"), *blocks)
    return numbered.groupBy("block", "long_documents").applyInArrow(
        assemble, "sequence_id long, ids array<int>, doc_ids array<long>"
    )
