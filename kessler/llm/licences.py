"""Licence notices found by diagonal voting over word n-grams.

Every run of two and of three words in a text is hashed and joined to the same runs
of known notices. A hit at word ``p`` of the text and word ``q`` of a notice votes
for the diagonal ``p - q``: the place where the notice would begin. Short phrases
count where all their runs vote for one diagonal, which is an exact occurrence.
Longer notices may have words added or left out, which moves the diagonal a little,
so votes on neighbouring diagonals are merged into one span, and the span is kept
if it covers enough of the notice.

Only the notices' few hundred hashes are sent to every task; the texts stay where
they are read, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessler.llm.tables import LOWER, UPPER

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening or characteristic sentences of common licences, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by nc": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_COVERAGE = 0.6
#: Words that may be added or missing between two hits of one notice.
DIAGONAL_SLACK = 3


def licence_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (their least and greatest start, from 0), ``base_labels``,
    ``labels`` (notices too; distinct, sorted, comma-joined), ``score`` (the best
    covered share of a phrase or notice, else 0) and ``spans`` (label, first word,
    end word and coverage of each find). Null and empty texts have no words; labels
    are empty strings where nothing is found. Every row gives one row, repeated ones
    included. Extra columns are ignored.
    """
    spark = docs.sparkSession
    known = known_grams(spark, phrases or PHRASES, notices or NOTICES)
    words = F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").alias("n_words"), "words"
    )
    # The last element matches an entry of its own, so that each text keeps a row.
    grams = F.concat(_grams(F.col("words"), 2), _grams(F.col("words"), 3), F.array(_end_mark()))
    hits = (
        rows.select("row", "doc_id", "n_words", F.posexplode(grams).alias("at", "gram"))
        .join(F.broadcast(known), "gram")
        .withColumn("word", F.when(F.col("size") > 0, F.expr("at % n_words")))
    )
    votes = hits.groupBy("row", "doc_id", "n_words", "entry", "label", "exact", "size", "needed", (F.col("word") - F.col("offset")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("word").alias("first"), F.max(F.col("word") + F.col("size")).alias("end")
    )
    by_place = Window.partitionBy("row", "entry").orderBy("first", "diagonal")
    starts_span = (
        F.col("exact")
        | F.lag("diagonal").over(by_place).isNull()
        | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > DIAGONAL_SLACK)
    )
    spans = (
        votes.withColumn("starts", starts_span.cast("int"))
        .withColumn("span", F.sum("starts").over(by_place))
        .groupBy("row", "doc_id", "n_words", "entry", "label", "exact", "needed", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("end").alias("end"))
        .withColumn("coverage", F.least(F.lit(1.0), F.try_divide("votes", "needed")))
    )
    found = F.when(F.col("exact"), F.col("coverage") == 1.0).otherwise(F.col("coverage") >= min_coverage) & (F.col("needed") > 0)
    base = found & F.col("exact")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
            _label_list(base).alias("base_labels"),
            _label_list(found).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
            F.array_sort(F.collect_list(F.when(found, F.struct("first", "end", "label", "coverage")))).alias("spans"),
        )
        .withColumn("n_words", F.col("n_words").cast("long"))
        .drop("row")
    )


def known_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(gram, entry, label, exact, size, needed, offset)``: one row per word run of a phrase or notice."""
    entries = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    rows = [
        F.struct(
            F.lit(i).alias("entry"),
            F.split(F.lit(text), " ").alias("words"),
            F.lit(label).alias("label"),
            F.lit(exact).alias("exact"),
            F.lit(min(3, len(text.split()))).alias("size"),
            F.lit(len(text.split()) - min(3, len(text.split())) + 1).alias("needed"),
        )
        for i, (text, label, exact) in enumerate(entries)
    ]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    grams = F.when(F.col("size") == 2, _grams(F.col("words"), 2)).otherwise(_grams(F.col("words"), 3))
    listed = table.select("entry", "label", "exact", "size", "needed", F.posexplode(grams).alias("offset", "gram")).where(
        F.col("offset") < F.col("needed")
    )
    mark = spark.range(1).select(
        F.lit(-1).alias("entry"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(0).alias("size"), F.lit(0).alias("needed"), F.lit(0).alias("offset"), _end_mark().alias("gram"),
    )
    return listed.unionByName(mark)


def _label_list(kept: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")


def _grams(words: Column, size: int) -> Column:
    """Hash of each word with those after it; runs over the end of the text match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)], F.lit(size)))


def _end_mark() -> Column:
    return F.xxhash64(F.lit("end of text"), F.lit(0))
