"""License notices in texts, found by diagonal voting, in DataFrame operations only.

Every window of k words of a text is hashed and joined to the places where a
notice has the same words. Hits of one notice whose place in the text is
equally far ahead of that in the notice lie on one diagonal and vote for a
copy that starts there. Neighbouring diagonals are merged, since an added or
missing word shifts the rest, and a copy counts if enough of the notice is found.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import stored, text_key

GRAM_WORDS = 3
#: A list of notices of up to so many words is sent to every task; a longer one is joined by shuffle.
MOST_SENT_WORDS = 1_000_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A text that marks a license. An exact one counts only word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = [
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
]

#: Opening sentences of common licenses and the lines that refer to them.
NOTICES = [
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _gram(found: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(found, at + k) for k in range(size)))


def notice_grams(spark: SparkSession, notices: list[Notice], size: int) -> DataFrame:
    """A row for each word window of each notice: gram, place, and the notice's number, length and kind.

    A notice of fewer than `size` words is one window.
    """
    rows = [(number, x.label, x.text, x.exact) for number, x in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, label string, text string, exact boolean").withColumn("words", words(F.col("text")))
    n = F.size("words")
    table = table.withColumns({"size": F.least(n, F.lit(size)), "n_grams": F.greatest(n - size, F.lit(0)) + 1}).where("size > 0")
    placed = table.select("*", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)).alias("place"))
    gram = F.coalesce(*(F.when(F.col("size") == k, _gram(F.col("words"), F.col("place"), k)) for k in range(1, size + 1)))
    return placed.select(gram.alias("gram"), "place", "notice", "label", "exact", "n_grams", "size")


def scan_licenses(docs: DataFrame, notices: list[Notice], least_share: float = 0.7, slack: int = 2) -> DataFrame:
    """A row for each copy of a notice: doc_id, text_key, label, exact, start, stop (in words) and share.

    `share` is the part of the notice's word windows found, in order, on
    diagonals at most `slack` words from the next; at least `least_share`, and
    all on one diagonal for an exact notice. Null texts have no words. Copies in
    rows that repeat both id and text are given once.
    """
    grams = notice_grams(docs.sparkSession, notices, GRAM_WORDS)
    if sum(len(x.text.split()) for x in notices) <= MOST_SENT_WORDS:
        grams = F.broadcast(grams)
    sizes = sorted({min(GRAM_WORDS, len([w for w in _plain(x.text) if w])) for x in notices} - {0})
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), words(F.col("text")).alias("words"))
    rolled = F.transform("words", lambda word, at: F.array(*(_gram(F.col("words"), at, k) for k in sizes)))
    hits = (
        texts.select("doc_id", "text_key", F.posexplode(rolled).alias("at", "grams")).select("doc_id", "text_key", "at", F.explode("grams").alias("gram"))
        .join(grams, "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    )
    copy = ["doc_id", "text_key", "notice"]
    votes = hits.groupBy(*copy, "label", "exact", "n_grams", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("stop"))
    along = Window.partitionBy(*copy).orderBy("diagonal")
    apart = F.when(F.col("exact"), True).otherwise(F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True)))
    merged = (
        votes.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(along))
        .groupBy(*copy, "label", "exact", "n_grams", "group")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"), F.min("start").alias("start"), F.max("stop").alias("stop"))
        .withColumn("share", F.col("found") / F.col("n_grams"))
    )
    enough = F.when(F.col("exact"), F.col("found") == F.col("n_grams")).otherwise(F.col("share") >= least_share)
    return merged.where(enough).select("doc_id", "text_key", "label", "exact", "start", "stop", "share")


def _plain(text: str) -> list[str]:
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text).split()


def license_labels(docs: DataFrame, phrases: list[Notice] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, places of the exact phrases, and the labels found.

    n_base counts the places where a phrase stands, first_word and last_word
    are the first and last of them (null without any), base_labels are the
    phrases' labels and labels those of all notices, both sorted and joined by
    commas. score is the largest share of a notice found, 0 without any.
    """
    found = scan_licenses(docs, [*phrases, *notices])
    base = F.when(F.col("exact"), F.col("start"))
    labels = found.groupBy("doc_id", "text_key").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"),
    ).withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    labels = stored(labels, "license-labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = texts.join(labels, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
