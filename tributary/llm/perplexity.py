"""Quality by perplexity under an interpolated, modified Kneser-Ney model of the words of trusted text.

Both the model and the texts to score are tables of words and word pairs, and
nothing of either is held whole. The surprise of a word is a sum: the word and
the pair that ends in it each add what they tell beyond the shorter form, and
the word before takes off what its known successors hold. So a text's score is a
join of its distinct words and pairs with the model, sharded by hash, and a sum.

A pair seen once tells nothing beyond its last word (its discount is its whole
count), so the model leaves it out. Pairs are counted, and texts scored,
in steps that free their shuffle files, and tables that are read no more are
deleted, which keeps the disk needed at one time small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing
from tributary.llm.tables import briefly_stored, stored, text_key

#: Steps in which trusted pairs are counted and texts are scored, whatever their number.
COUNT_PARTS, SCORE_PARTS = 4, 12

#: Stand in for the word before: the row counts all places of a word, or those that end a text.
_ANYWHERE, _LAST = 0, 1


def _pairs(words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words that another one of the same text follows, and of those that end a text."""
    ends = words.first[1:][np.diff(words.first) > 0] - 1
    followed = np.ones(len(words.hashes), bool)
    followed[ends] = False
    return np.flatnonzero(followed), ends


def count_pairs(docs: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """(context, word, n): how often a word follows another in the texts, for every `parts`-th word by hash.

    Pairs seen once are summed up by word, with a null context. Contexts
    _ANYWHERE and _LAST count a word's places and those at the end of a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(0)):
                words = hashing.words_of(*hashing.text_bytes(batch.column(0)[start:stop]))
                hashes = words.hashes.view(np.int64)
                followed, ends = _pairs(words)
                context = np.concatenate([np.full(len(hashes), _ANYWHERE), np.full(len(ends), _LAST), hashes[followed]])
                word = np.concatenate([hashes, hashes[ends], hashes[followed + 1]])
                own = word.view(np.uint64) % np.uint64(parts) == part
                context, word = context[own], word[own]
                order = np.lexsort((word, context))
                context, word = context[order], word[order]
                heads = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))[: len(order)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(context[heads]), pa.array(word[heads]), pa.array(np.diff(heads, append=len(order)))], names=["context", "word", "n"])

    found = docs.select("text").mapInArrow(run, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))
    kept = F.when((F.col("n") > 1) | F.col("context").isin(_ANYWHERE, _LAST), F.col("context"))
    return found.groupBy("word", kept.alias("context")).agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame, times: Column, weight: Column) -> Column:
    """What is taken off `times`, a count that `weight` words or pairs have."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*(F.sum(F.when(times == k, weight)) for k in (1, 2, 3, 4))).first())
    base = n1 / (n1 + 2 * n2) if n1 else 0.0
    # with too few counts to estimate a discount, the usual constants 0.5, 1 and 1.5 stand in
    cuts = [k - (k + 1) * base * after / at if at and after else k / 2 for k, at, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    cuts = [min(max(cut, 0.05), k - 0.05) for k, cut in enumerate(cuts, 1)]
    return F.when(times == 1, cuts[0]).when(times == 2, cuts[1]).otherwise(cuts[2])


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model of the column text: (gram, seen, gain, passed), and the bits of an unknown word.

    seen: how often the word stands in the texts, or the pair after its first time,
    which tells nothing. gain: the bits it saves
    for its last word. passed: the bits that a word after it costs more for the
    share that its known successors hold.
    """
    with ExitStack() as held:
        return _model(_counted_pairs(trusted, held), held)


def _counted_pairs(trusted: DataFrame, held: ExitStack) -> DataFrame:
    """`count_pairs` of all trusted texts, kept until `held` ends.

    The texts are written first, some at a time, as it can take a shuffle of
    all texts to find them: that is then done once, and never for all together.
    """
    with ExitStack() as texts_held:
        slices = [F.pmod(F.xxhash64("text"), F.lit(COUNT_PARTS)) == part for part in range(COUNT_PARTS)]
        texts = _union(texts_held.enter_context(briefly_stored(trusted.where(own).select("text"), "trusted-texts")) for own in slices)
        return _union(held.enter_context(briefly_stored(count_pairs(texts, part, COUNT_PARTS), "pair-counts")) for part in range(COUNT_PARTS))


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _model(grams: DataFrame, held: ExitStack) -> tuple[DataFrame, float]:
    """`train` from counted pairs; what only this step reads is kept until `held` ends."""
    context, n = F.col("context"), F.col("n")
    # a word counts once for each word seen before it
    before = F.when(context.isNull(), n).when(context.isin(_ANYWHERE, _LAST), 0).otherwise(1)
    words = held.enter_context(briefly_stored(grams.groupBy("word").agg(
        F.sum(F.when(context == _ANYWHERE, n)).alias("seen"), F.coalesce(F.sum(F.when(context == _LAST, n)), F.lit(0)).alias("last"),
        F.greatest(F.sum(before), F.lit(1)).alias("times")), "word-counts"))
    pairs = grams.where(context.isNull() | ~context.isin(_ANYWHERE, _LAST))
    cut = _discount(pairs, F.when(context.isNull(), 1).otherwise(n), F.when(context.isNull(), n).otherwise(1))
    pairs = pairs.where(context.isNotNull()).select("context", "word", "n", (n - cut).alias("told"))

    cut = _discount(words, F.col("times"), F.lit(1))
    total, taken, n_words = words.agg(F.sum("times"), F.sum(cut), F.count(F.lit(1))).first()
    rest = (taken / total if total else 1.0) / (n_words + 1)
    unknown = -float(np.log2(rest))
    followed = F.col("seen") - F.col("last")
    successors = pairs.groupBy(F.col("context").alias("word")).agg(F.sum("told").alias("held"))
    words = held.enter_context(briefly_stored(words.join(successors, "word", "left").select(
        "word", "seen", followed.alias("followed"), ((F.col("times") - cut) / F.lit(total or 1) + F.lit(rest)).alias("likely"),
        (1 - F.coalesce(F.col("held") / followed, F.lit(0.0))).alias("left")), "word-shares"))

    first = words.select(F.col("word").alias("context"), "followed", "left")
    likely = F.col("told") / F.col("followed") + F.col("left") * F.col("likely")
    pairs = pairs.join(first, "context").join(words.select("word", "likely"), "word").select(
        F.shiftleft("context", 1).bitwiseXOR(F.col("word")).alias("gram"), (F.col("n") - 1).alias("seen"),
        (F.log2(likely) - F.log2("left") - F.log2("likely")).cast("float").alias("gain"), F.lit(0).cast("float").alias("passed"))
    singles = words.select(
        F.col("word").alias("gram"), "seen", (F.log2("likely") + F.lit(unknown)).cast("float").alias("gain"), (-F.log2("left")).cast("float").alias("passed"))
    return stored(pairs.unionByName(singles), "word-model"), unknown


def text_grams(docs: DataFrame) -> DataFrame:
    """(key, gram, n, n_followed) for each distinct word and pair of each row of `docs` (key, text); n_followed leaves out a word that ends the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, stop in hashing.batches_of(batch.column(1)):
                words = hashing.words_of(*hashing.text_bytes(batch.column(1)[start:stop]))
                hashes = words.hashes.view(np.int64)
                row_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                followed, ends = _pairs(words)
                goes_on = np.ones(len(hashes), np.int32)
                goes_on[ends] = 0
                for grams, row, more in ((hashes, row_of, goes_on), ((hashes[followed] << 1) ^ hashes[followed + 1], row_of[followed], np.zeros(len(followed), np.int32))):
                    order = np.lexsort((grams, row))
                    grams, row = grams[order], row[order]
                    heads = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))[: len(order)])
                    n_followed = np.diff(np.append(0, np.cumsum(more[order]))[np.append(heads, len(order))]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[start + row[heads]]), pa.array(grams[heads]), pa.array(np.diff(heads, append=len(order)).astype(np.int32)), pa.array(n_followed)],
                        names=["key", "gram", "n", "n_followed"])

    return docs.mapInArrow(run, "key long, gram long, n int, n_followed int")


def score(docs: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """Per row of `docs` (doc_id, lang, text): doc_id, lang, n_bytes, perplexity and own_perplexity, null for texts without words.

    own_perplexity is for texts that the model was trained on: words and pairs
    that no other text has brought to it count as unknown.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "lang", "text", F.xxhash64("doc_id", text_key()).alias("key"))
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    texts = keyed.select("key", "doc_id", "lang", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         F.when(F.col("text").isNotNull(), words).otherwise(0).alias("n_words"))
    saved = F.col("n") * F.col("gain").cast("double") - F.col("n_followed") * F.col("passed").cast("double")
    sums = None
    for part in range(SCORE_PARTS):
        own = keyed.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCORE_PARTS)) == part).select("key", "text")
        # joined by shuffle at every size, as the model grows with the corpus
        scored = stored(text_grams(own).join(model.hint("merge"), "gram").groupBy("key").agg(
            F.sum(saved).alias("saved"), F.sum(F.when(F.col("seen") > F.col("n"), saved)).alias("own_saved")), "text-scores")
        sums = scored if sums is None else sums.unionByName(scored)
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).join(sums, "key", "left")

    def perplexity(column: str) -> Column:
        bits = F.lit(unknown) - F.coalesce(column, F.lit(0.0)) / F.col("copies") / F.col("n_words")
        return F.when(F.col("n_words") > 0, F.pow(F.lit(2.0), bits))

    return texts.join(copies, "key").select(
        "doc_id", "lang", "n_bytes", perplexity("saved").alias("perplexity"), perplexity("own_saved").alias("own_perplexity"))


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Per row of `docs` (doc_id, lang, text): its perplexity, its language's limit, and kept.

    The model is trained on the texts whose doc_id is in `trusted_ids`; each of
    these is scored without the n-grams that it alone has brought. A language's
    limit is the given quantile of its trusted texts' perplexities, raised by what
    is uncertain about it with so few texts; one without trusted texts, or null,
    has the limit over all. Texts
    without words have no perplexity and are not kept. If nothing is trusted
    there are no limits, and all other texts are kept.
    """
    ids = trusted_ids.select("doc_id").distinct()
    # joined by shuffle at every size, as the trusted ids grow with the corpus
    model, unknown = train(docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi"))
    marked = stored(score(docs, model, unknown), "perplexities").join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    scored = marked.withColumn("perplexity", F.when(F.col("trusted"), F.col("own_perplexity")).otherwise(F.col("perplexity")))
    trusted = scored.where("trusted and perplexity is not null")
    # a quantile of n texts is uncertain by a share of about 1 / sqrt(n)
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(100_000)) * (1 + 1 / F.sqrt(F.count("perplexity")))
    limits = trusted.where("lang is not null").groupBy("lang").agg(at.alias("own_limit"))
    overall = trusted.agg(at.alias("any_limit"))
    judged = scored.join(limits, "lang", "left").join(F.broadcast(overall)).withColumn("limit", F.coalesce("own_limit", "any_limit"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return judged.select("doc_id", "lang", "n_bytes", "perplexity", "limit", kept.alias("kept"))
