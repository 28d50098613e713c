"""Removal of repeated passages: windows of words that an earlier document holds too.

Every window of `size` consecutive words gets a Rabin-Karp hash. Windows are
counted in Spark, by runs first: consecutive windows that share their anchor
(the smallest hash of a few words within the window) form a run, and a run
whose window hashes all equal those of a run in an earlier document repeats as
a whole. Equal windows have equal anchors, so only windows of runs that share
an anchor and yet differ need counting one by one. That gives the same result
as counting every window, with a row for some 25 windows instead of one each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing
from tributary.llm.tables import stored, text_key

#: Words whose hash makes an anchor.
ANCHOR_WORDS = 5


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(symbols: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: anchor, content, first window and length of each.

    `symbols` are the words or bytes of many documents, `first` their offsets.
    `content` is a hash of the run's window hashes in order.
    """
    starts = np.flatnonzero(hashing.starts_within(first, size, len(symbols)))
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    anchors = sliding_min(hashing.window_hashes(symbols, gram), size - gram + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    lengths = np.diff(heads, append=len(starts))
    within = np.arange(len(starts)) - np.repeat(heads, lengths)
    windows = hashing.window_hashes(symbols, size)[starts]
    content = np.add.reduceat(hashing.mix(windows + within.astype(np.uint64)), heads)
    return anchors[heads], content, starts[heads], lengths


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def window_runs(docs: DataFrame, size: int) -> DataFrame:
    """A row for each run of windows: anchor, content, doc_id, text_key, start (in words) and n windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = hashing.words_of(*hashing.text_bytes(part.column(2)))
                anchors, content, starts, n = anchored_runs(words.hashes, words.first, size, ANCHOR_WORDS)
                row = np.searchsorted(words.first, starts, side="right") - 1
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [_signed(anchors), _signed(content), part.column(0).take(at), part.column(1).take(at),
                     pa.array((starts - words.first[row]).astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["anchor", "content", "doc_id", "text_key", "start", "n"],
                )

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, text_key long, start int, n int")


def single_windows(docs: DataFrame, size: int) -> DataFrame:
    """A row for each window of the runs in `docs`.runs (start, n): its hash, doc_id, text_key and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = hashing.words_of(*hashing.text_bytes(part.column(2)))
                hashes = hashing.window_hashes(words.hashes, size)
                runs = part.column(3)
                row = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                flat = runs.flatten()
                starts, n = (flat.field(i).to_numpy() for i in (0, 1))
                window = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [_signed(hashes[window + words.first[row]]), part.column(0).take(at), part.column(1).take(at),
                     pa.array(window.astype(np.int32))],
                    names=["window", "doc_id", "text_key", "start"],
                )

    return docs.mapInArrow(run, "window long, doc_id long, text_key long, start int")


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Per document with any: doc_id, text_key and `windows`, an array of (start, n) of windows to remove.

    These are the windows whose words also stand, in the same order, in a
    document with a smaller id.
    """
    runs = stored(window_runs(docs, size), "window-runs")
    contents = runs.groupBy("anchor", "content").agg(F.min("doc_id").alias("earliest"), F.count(F.lit(1)).alias("copies"))
    contents = stored(contents, "window-contents")
    mixed = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    of_interest = (
        contents.join(mixed, "anchor", "left").where("contents > 1 or copies > 1")
        .select("anchor", "content", "earliest", (F.col("contents") > 1).alias("mixed"))
    )
    marked = (
        runs.join(of_interest, ["anchor", "content"])
        .select("doc_id", "text_key", "start", "n", (F.col("doc_id") > F.col("earliest")).alias("whole"), "mixed")
        .where("whole or mixed")
    )
    marked = stored(marked, "window-marks")
    keys = ["doc_id", "text_key"]
    to_split = marked.where("not whole").groupBy(keys).agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    single = stored(single_windows(docs.join(to_split, keys), size), "windows")
    counted = single.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    repeated = single.join(counted.where("earliest < latest"), "window").where("doc_id > earliest")
    removed = marked.where("whole").select(*keys, "start", "n").unionByName(repeated.select(*keys, "start", F.lit(1).alias("n")))
    return removed.groupBy(keys).agg(F.collect_set(F.struct("start", "n")).alias("windows"))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The maximal spans that the given ones cover together; touching ones are one."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[heads].tolist(), reach[np.append(heads[1:], len(starts)) - 1].tolist(), strict=True))


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words, n_removed, n_spans and the kept words, joined by one space.

    A word is removed if a window of `size` words that covers it also stands in
    a document with a smaller id. Windows are judged on the texts as given. A
    null or empty text has no words; texts shorter than a window stay whole.
    Rows that share an id are one document to each other: neither removes
    words of the other. Rows without an id come after all others.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    marked = keyed.join(repeated_windows(keyed, size), ["doc_id", "text_key"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text.as_py(), spans, size) for text, spans in zip(batch.column(1), batch.column(2), strict=True)]
            n_words, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (n_words, n_removed, n_spans)), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "n_spans", "kept_text"],
            )

    out = marked.select("doc_id", "text", "windows").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, n_spans long, kept_text string")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))


_LAST = 2**63 - 1


def _cut(text: str | None, windows: pa.Scalar, size: int) -> tuple[int, int, int, bytes]:
    words = (text or "").encode().split()
    if not windows.is_valid:
        return len(words), 0, 0, b" ".join(words)
    starts, n = (windows.values.field(i).to_numpy() for i in (0, 1))
    spans = merge_spans(starts, starts + n + size - 1)
    kept, at = [], 0
    for start, stop in spans:
        kept += words[at:start]
        at = stop
    kept += words[at:]
    return len(words), len(words) - len(kept), len(spans), b" ".join(kept)
