"""Documents that hold benchmark items, found by greedy string tiling.

Five-word windows of a document that also stand in a benchmark item are seeds.
For each document and item with seeds, the longest common passage that is
still unmarked is marked, again and again, until none of five words is left.
The share of the item's words that are marked is its coverage, whatever order
its passages stand in.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing

SEED_WORDS = 5
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark is taken in blocks of this size.
BLOCK_BYTES = 64 << 20
#: All of ASCII but digits and letters.
PUNCTUATION = hashing.byte_class(bytes(x for x in range(128) if not chr(x).isalnum()))

TILES = "doc_id long, item_id long, n_item_words int, n_covered int, n_tiles int, longest_tile int, first_word int, last_word int"


def _words(column: pa.Array) -> hashing.Words:
    return hashing.words_of(*hashing.text_bytes(column), separator=PUNCTUATION, fold=hashing.LOWER)


def _seeds(words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first word of every window of SEED_WORDS words."""
    starts = np.flatnonzero(hashing.starts_within(words.first, SEED_WORDS, len(words.hashes)))
    return hashing.window_hashes(words.hashes, SEED_WORDS)[starts], starts


def tile(ours: np.ndarray, theirs: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling from the seeds at which two texts agree; `theirs` and `ours` are their word places.

    Returns tiles (place in ours, place in theirs, words), longest first, which
    overlap in neither text.
    """
    order = np.lexsort((ours, ours - theirs))
    ours, theirs = ours[order], theirs[order]
    heads = np.flatnonzero(np.append(True, (np.diff(ours) != 1) | (np.diff(theirs) != 1)))
    lengths = np.diff(heads, append=len(ours)) + SEED_WORDS - 1
    left = [(-n, a, b) for n, a, b in zip(lengths.tolist(), ours[heads].tolist(), theirs[heads].tolist(), strict=True)]
    heapify(left)
    marked: tuple[set[int], set[int]] = (set(), set())
    tiles = []
    while left:
        n, a, b = heappop(left)
        free = [k for k in range(-n) if a + k not in marked[0] and b + k not in marked[1]]
        if len(free) == -n:
            tiles.append((a, b, -n))
            marked[0].update(range(a, a - n))
            marked[1].update(range(b, b - n))
            continue
        # what earlier tiles have left of this passage may still be tiled later
        start = None
        for k in [*free, None]:
            if start is not None and k != last + 1:
                if last + 1 - start >= least:
                    heappush(left, (start - last - 1, a + start, b + start))
                start = None
            if k is not None:
                start = k if start is None else start
                last = k
    return tiles


def _index(items: list) -> tuple[np.ndarray, ...]:
    """The items' seeds by hash: hash, item, place; and each item's id and number of words."""
    words = _words(pa.array([x["text"] for x in items], pa.string()))
    hashes, starts = _seeds(words)
    item = np.searchsorted(words.first, starts, side="right") - 1
    order = np.argsort(hashes, kind="stable")
    ids = np.array([x["item_id"] for x in items], np.int64)
    return hashes[order], item[order], (starts - words.first[item])[order], ids, np.diff(words.first)


def _contained(docs: DataFrame, items: list, least_coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(_index(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, item_of, place_of, ids, sizes = shared.value
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(1)):
                words = _words(batch.column(1)[start:stop])
                hashes, starts = _seeds(words)
                low = np.searchsorted(known, hashes)
                hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes) if len(known) else low[:0]
                n = np.searchsorted(known, hashes[hit], side="right") - low[hit]
                at = np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
                word, item, place = np.repeat(starts[hit], n), item_of[at], place_of[at]
                row = np.searchsorted(words.first, word, side="right") - 1
                order = np.lexsort((item, row))
                cuts = np.flatnonzero(np.diff(row[order]) | np.diff(item[order])) + 1
                found = []
                for pair in np.split(order, cuts) if len(order) else []:
                    doc, one = int(row[pair[0]]), int(item[pair[0]])
                    tiles = tile(word[pair] - words.first[doc], place[pair])
                    covered = sum(x[2] for x in tiles)
                    if covered >= least_coverage * sizes[one]:
                        found.append((batch.column(0)[start + doc].as_py(), int(ids[one]), int(sizes[one]), covered, len(tiles),
                                      tiles[0][2], min(x[0] for x in tiles), max(x[0] + x[2] for x in tiles) - 1))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64() if k < 2 else pa.int32()) for k, x in enumerate(zip(*found, strict=True))],
                        names=[x.split()[0] for x in TILES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, TILES)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list]:
    """The items with an id and a text, in blocks of about BLOCK_BYTES."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(n_blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """A row for each document and benchmark item of which it holds at least `least_coverage`.

    Columns: doc_id, item_id, the item's words, how many are covered, by how
    many tiles, the longest one's words, and the document's first and last word
    covered. Words are runs of letters and digits, A-Z as a-z. Items of fewer
    than five words, null texts and items without an id match nothing; items or
    documents that repeat give a row each. Each block of the benchmark is held
    whole by every task, and all documents are read once for each.
    """
    found = None
    for items in benchmark_blocks(benchmark):
        part = _contained(docs, items, least_coverage)
        found = part if found is None else found.unionByName(part)
    return found
