"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find grouping.

1. A text's distinct word shingles get a SuperMinHash signature, cut into bands.
   Texts with equal shingle sets are linked to one of them and go on as one.
2. Texts with an equal band form families. At the default similarity, two
   texts that should be linked share no band once in some millions of cases.
3. Each family's full shingle sets are compared within tasks. A family larger
   than a task's share is cut into blocks, and each two blocks meet in a task
   of their own, so no group is ever held whole and no pair is left out.
   A task returns links that keep its groups together, not all pairs.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing
from tributary.llm.components import connected_components
from tributary.llm.tables import stored

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
#: Slots of a signature: a prime, so that every step width visits all slots.
SLOTS = 193
#: Shingles compared in one task, on average, and documents of one family in a block.
TASK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 4096


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, and their offsets.

    A-Z count as a-z. A text of fewer than `words` words has one shingle, its
    whole sequence of words; one without words has none.
    """
    found = hashing.words_of(*hashing.text_bytes(column), fold=hashing.LOWER)
    first, n = found.first, np.diff(found.first)
    starts = np.flatnonzero(hashing.starts_within(first, words, len(found.hashes)))
    rows = [np.searchsorted(first, starts, side="right") - 1]
    hashes = [hashing.window_hashes(found.hashes, words)[starts]]
    for short in range(1, words):
        row = np.flatnonzero(n == short)
        rows.append(row)
        hashes.append(hashing.window_hashes(found.hashes, short)[first[row]] + np.uint64(short))
    row, shingle = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))[: len(row)]
    return shingle[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row per set; an empty set's slots hold the largest value.

    Every shingle visits all slots in an order of its own, leaving rank plus a
    random fraction where that is the least so far. A set whose slots are all
    filled after a rank is done, since later ranks can only be larger; most
    texts need two or three of the ranks.
    """
    n_sets = len(offsets) - 1
    least = np.full(n_sets * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    order = hashing.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    at = ((order >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    step = 1 + ((order & np.uint64(0xFFFFFFFF)) % np.uint64(slots - 1)).astype(np.int64)
    for rank in range(slots):
        fraction = hashing.mix(shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(32)
        np.minimum.at(least, owner * slots + at, fraction | np.uint64(rank << 32))
        filled = least.reshape(n_sets, slots).max(axis=1) < np.uint64((rank + 1) << 32)
        going = ~filled[owner]
        if not going.any():
            break
        shingles, owner, at, step = shingles[going], owner[going], at[going], step[going]
        at = (at + step) % slots
    return least.reshape(n_sets, slots)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    n = len(signature)
    banded = hashing.mix(signature[:, : BANDS * ROWS]).reshape(n, BANDS, ROWS)
    weights = hashing.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    return hashing.mix((banded * weights).sum(axis=2, dtype=np.uint64))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole shingle set, and the bands, for each row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(1)):
                part = batch.slice(start, stop - start)
                shingles, offsets = shingle_sets(part.column(1))
                n = np.diff(offsets)
                sums = [np.append(0, np.cumsum(hashing.mix(shingles + np.uint64(k)), dtype=np.uint64)).astype(np.uint64) for k in (1, 2)]
                one, two = ((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in sums)
                bands = band_hashes(signatures(shingles, offsets)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(one), pa.array(two),
                     pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * BANDS, bands.ravel())],
                    names=["doc_id", "n_shingles", "set_one", "set_two", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_one long, set_two long, bands array<long>")


def with_shingles(docs: DataFrame) -> DataFrame:
    """task, doc_id and the sorted shingle hashes, for rows of (task, doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(2)):
                part = batch.slice(start, stop - start)
                shingles, offsets = shingle_sets(part.column(2))
                sets = pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), sets], names=["tasks", "doc_id", "shingles"])

    return docs.mapInArrow(run, "tasks array<long>, doc_id long, shingles array<long>")


def similar_sets(ids: np.ndarray, elements: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * intersection >= percent * union, directly or through others."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    while True:
        # a set can only be like others if enough of its elements are in others
        _, element, counts = np.unique(elements, return_inverse=True, return_counts=True)
        common = counts[element] > 1
        enough = 100 * np.bincount(owner[common], minlength=len(sizes)) >= percent * sizes
        keep = common & enough[owner]
        if keep.all():
            break
        elements, owner = elements[keep], owner[keep]
    order = np.argsort(element, kind="stable")
    holders, begins = owner[order], np.append(0, np.cumsum(counts))
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    group = np.arange(len(sizes))
    links = []
    for one in np.flatnonzero(np.diff(bounds)):
        mine = element[bounds[one] : bounds[one + 1]]
        n = counts[mine]
        at = np.repeat(begins[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=one + 1)
        others = np.flatnonzero(shared[:one])
        both = shared[others]
        for other in others[100 * both >= percent * (sizes[one] + sizes[others] - both)]:
            if group[other] != group[one]:
                links.append((int(ids[one]), int(ids[other])))
                group[group == group[other]] = group[one]
    return links


def verified_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each task whose shingle sets are alike."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = table["shingles"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        offsets = column.offsets.to_numpy().astype(np.int64)
        links = similar_sets(table["doc_id"].to_numpy(), column.flatten().to_numpy(), offsets - offsets[0], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.groupBy("task").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of 5-word shingles, A-Z as a-z, have
    100 * intersection >= percent * union; `percent` is at least 80.
    component_id is the smallest doc_id reachable over links, the document's own
    without any, and that document is kept. Texts that are null or without
    words are linked with nothing. Rows that share an id are one document with
    the links of each; a row without an id has no component and is kept.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for similarities of 80 percent or more")
    measured = stored(measure(docs), "signatures")
    sets = measured.where("n_shingles > 0 and doc_id is not null")
    whole = ["set_one", "set_two", "n_shingles"]
    distinct = sets.groupBy(whole).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (
        sets.select("doc_id", *whole).join(distinct.where("first_id < last_id"), whole)
        .where("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    )
    singles = sets.join(distinct.select(*whole, F.col("first_id").alias("doc_id")), [*whole, "doc_id"], "left_semi")
    bands = singles.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    buckets = bands.groupBy("band", "hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    near = bands.join(buckets.where("first_id < last_id"), ["band", "hash"]).where("doc_id > first_id")
    families = stored(connected_components(near.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))), "families")
    links = verified_links(_dealt(docs, families, measured), percent)
    groups = connected_components(links.unionByName(copies))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        measured.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _dealt(docs: DataFrame, families: DataFrame, measured: DataFrame) -> DataFrame:
    """The shingle sets of all documents in families, dealt to tasks so that any two of a family meet."""
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS)
    placed = families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", F.pmod(F.xxhash64("node"), blocks).alias("block"), blocks.alias("blocks"))
    total = measured.join(families, F.col("doc_id") == F.col("node")).agg(F.sum("n_shingles")).first()[0] or 0
    tasks = 1 + total // TASK_SHINGLES
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
        .otherwise(F.xxhash64("component", F.least("block", other), F.greatest("block", other))))
    # joined by shuffle at every size, as the documents in families grow with the corpus
    chosen = docs.select("doc_id", "text").join(placed.select("doc_id", meets.alias("tasks")).hint("merge"), "doc_id")
    return with_shingles(chosen.select("tasks", "doc_id", "text")).select(F.explode("tasks").alias("task"), "doc_id", "shingles")
