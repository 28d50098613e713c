"""Removal of repeated text: every stretch of bytes that an earlier document holds too.

Two texts share `size` bytes exactly where their suffixes, sorted together,
have a common prefix that long. Sorting every suffix of a corpus would move
each text many times over, so the sort takes only those that can matter:

1. Windows of `size` bytes are grouped into runs with one anchor, the smallest
   hash of a few bytes within the window (see `window_dedup`). A run that also
   stands in an earlier document is removed whole, and one whose anchor stands
   nowhere else cannot repeat.
2. Of the runs left, the suffixes at every eighth byte, counted from the
   anchor, are sorted within each task, front-coded, exchanged, and merged by a
   loser tree that never compares a known common prefix again. Equal windows
   meet at equal suffixes; the few bytes to either side tell which are equal.

Long texts are taken in overlapping parts, so memory does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing
from tributary.llm.suffix_runs import front_code, front_decode, merge_runs, sort_run
from tributary.llm.tables import stored, text_key
from tributary.llm.window_dedup import merge_spans, sliding_min

#: Bytes whose hash makes an anchor.
ANCHOR_BYTES = 16
#: Every so many bytes a suffix is sorted.
STEP = 8
#: Text per task, in bytes, when runs are compared.
TASK_BYTES = 8 << 20
PART_BYTES = 1 << 20
#: Text whose windows are hashed at a time, at some hundred bytes of memory for each byte.
PIECE_BYTES = 1 << 18
#: Equal windows that one run may hold, so that their number fits in 16 bits.
_LONGEST_RULE = 1 << 15
_LAST = 2**63 - 1


def _parts(column: pa.Array, size: int, most: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Stretches of a text column to look for windows in: first row, its first byte, rows, bytes, offsets."""
    for start, stop in hashing.batches_of(column, most):
        data, offsets = hashing.text_bytes(column[start:stop])
        if stop - start > 1 or len(data) <= 2 * most:
            yield start, 0, stop - start, data, offsets
        else:
            for at in range(0, len(data) - size + 1, most):
                piece = data[at : at + most + size - 1]
                yield start, at, 1, piece, np.array([0, len(piece)])


def _anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each window its anchor's hash, and where it lies: the leftmost of the smallest by 40 bits."""
    grams = hashing.window_hashes(hashing.BYTE_CODES[data], ANCHOR_BYTES)
    ranked = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(ranked, size - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
    return grams[at], at


def _runs(data: np.ndarray, offsets: np.ndarray, size: int):
    """Runs of windows with one anchor: its hash, the run's content, first window, and number of windows."""
    starts = np.flatnonzero(hashing.starts_within(offsets, size, len(data)))
    if not len(starts):
        return None
    anchors, at = (x[starts] for x in _anchors(data, size))
    windows = hashing.window_hashes(hashing.BYTE_CODES[data], size)[starts]
    beside = starts[1:] == starts[:-1] + 1
    # equal windows side by side, as in a ruled line, make one run, however many they are
    alike = np.append(False, beside & (windows[1:] == windows[:-1]))
    ruled = alike | np.append(alike[1:], False)
    new = np.append(True, (at[1:] != at[:-1]) | ~beside | (ruled[1:] != ruled[:-1]))
    new = np.where(alike, starts % _LONGEST_RULE == 0, new)
    heads = np.flatnonzero(new)
    n = np.diff(heads, append=len(starts))
    # a run's content is its bytes, from its first window's start to its last one's end, seen from the anchor
    content = np.add.reduceat(np.where(alike & ~new, np.uint64(0), hashing.mix(windows + (at - starts).astype(np.uint64))), heads)
    return anchors[heads], content, starts[heads], n


RUNS = "bucket int, anchors binary, contents binary, doc_ids binary, text_keys binary, starts binary, lengths binary"
_RUN_KINDS = {
    "anchors": np.uint32, "contents": np.uint64, "doc_ids": np.int64, "text_keys": np.int64, "starts": np.int32, "lengths": np.uint16,
}
_MARK_NAMES = ("doc_id", "text_key", "start", "n", "whole")
MARKS = "doc_id long, text_key long, start long, n long, whole boolean"


def _earliest(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value the smallest id beside an equal one; where each distinct value first stands, and which it is."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    head = np.append(True, ranked[1:] != ranked[:-1])[: len(order)]
    heads = np.flatnonzero(head)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(head) - 1
    least = np.minimum.reduceat(ids[order], heads) if len(heads) else ids
    return least[which], order[heads], which


def packed_runs(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """The runs of all texts, dealt to buckets by anchor; a row holds those of some documents as packed arrays.

    Of equal runs within one part only that with the smallest doc_id needs
    comparing. The others are known repeats: they go without a hash, to a bucket
    that does not depend on their anchor, so common lines fill no single one.
    """

    def dealt(found: list[tuple[np.ndarray, ...]]) -> Iterator[tuple]:
        anchors, contents, ids, keys, starts, n = (np.concatenate(x) for x in zip(*found, strict=True))
        later = ids > _earliest(contents, ids)[0]
        bucket = (anchors % np.uint64(buckets)).astype(np.int64)
        bucket[later] = -1 - int(ids[0]) % buckets
        order = np.argsort(bucket, kind="stable")
        columns = ((anchors >> np.uint64(32)).astype(np.uint32), contents, ids, keys, starts, n)
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            number = int(bucket[part[0]])
            a, c, *rest = (x[part].tobytes() for x in columns)
            yield (number, a, c, *rest) if number >= 0 else (-1 - number, b"", b"", *rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            found, n_bytes = [], 0
            for first_row, shift, _, data, offsets in _parts(batch.column(2), size, PIECE_BYTES):
                if (runs := _runs(data, offsets, size)) is None:
                    continue
                anchors, contents, starts, n = runs
                row = np.searchsorted(offsets, starts, side="right") - 1
                found.append((anchors, contents, ids[row + first_row], keys[row + first_row], (starts - offsets[row] + shift).astype(np.int32), n.astype(np.uint16)))
                n_bytes += len(data)
                if n_bytes >= PART_BYTES:
                    yield _table(list(dealt(found)), _RUNS_SCHEMA)
                    found, n_bytes = [], 0
            if found:
                yield _table(list(dealt(found)), _RUNS_SCHEMA)

    return docs.mapInArrow(run, RUNS)


_RUNS_SCHEMA = pa.schema([("bucket", pa.int32()), *((x.split()[0], pa.binary()) for x in RUNS.split(", ")[1:])])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def compare_runs(packed: DataFrame) -> DataFrame:
    """The runs to remove whole, and those that may repeat in part (not `whole`)."""

    def compare(table: pa.Table) -> pa.Table:
        known = pa.compute.equal(pa.compute.binary_length(table["anchors"]), 0)
        repeats, table = table.filter(known), table.filter(pa.compute.invert(known))
        anchors, contents, ids, keys, starts, n = (_unpack(table[x], kind) for x, kind in _RUN_KINDS.items())
        earliest, firsts, which = _earliest(contents, ids)
        # an anchor with several contents: its runs may have some windows in common
        ranked = np.sort(anchors[firsts])
        several = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        mixed = np.isin(anchors[firsts], several)[which] if len(firsts) else np.zeros(0, bool)
        whole = ids > earliest
        at = np.flatnonzero(whole | mixed)
        whole = whole[at]
        rest = [_unpack(repeats[x], kind) for x, kind in list(_RUN_KINDS.items())[2:]]
        columns = [np.concatenate(x).astype(np.int64) for x in zip((x[at] for x in (ids, keys, starts, n)), rest, strict=True)]
        whole = np.concatenate([whole, np.ones(len(rest[0]), bool)])
        return pa.table(dict(zip(_MARK_NAMES, (*columns, whole), strict=True)))

    return packed.groupBy("bucket").applyInArrow(compare, MARKS)


SUFFIXES = "bucket int, tails binary, common binary, doc_ids binary, text_keys binary, places binary, before binary, after binary, within binary"
_SUFFIX_SCHEMA = pa.schema([("bucket", pa.int32()), *((x.split()[0], pa.binary()) for x in SUFFIXES.split(", ")[1:])])


def suffix_runs(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes within `docs`.runs, an array of (start, n) windows.

    A suffix is known by the `size` - STEP + 1 bytes that all windows around it
    share. With it go the STEP - 1 bytes before and after these, and a bit for
    each window in question.
    """
    core = size - STEP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            runs = batch.column(3)
            flat, bounds = runs.flatten(), runs.offsets.to_numpy()
            bounds = bounds - bounds[0]
            first_window, n_windows = (flat.field(i).to_numpy() for i in (0, 1))
            row_of_run = np.repeat(np.arange(len(batch)), np.diff(bounds))
            rows = []
            for first_row, shift, n_rows, data, offsets in _parts(batch.column(2), size, PART_BYTES):
                mine = slice(bounds[first_row], bounds[first_row + n_rows])
                row = row_of_run[mine] - first_row
                start, n = first_window[mine] + offsets[row] - shift, n_windows[mine]
                row, start = np.repeat(row, n), np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                here = (start >= 0) & (start < (PART_BYTES if shift or n_rows == 1 and len(data) > 2 * PART_BYTES else len(data)))
                here &= start + size <= len(data)
                row, start = row[here], start[here]
                if not len(start):
                    continue
                _, anchor = _anchors(data, size)
                place = anchor[start] - (anchor[start] - start) // STEP * STEP
                order = np.argsort(place, kind="stable")
                row, start, place = row[order], start[order], place[order]
                heads = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
                within = np.bitwise_or.reduceat(np.left_shift(1, place - start).astype(np.uint8), heads)
                row, place = row[heads], place[heads]
                padded = np.concatenate([np.zeros(STEP - 1, np.uint8), data, np.zeros(STEP - 1, np.uint8)])
                text = np.lib.stride_tricks.sliding_window_view(padded, core + 2 * (STEP - 1))[place]
                middle = text[:, STEP - 1 : STEP - 1 + core]
                bucket = (hashing.window_hashes(hashing.BYTE_CODES[data], core)[place] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    number = int(bucket[part[0]])
                    ranked, common = sort_run(middle[part])
                    part = part[ranked]
                    at = row[part]
                    rows.append((
                        number, front_code(middle[part], common), common.tobytes(), ids[at + first_row].tobytes(), keys[at + first_row].tobytes(),
                        (place[part] - offsets[at] + shift).tobytes(), text[part, : STEP - 1].tobytes(), text[part, STEP - 1 + core :].tobytes(),
                        within[part].tobytes(),
                    ))
                if sum(len(x[1]) for x in rows) > PART_BYTES:
                    yield _table(rows, _SUFFIX_SCHEMA)
                    rows = []
            if rows:
                yield _table(rows, _SUFFIX_SCHEMA)

    return docs.mapInArrow(run, SUFFIXES)


def merge_suffixes(packed: DataFrame, size: int) -> DataFrame:
    """The windows that also start in an earlier document, found by merging the suffix runs of each bucket."""
    core = size - STEP + 1

    def merge(table: pa.Table) -> pa.Table:
        runs = []
        for tails, common in zip(table["tails"], table["common"], strict=True):
            known = np.frombuffer(common.as_py(), np.uint8)
            runs.append((front_decode(tails.as_py(), known, core), known))
        order, common = merge_runs(runs)
        same = common >= core
        group = np.cumsum(~same)
        shared = same | np.append(same[1:], False)[: len(same)]
        order, group = order[shared], group[shared]
        ids, keys, places = (_unpack(table[x], np.int64)[order] for x in ("doc_ids", "text_keys", "places"))
        before, after = (_unpack(table[x], np.uint8).reshape(-1, STEP - 1)[order] for x in ("before", "after"))
        within = _unpack(table["within"], np.uint8)[order]
        found = []
        for back in range(STEP):
            # windows that start `back` bytes before their suffix: they differ in those and in as many fewer after it
            at = np.flatnonzero(within >> back & 1)
            rest = np.concatenate([before[at, STEP - 1 - back :], after[at, : STEP - 1 - back], np.zeros((len(at), 1), np.uint8)], axis=1)
            rest = np.ascontiguousarray(rest).view(np.uint64).ravel()
            ranked = np.lexsort((ids[at], rest, group[at]))
            at, rest = at[ranked], rest[ranked]
            head = np.append(True, (rest[1:] != rest[:-1]) | (group[at][1:] != group[at][:-1]))[: len(at)]
            later = ids[at] > ids[at][np.flatnonzero(head)][np.cumsum(head) - 1]
            found.append((at[later], places[at[later]] - back))
        at, start = (np.concatenate(x) for x in zip(*found, strict=True))
        ranked = np.lexsort((start, keys[at], ids[at]))
        at, start = at[ranked], start[ranked]
        head = np.append(True, (start[1:] != start[:-1] + 1) | (ids[at][1:] != ids[at][:-1]) | (keys[at][1:] != keys[at][:-1]))[: len(at)]
        heads = np.flatnonzero(head)
        return pa.table({
            "doc_id": ids[at[heads]], "text_key": keys[at[heads]], "start": start[heads],
            "n": np.diff(heads, append=len(at)).astype(np.int64), "whole": np.ones(len(heads), bool),
        })

    return packed.groupBy("bucket").applyInArrow(merge, MARKS)


def repeated_bytes(docs: DataFrame, size: int) -> DataFrame:
    """Per document with any: doc_id, text_key and `windows`, an array of (start, n) of windows to remove."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + n_bytes // TASK_BYTES
    # a task has one bucket, so that what it fetches and sorts stays as small as TASK_BYTES makes it
    marks = stored(compare_runs(packed_runs(docs, size, buckets).repartitionById(buckets, "bucket")), "byte-runs")
    keys = ["doc_id", "text_key"]
    in_part = marks.where("not whole").groupBy(keys).agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    merged = stored(merge_suffixes(suffix_runs(docs.join(in_part, keys), size, buckets).repartitionById(buckets, "bucket"), size), "suffix-repeats")
    removed = marks.where("whole").unionByName(merged)
    return removed.groupBy(keys).agg(F.collect_set(F.struct("start", "n")).alias("windows"))


def remove_repeated_bytes(docs: DataFrame, size: int = 50, carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes left, in order.

    With `as_text`, `kept` is text: characters that a cut went through are left
    out too. `carry` names columns of `docs` to return beside these.

    A byte of the UTF-8 text is removed if a string of `size` bytes that covers
    it also starts in a document with a smaller id; strings are judged on the
    texts as given. A null text is empty, and shorter texts stay whole. Rows
    that share an id remove nothing of each other. Rows without an id come
    after all others. `size` is at least ANCHOR_BYTES + STEP.
    """
    if size < ANCHOR_BYTES + STEP:
        raise ValueError(f"size must be at least {ANCHOR_BYTES + STEP}")
    beside = F.struct(F.lit(0).alias("row"), *(F.col(name).alias(f"c{k}") for k, name in enumerate(carry)))
    keyed = docs.select(F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc_id"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"), beside.alias("beside"))
    marked = keyed.join(repeated_bytes(keyed.drop("beside"), size), ["doc_id", "text_key"], "left").select("doc_id", "text", "windows", "beside")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, windows in zip(batch.column(1), batch.column(2), strict=True):
                n_spans, parts = _kept(text.as_buffer(), windows, size)
                n_kept = sum(map(len, parts))
                kept = "".join(str(x, "utf-8", "ignore") for x in parts) if as_text else b"".join(parts)
                rows.append((len(text.as_buffer()), len(text.as_buffer()) - n_kept, n_spans, kept))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
                 pa.array(kept, pa.string() if as_text else pa.binary()), batch.column(3)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "beside"],
            )

    kind = "string" if as_text else "binary"
    out = marked.mapInArrow(run, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {kind}, beside {marked.schema['beside'].dataType.simpleString()}")
    return out.select(
        F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept",
        *(F.col(f"beside.c{k}").alias(name) for k, name in enumerate(carry)))


def _kept(text: pa.Buffer, windows: pa.Scalar, size: int) -> tuple[int, list[memoryview]]:
    """The number of spans that the windows cover, and what lies between them."""
    view = memoryview(text)
    if not windows.is_valid:
        return 0, [view]
    starts, n = (windows.values.field(i).to_numpy() for i in (0, 1))
    spans = merge_spans(starts, starts + n + size - 1)
    kept, at = [], 0
    for start, stop in spans:
        kept.append(view[at:start])
        at = stop
    return len(spans), [*kept, view[at:]]
