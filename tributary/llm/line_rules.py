"""Quality rules: word statistics of each text, and lines that recur across the documents of a host.

Lines that many documents of one host share (menus, notices, templates) are
removed, and documents left with too little are rejected. A line is known by
its words with A-Z as a-z, whatever white space stands between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import hashing
from tributary.llm.tables import stored, text_key

SYMBOLS = hashing.byte_class(b"#*$%&|<>")
NEWLINE = hashing.byte_class(b"\n")
REPEAT_WORDS = 5

MEASURES = (
    "doc_id long, host string, row long, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<struct<line: long, n: int>>"
)


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def _repeated_words(words: hashing.Words, size: int = REPEAT_WORDS) -> np.ndarray:
    """Which words lie in a window of `size` words that its text holds more than once."""
    starts = np.flatnonzero(hashing.starts_within(words.first, size, len(words.hashes)))
    row = np.searchsorted(words.first, starts, side="right") - 1
    windows = hashing.window_hashes(words.hashes, size)[starts]
    order = np.lexsort((windows, row))
    same = (windows[order][1:] == windows[order][:-1]) & (row[order][1:] == row[order][:-1])
    found = starts[order[np.append(same, False)[: len(order)] | np.append(False, same)[: len(order)]]]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + size, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(docs: DataFrame) -> DataFrame:
    """Word statistics of each row of `docs` (doc_id, host, row, text_key, text), and its distinct lines with their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(4)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *_measures(part.column(4))], names=_NAMES)

    return docs.mapInArrow(run, MEASURES)


_NAMES = ["doc_id", "host", "row", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]


def _measures(column: pa.Array) -> list[pa.Array]:
    data, offsets = hashing.text_bytes(column)
    words = hashing.words_of(data, offsets, fold=hashing.LOWER)
    exact = hashing.words_of(data, offsets)
    characters = ((data & 0xC0) != 0x80) & ~hashing.WHITESPACE[data]

    lines = hashing.words_of(data, offsets, separator=NEWLINE)
    begins = np.searchsorted(words.starts, lines.starts)
    ends = np.searchsorted(words.starts, lines.ends)
    filled = ends > begins
    row = (np.searchsorted(lines.first, np.arange(len(lines.hashes)), side="right") - 1)[filled]
    begins, n = begins[filled], (ends - begins)[filled]
    n_distinct = _distinct(row, lines.hashes[filled], n, len(column))[2]

    normal = _line_hashes(words, begins, n)
    kept, n_kept, n_normal = _distinct(row, normal, n, len(column))
    values = pa.StructArray.from_arrays([pa.array(normal[kept].view(np.int64)), pa.array(n_kept.astype(np.int32))], names=["line", "n"])
    return [
        pa.array(np.diff(words.first)), pa.array(_per_row(characters, offsets)), pa.array(_per_row(SYMBOLS[data], offsets)),
        pa.array(np.bincount(row, minlength=len(column)) - n_distinct), pa.array(_per_row(_repeated_words(exact), exact.first)),
        pa.ListArray.from_arrays(np.append(0, np.cumsum(n_normal)).astype(np.int32), values),
    ]


def _line_hashes(words: hashing.Words, begins: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of each line's words; the lines hold all words, `n` each from `begins` on."""
    place = np.arange(len(words.hashes)) - np.repeat(begins, n)
    return np.add.reduceat(hashing.mix(words.hashes + place.astype(np.uint64)), begins) if len(begins) else words.hashes[:0]


def _distinct(row: np.ndarray, values: np.ndarray, n: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's distinct values first stand, by row, the sum of `n` over each, and how many each row has."""
    order = np.lexsort((values, row))
    new = np.append(True, (values[order][1:] != values[order][:-1]) | (row[order][1:] != row[order][:-1]))[: len(order)]
    heads = np.flatnonzero(new)
    return order[heads], np.add.reduceat(n[order], heads) if len(heads) else n, np.bincount(row[order[heads]], minlength=n_rows)


def without_lines(column: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts of `column` without the lines whose hashes are in the row's list in `removed`; null lists remove nothing."""
    data, offsets = hashing.text_bytes(column)
    words = hashing.words_of(data, offsets, fold=hashing.LOWER)
    lines = hashing.words_of(data, offsets, separator=NEWLINE)
    begins = np.searchsorted(words.starts, lines.starts)
    n = np.searchsorted(words.starts, lines.ends) - begins
    filled = np.flatnonzero(n)
    hashes = _line_hashes(words, begins[filled], n[filled]).view(np.int64)
    bounds = np.searchsorted(filled, lines.first)
    texts = []
    for at, (text, gone) in enumerate(zip(column, removed, strict=True)):
        if not gone.is_valid or not text.is_valid:
            texts.append(text.as_py())
            continue
        mine = slice(bounds[at], bounds[at + 1])
        which = filled[mine][np.isin(hashes[mine], gone.values.to_numpy())]
        view, parts, after = memoryview(text.as_buffer()), [], 0
        for start, stop in zip(lines.starts[which] - offsets[at], lines.ends[which] - offsets[at], strict=True):
            parts.append(view[after:start])
            after = stop + 1
        left = b"".join([*parts, view[after:]])
        # a last line goes with the line feed before it
        texts.append(str(left.removesuffix(b"\n") if after > len(view) else left, "utf-8"))
    return pa.array(texts, pa.string())


def quality_rules(
    docs: DataFrame, host: str = "source", least_documents: int = 10, least_left: float = 0.3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per row of `docs` (doc_id, text, host): its statistics, n_boilerplate_words, base_failed, kept, and `text` without boilerplate.

    base_failed: fewer than 10 words, or over 20 percent of the words in
    repeated five-word windows. A line is boilerplate if it stands in at least
    `least_documents` documents of one host, however large the host is; copies
    of a text count once, so a popular text does not condemn itself.
    Boilerplate lines are removed from the text, and a document that has less
    than `least_left` of its words left, or fewer than 10, is not kept. The
    statistics are those of the text as given. Null texts have no words; rows
    without a host form one host, and rows that repeat an id are judged each on
    its own. `carry` names columns of `docs` to return beside these.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text_key().alias("text_key"),
        "text", F.struct(F.lit(0).alias("row"), *(F.col(name).alias(f"c{k}") for k, name in enumerate(carry))).alias("beside"))
    rows = named.select("doc_id", "host", F.monotonically_increasing_id().alias("row"), "text_key", "text")
    measured = stored(measure(rows), "line-measures")
    # documents with the same lines are copies; each host counts one of them
    texts = measured.withColumn("copy", F.xxhash64("lines")).groupBy("host", "copy").agg(F.min("row").alias("row"))
    lines = measured.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.*")
    frequent = (
        lines.join(texts.select("row"), "row", "left_semi").groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_documents"))
        .where(F.col("n_documents") >= least_documents).select("host", "line")
    )
    boilerplate = lines.join(frequent, ["host", "line"], "left_semi").groupBy("row").agg(
        F.sum("n").alias("n_boilerplate_words"), F.collect_list("line").alias("removed"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words", "base_failed", "kept"]
    judged = (
        measured.drop("lines").join(boilerplate, "row", "left")
        .withColumns({"n_boilerplate_words": F.coalesce("n_boilerplate_words", F.lit(0).cast("long")), "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (left >= 10) & (left >= least_left * F.col("n_words")))
        .select(F.coalesce("doc_id", F.lit(0)).alias("id"), "host", "text_key", F.struct(*statistics).alias("found"), "removed")
        # rows alike in all of these have the same verdict
        .dropDuplicates(["id", "host", "text_key"])
    )
    # joined by shuffle at every size, as the verdicts grow with the corpus
    keyed = named.withColumn("id", F.coalesce("doc_id", F.lit(0)))
    joined = keyed.join(judged.hint("merge"), ["id", "host", "text_key"]).select("doc_id", "text", "removed", "found", "beside")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in hashing.batches_of(batch.column(1)):
                part = batch.slice(start, stop - start)
                text = without_lines(part.column(1), part.column(2))
                yield pa.RecordBatch.from_arrays([part.column(0), text, *part.columns[3:]], names=["doc_id", "text", "found", "beside"])

    kinds = ", ".join(f"{name} {joined.schema[name].dataType.simpleString()}" for name in ("found", "beside"))
    out = joined.mapInArrow(run, f"doc_id long, text string, {kinds}")
    return out.select("doc_id", "found.*", "text", *(F.col(f"beside.c{k}").alias(name) for k, name in enumerate(carry)))
