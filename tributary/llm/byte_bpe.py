"""Byte-level BPE encoding and decoding of whole texts with the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How texts are split before merging, as the public rank files of this family expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time.
PIECE_CHARS = 1 << 16

#: White space as the split pattern knows it, in runs too long for its engine's stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def read_ranks(path: str) -> bytes:
    """The content of a rank file; the driver reads it, so executors need no copy of their own."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content; built once in each Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can cross.

    That is before a single space with a visible character on either side: a
    match may begin with such a space but never reach over it. A text without
    such a place nearby is cut at the next one, however far.
    """
    start = 0
    while len(text) - start > most:
        cut = text.find(" ", start + most)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 >= len(text):
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode(codec: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, without special tokens, as unsigned 32-bit integers."""
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # one match of the pattern; its last character belongs to what follows, if anything does
        stop = run.end() - (run.end() < len(text))
        parts += _ordinary(codec, text[start : run.start()])
        parts.append(codec._encode_single_piece(text[run.start() : stop]))
        start = stop
    parts += _ordinary(codec, text[start:])
    return np.array(parts[0] if len(parts) == 1 else [x for part in parts for x in part], dtype="<u4")


def _ordinary(codec: tiktoken.Encoding, text: str) -> list[list[int]]:
    return [codec.encode_ordinary(x) for x in pieces(text)]


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the array column `ids`; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            tokens = [encode(codec, x.as_py() or "") for x in batch.column(at)]
            offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            flat = np.concatenate(tokens).astype(np.int32) if tokens else np.zeros(0, np.int32)
            column = pa.ListArray.from_arrays(offsets, flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, _plus(docs, f"`{ids}` array<int>"))


def decode_documents(encoded: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """`encoded` with the binary column `out`: the bytes that the ids stand for; null ids have none.

    Ids are decoded to raw bytes, since a token may end within a character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            column = pa.array([codec.decode_bytes(x.as_py() or []) for x in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    return encoded.mapInArrow(run, _plus(encoded, f"`{out}` binary"))


def token_digests(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_tokens, and SHA-256 of the token ids and of the bytes decoded from them.

    The same encoding and decoding as above in one pass, for checking a round
    trip without storing tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                tokens = encode(codec, value.as_py() or "")
                back = codec.decode_bytes(tokens.tolist())
                rows.append((len(tokens), hashlib.sha256(tokens.tobytes()).hexdigest(), hashlib.sha256(back).hexdigest()))
            counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _plus(df: DataFrame, column: str):
    from pyspark.sql.types import StructType

    return StructType([*df.schema.fields, *StructType.fromDDL(column).fields])
