"""Byte-level BPE token ids of whole texts with the tiktoken library, and back to bytes.

The ranks come from a local file, which the driver reads once and sends to the tasks. A vocabulary
file has a fixed size of about a megabyte, whatever the data.

Long texts are cut before they are encoded, since the library's pattern matcher can overflow on
them. A cut is safe before white space that follows another character: every match of the pattern
ends there, and no match looks further ahead than the first character after white space. White space
that runs on for very long is matched here by the pattern's own rule for it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How texts split into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are encoded in parts of about this many characters.
PART_CHARS = 100_000

#: Unicode white space, as in the pattern's ``\s``.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CUT = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")
_LONG_WHITE = re.compile(f"[{_WHITE}]{{5000,}}")


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that encode separately to the same ids; each about ``size`` long.

    A run without a safe cut stays whole, however long.
    """
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, by: tiktoken.Encoding) -> list[int]:
    """Token ids of a text, without special tokens."""
    ids: list[int] = []
    for part in parts(text) if len(text) > PART_CHARS else (text,):
        start = 0
        for white in _LONG_WHITE.finditer(part) if len(part) > 5000 else ():
            ids += by.encode_ordinary(part[start : white.start()])
            # before another character, the last white-space character is matched anew
            start = white.end() - (white.end() < len(part))
            ids += by._encode_single_piece(part[white.start() : start])
        ids += by.encode_ordinary(part[start:])
    return ids


def _ranks(spark: SparkSession, rank_file: str):
    return spark.sparkContext.broadcast(Path(rank_file).read_bytes())


def token_ids(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """ARRAY<INT> of each text's token ids; null and empty texts give an empty array.

    Marked as not deterministic, though it is: Spark would otherwise encode a text again for every
    expression that reads its ids.
    """
    ranks = _ranks(spark, rank_file)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        by = encoding(ranks.value)
        found = [np.array(encode(x.as_py() or "", by), np.int32) for x in texts]
        edges = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.int32), *found])
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(values))

    return ids_of.asNondeterministic()(text)


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; none for a null row."""
    edges, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))


def token_bytes(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """BINARY with the bytes that the token ids stand for; null gives no bytes.

    The bytes are not decoded to text, since the ids may end within a character.
    """
    ranks = _ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        by = encoding(ranks.value)
        return pa.array([by.decode_bytes(x.tolist()) for x in _rows(lists)], pa.binary())

    return bytes_of(ids)


def packed_ids(ids: Column) -> Column:
    """BINARY of token ids as little-endian unsigned 32-bit integers, a common shard format."""

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        return pa.array([x.astype("<u4").tobytes() for x in _rows(lists)], pa.binary())

    return packed(ids)
