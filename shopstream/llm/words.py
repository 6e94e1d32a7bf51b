"""Words and their hashes for whole batches of texts, computed with numpy on UTF-8 bytes.

A word is a run of characters other than the six ASCII white-space characters (space and
``\\x09``-``\\x0D``). Hashes depend on the bytes alone, so they are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to about this many bytes, which bounds the working memory.
STEP_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.RandomState(20240501).randint(0, 2**63, 256, dtype=np.uint64) * 2 + 1
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def runs_of(values: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of ``values[i:i + length]`` for every i, by doubling; empty if there are too few."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, span = mix(values + np.uint64(seed * 0x51ED27)), 1
    total, done = None, 0
    while True:
        if length & span:
            part = power[done : done + count]
            total = part if total is None else mix(total * np.uint64(0x2545F4914F6CDD1D) + part)
            done += span
        if done == length:
            return total
        power = mix(power[:-span] * np.uint64(0xD6E8FEB86659FD93) + power[span:])
        span *= 2


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(max(count, 1), np.uint64)
    have = 1
    while have < count:
        step = np.uint64(pow(base, have, 2**64))
        more = min(have, count - have)
        out[have : have + more] = out[:more] * step
        have += more
    return out


@dataclass
class Texts:
    """Some consecutive texts of a batch: their bytes and words."""

    first: int  #: index of the first text in the batch
    data: np.ndarray  #: UTF-8 bytes of all texts
    edges: np.ndarray  #: byte offsets of the texts, one more than texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    word_edges: np.ndarray  #: word offsets of the texts, one more than texts
    _sums: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span."""
        inverse = _powers(pow(_BASE, -1, 2**64), len(self.data) + 1)
        value = (self._sums[ends] - self._sums[starts]) * inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def per_text(self, values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Sum of values (or count of true ones) between the edges of each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[edges[1:]] - sums[edges[:-1]]


def _texts(first: int, data: np.ndarray, edges: np.ndarray, codes: np.ndarray) -> Texts:
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    joined = solid[:-1] & solid[1:]  # a word goes on over this byte edge
    joined[edges] = False
    starts = np.flatnonzero(solid[1:-1] & ~joined[:-1])
    ends = np.flatnonzero(solid[1:-1] & ~joined[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return Texts(first, data, edges, starts, ends, np.searchsorted(starts, edges), sums)


def texts_of(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Texts]:
    """The texts of an Arrow column in order, some at a time; null counts as empty.

    ``lower`` hashes A-Z as a-z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    codes, first = (_LOWER_CODES if lower else _BYTE_CODES), 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + STEP_BYTES))
        last = min(max(last, first + 1), len(column))
        edges = offsets[first : last + 1] - offsets[first]
        yield _texts(first, data[offsets[first] : offsets[last]], edges, codes)
        first = last
