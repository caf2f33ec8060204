"""Words and rolling hashes of many texts at once, as numpy arrays.

Texts of an Arrow batch are handled in blocks of about half a megabyte (a text is
never split), as one byte array with the offsets of its texts.  Hashes are 64-bit
polynomials taken as differences of running sums, so a hash of any byte range
costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of the hash step and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up, down = np.full(size, _STEP, np.uint64), np.full(size, _STEP_BACK, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up, self.down

    def __reduce__(self):
        return _Powers, ()


_powers = _Powers()


class RangeHash:
    """Hashes of ranges of a sequence of bytes (or, with ``codes``, of 64-bit values)."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self._down = _powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of each range of ``width`` values, in order of its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def byte_codes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The 64-bit value each byte stands for; A-Z count as a-z with ``fold_case``."""
    return (_FOLDED if fold_case else _EXACT)[data]


@dataclass
class Block:
    """Some texts of a batch: rows ``first`` up to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of at most ``limit`` bytes (or one longer text); null is empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, and each text's first run.

    Runs never cross the texts' ``offsets``.
    """
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded hash of each word between white space, and each text's first word."""
    starts, ends, firsts = runs_of(~SPACE[block.data], block.offsets)
    return RangeHash(byte_codes(block.data, fold_case=True))(starts, ends), firsts


def group_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; a group never spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
