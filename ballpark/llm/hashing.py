"""Hashes of all words of a column of texts at once, with numpy on the column's bytes.

Words are runs of characters other than the space and the controls tab to carriage
return. Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _RANDOM.copy()
_LOWERED[65:91] = _RANDOM[97:123]
_powers: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch.

    Row ``first + i`` has the words ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and
    ``ends`` are byte positions in the block's ``data``; ``rows`` are the rows' first bytes there.
    """

    first: int
    last: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to n - 1."""
    if len(_powers.get("base", ())) < n:
        size = max(n, BLOCK_BYTES)
        for name, base in (("base", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["base"][:n], _powers["inverse"]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` have about ``BLOCK_BYTES``; a longer text is a slice of its own."""
    offsets, _ = _buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_blocks(texts: pa.Array, lower: bool = True, gap: np.ndarray = _GAP) -> Iterator[Block]:
    """Hash every word of ``texts``; with ``lower``, A to Z count as a to z. Nulls are empty.

    ``gap`` says for each of the 256 bytes whether it separates words.
    """
    if not len(texts):
        return
    offsets, data = _buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = data[offsets[first] : offsets[last]]
        rows = offsets[first : last + 1] - offsets[first]
        first_byte = np.zeros(len(own) + 1, bool)
        first_byte[rows] = True
        word = ~gap[own]
        before, after = np.empty(len(own), bool), np.empty(len(own), bool)
        before[:1], after[-1:] = False, False
        before[1:], after[:-1] = word[:-1], word[1:]
        starts = np.flatnonzero(word & (~before | first_byte[:-1]))
        ends = np.flatnonzero(word & (~after | first_byte[1:])) + 1
        powers, inverse = _power_tables(len(own))
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((_LOWERED if lower else _RANDOM)[own] * powers, out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Block(first, last, hashes, np.searchsorted(starts, rows), starts, ends, rows, own)
        first = last


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring entries."""
    n = len(hashes) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def window_sets(block: Block, width: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``width``-word windows.

    A row with fewer words has one hash, of all its words; one without words has none.
    """
    windows = window_hashes(block.hashes, width)
    sets = []
    for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        if end - start >= width:
            own = np.sort(windows[start : end - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(window_hashes(block.hashes[start:end] + np.uint64(end - start), end - start) if end > start else windows[:0])
    return sets


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` entries; a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def minimisers(hashes: np.ndarray, width: int, neighbours: int) -> np.ndarray:
    """Positions whose ``width``-word window is the smallest of some ``neighbours`` in a row."""
    windows = window_hashes(hashes, width)
    if len(windows) < neighbours:
        return np.zeros(0, np.int64)
    least = _sliding(windows, neighbours, np.minimum)
    padded = np.concatenate([np.zeros(neighbours - 1, np.uint64), least, np.zeros(neighbours - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, neighbours, np.maximum) == windows)
