"""Vectorised scanning of UTF-8 texts: word positions, word hashes and shingles.

A batch of texts is scanned as one byte buffer with numpy, so the cost per word
is some tens of nanoseconds and no Python object is made for a word.  A word is a
maximal run of bytes other than space and 0x09-0x0D.  Hashes are 64 bits wide and
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@dataclass
class Texts:
    """Texts as one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into ``(first row, end row, texts)`` slices of about ``most`` bytes.

    Null texts count as empty.  A text longer than ``most`` gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        end = min(max(end, first + 1), n)
        own = offsets[first : end + 1]
        yield first, end, Texts(data[own[0] : own[-1]], own - own[0])
        first = end


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, _U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=_U64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), _U64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        upto = max(int(np.searchsorted(ends, low + SLICE_BYTES, "right")), done + 1)
        high = int(ends[upto - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, _U64)
        values = data[low:high].astype(_U64) + _U64(1)
        np.cumsum(values * up[: high - low], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(_U64))
        done = upto
    return out


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``hashes[start:end]``; runs may overlap and have any length."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, _U64), np.cumsum(hashes * up[: len(hashes)], dtype=_U64)))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


@dataclass
class Words:
    """Words of a slice: byte spans, and ``first[i]:first[i + 1]`` as the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(texts: Texts) -> Words:
    n = len(texts.data)
    solid = ~is_space(texts.data)
    edge = np.zeros(n + 1, bool)  # a text starts here, or the buffer ends
    edge[texts.offsets] = True
    before = np.concatenate(([True], ~solid[:-1])) if n else np.empty(0, bool)
    after = np.concatenate((~solid[1:], [True])) if n else np.empty(0, bool)
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def windows(hashes: np.ndarray, found: Words, width: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows: ``(hash, text number, first word)``.

    ``whole_if_short``: a text with fewer words, but at least one, gives all its words as one window.
    """
    counts = found.counts
    total = np.zeros(max(len(hashes) - width + 1, 0), _U64)
    for k in range(width):
        total = mix(total + hashes[k : k + len(total)] + _U64(k + 1))
    text_of = found.text_of
    inside = np.flatnonzero(text_of[: len(total)] == text_of[width - 1 :][: len(total)])
    out, of, at = total[inside], text_of[inside], inside
    if whole_if_short and (short := np.flatnonzero((counts > 0) & (counts < width))).size:
        begin = found.first[short]
        whole = np.zeros(len(short), _U64)
        for k in range(width - 1):
            have = counts[short] > k
            whole[have] = mix(whole[have] + hashes[begin[have] + k] + _U64(k + 1))
        out, of, at = (np.concatenate(x) for x in ((out, whole), (of, short), (at, begin)))
        order = np.argsort(of, kind="stable")
        out, of, at = out[order], of[order], at[order]
    return out, of, at


def grouped_order(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """An order that brings equal hashes of a text together, text after text.

    Sorts one key of the text number (below 2**20) and 44 bits of the hash, which is much faster than two keys.
    """
    return np.argsort((text_of.astype(_U64) << _U64(44)) | (hashes >> _U64(20)))


def distinct(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, text after text."""
    order = grouped_order(hashes, text_of)
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], text_of[new]


def repeated(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Flags the hashes that their text has twice or more, the first included."""
    keys = mix(hashes ^ mix(text_of.astype(_U64) + _U64(1)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not twice.size:
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
