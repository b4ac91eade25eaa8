"""Vectorised hashing of the words of whole texts, for use inside Spark tasks.

A word is a run of characters other than space and the control characters
tab to carriage return, in UTF-8 exactly what ``bytes.split()`` gives.
Hashes are 64 bits wide. Polynomial prefix sums give every word's hash, and
every run of words' hash, in a constant number of NumPy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
#: Bytes hashed in one go; temporary arrays take about a hundred times as much.
SLICE_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, 1 << 16), _powers(_BACK, 1 << 16)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_STEP, 2 * n), _powers(_BACK, 2 * n)
    return _UP, _DOWN


def _prefix(values: np.ndarray) -> np.ndarray:
    """Sums of ``values[i] * STEP**i`` over each prefix, modulo 2**64."""
    up, _ = _tables(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words of one text; empty if it has fewer."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = _prefix(words)
    _, down = _tables(len(sums))
    return mix((sums[length:] - sums[:-length]) * down[: len(sums) - length] + np.uint64(length))


def hash_slice(data: bytes, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` and the bytes at which each starts and ends.

    With ``longest``, words of more bytes count as several words.
    """
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if longest and len(start) and (end - start).max() > longest:
        parts = -((start - end) // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * longest
        end = np.minimum(np.repeat(end, parts), start + longest)
    sums = _prefix(raw.astype(np.uint64) + np.uint64(1))
    _, down = _tables(len(raw) + 1)
    return mix((sums[end] - sums[start]) * down[start]), start, end


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about SLICE_BYTES, cut only at a space or line end."""
    at = 0
    while len(data) - at > SLICE_BYTES:
        cut = max(data.rfind(b" ", at, at + SLICE_BYTES), data.rfind(b"\n", at, at + SLICE_BYTES))
        if cut <= at:
            after = [x for x in (data.find(b" ", at + SLICE_BYTES), data.find(b"\n", at + SLICE_BYTES)) if x >= 0]
            cut = min(after, default=len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text in turn the hashes of its words, in order; none for a null.

    Short texts are hashed together, long ones in pieces, so memory follows
    ``SLICE_BYTES`` plus eight bytes for each word of a single text.
    """
    batch: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, start, _ = hash_slice(b"\n".join(batch))
        ends = np.cumsum([len(x) + 1 for x in batch])
        yield from np.split(hashes, np.searchsorted(start, ends[:-1]))

    for text in texts:
        text = text or b""
        if len(text) > SLICE_BYTES:
            if batch:
                yield from flush()
                batch, size = [], 0
            yield np.concatenate([hash_slice(x)[0] for x in _pieces(text)])
            continue
        batch.append(text)
        size += len(text)
        if size > SLICE_BYTES:
            yield from flush()
            batch, size = [], 0
    if batch:
        yield from flush()


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(words, min(length, len(words))))
