"""Vectorised word splitting and hashing of UTF-8 texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return; A-Z are lowered first.  Whole batches of texts are handled with numpy,
so the per-word cost is a few machine operations, not a Python call.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Which bytes are white space.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII but letters, digits and the apostrophe also splits words.
_PUNCTUATED = WHITE.copy()
_PUNCTUATED[:128] = [not (chr(i).isalnum() or chr(i) == "'") for i in range(128)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSE_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _POWERS, _INVERSE_POWERS
    if len(_POWERS) < n:
        size = 1 << (n - 1).bit_length()

        def table(base: int) -> np.ndarray:
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _POWERS, _INVERSE_POWERS = table(_BASE), table(_INVERSE)
    return _POWERS[:n], _INVERSE_POWERS[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and ``n + 1`` offsets of the texts in them; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of bytes between ``starts`` and ``ends``."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(texts: pa.Array, *, punctuation: bool = False,
               places: bool = False, first: int | None = None) -> tuple[np.ndarray, ...]:
    """64-bit hashes of the words of all texts, and ``n + 1`` offsets of the texts in them.

    With ``punctuation`` ASCII punctuation splits words too.  With ``places`` the byte
    offsets where each word starts and ends, counted in its text, follow.  With ``first`` only
    that many leading bytes of each word count.
    """
    data, offsets = text_bytes(texts)
    white = np.ones(len(data) + 2, dtype=bool)
    white[1:-1] = (_PUNCTUATED if punctuation else WHITE)[data]
    # A word starts after white space or at the start of a text, and ends likewise.
    starts = ~white[1:-1] & white[:-2]
    ends = ~white[1:-1] & white[2:]
    inner = offsets[1:-1]
    at = inner[inner < len(data)]
    starts[at] = ~white[1:-1][at]
    before = inner[(inner > 0)]
    ends[before - 1] = ~white[1:-1][before - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if first:
        ends = np.minimum(ends, starts + first)
    words = hash_spans(_LOWER[data], starts, ends)
    bounds = np.searchsorted(starts, offsets)
    if not places:
        return words, bounds
    shift = np.repeat(offsets[:-1], np.diff(bounds))
    return words, bounds, starts - shift, ends - shift


def hash_runs(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of ``k`` words that start at each word but the last ``k - 1``."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out *= np.uint64(_BASE)
        out += words[i:i + n]
    return mix(out)


def hash_without_each(codes: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """The hash of a run of numbers, and the hashes it has without each one of them."""
    powers, inverse = _powers(len(codes) + 2)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
    return mix(sums[-1:])[0], mix(sums[:-1] + (sums[-1] - sums[1:]) * inverse[1])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 18):
    """Cut a batch into runs of rows with about ``most`` bytes of ``column`` (one row at least).

    Hashing holds several 8-byte numbers for each byte of text; short runs keep that small.
    """
    sizes = text_sizes(batch.column(column))
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for a null."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
