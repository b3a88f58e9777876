"""Texts as byte arrays: words, spans and shingles hashed with numpy inside tasks.

Words are runs of bytes other than white space (0x20, 0x09-0x0D), with A-Z
lower-cased; bytes of UTF-8 sequences are never split.  NULL counts as an
empty text.  Temporary arrays are sized by a block of text, not by a
document, so a very long text needs little more memory than itself.
"""

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
#: What words are made of: anything but white space, or only letters, digits and bytes beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.array([chr(i).isalnum() if i < 128 else True for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x):
    """Spread every input bit over 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers = {}


def powers(n):
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers.update(up=np.cumprod(up), down=np.cumprod(down))
    return _powers["up"][:n], _powers["down"][:n]


def text_buffer(column):
    """(bytes, offsets) of an Arrow string column; NULL takes no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches, column="text", limit=BLOCK):
    """(rows, bytes, offsets) of consecutive rows holding about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(column))
        i, n = 0, batch.num_rows
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j


def words(data, offsets, made_of=NOT_SPACE):
    """(lower-cased bytes, word starts, word ends, words before each text)."""
    ink = made_of[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1] | edge[1:-1]
    last[:-1] &= ~ink[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _LOWER[data], starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data, starts, ends):
    """64-bit hashes of data[start:end] for sorted, disjoint spans."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        piece = data[base : ends[j - 1]]
        up, down = powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * up[:-1], out=total[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def window_hashes(data, size):
    """Hashes of every ``size`` neighbouring bytes."""
    out = np.empty(max(len(data) - size + 1, 0), np.uint64)
    for i in range(0, len(out), BLOCK):
        piece = data[i : i + BLOCK + size - 1]
        out[i : i + BLOCK] = any_span_hashes(piece, slice(0, len(piece) - size + 1), slice(size, len(piece) + 1))
    return out


def any_span_hashes(data, starts, ends):
    """Hashes of spans that may overlap; takes arrays as long as ``data``."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(word_hashes, size=SHINGLE_WORDS):
    """Hashes of each run of ``size`` words of one text, in text order; of the whole text if it is shorter."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(size, n)
    up, _ = powers(size)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total += word_hashes[k : n - size + 1 + k] * up[k]
    return mix(total)


def shingle_sets(data, offsets, size=SHINGLE_WORDS):
    """The sorted distinct shingle hashes of each text."""
    lower, starts, ends, first = words(data, offsets)
    hashed = span_hashes(lower, starts, ends)
    return [np.unique(shingles(hashed[a:b], size)) for a, b in zip(first[:-1], first[1:])]
