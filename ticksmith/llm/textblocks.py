"""Many texts as one code-point array, with hashes of any of its stretches.

A stretch ``s..e`` of a block has the hash ``sum(T[c_j] * P**(j-s))`` modulo
2**64, mixed once more.  Running sums give it for millions of stretches at a
time, so words, pre-tokens and n-grams never become Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C17 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_cache: dict[str, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _letters() -> np.ndarray:
    if "letters" not in _cache:
        _cache["letters"] = mixed(np.arange(1, 0x110001, dtype=U64) * U64(_MULTIPLIER))
    return _cache["letters"]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("powers", ())) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        for key, base in (("powers", _MULTIPLIER), ("inverses", _INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _cache[key] = np.cumprod(steps, dtype=U64)
    return _cache["powers"], _cache["inverses"]


class TextBlock:
    """Code points of some texts in a row; text ``i`` is ``starts[i]:starts[i + 1]``."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.joined = "".join(texts)
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=self.starts[1:])

    def sums(self, points: np.ndarray | None = None) -> np.ndarray:
        """Running hash sums over ``points`` (the block's own if not given)."""
        points = self.points if points is None else points
        out = np.zeros(len(points) + 1, U64)
        np.cumsum(_letters()[points] * _powers(len(points) + 1)[0][: len(points)], out=out[1:])
        return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``starts[i]:ends[i]``; never 0."""
    inverses = _powers(len(sums))[1]
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(U64)) | U64(1)


def gram_hashes(sums: np.ndarray, n: int) -> np.ndarray:
    """One hash for the ``n`` code points from each position on; never 0."""
    count = max(0, len(sums) - n)
    return mixed((sums[n:] - sums[:count]) * _powers(len(sums))[1][:count] + U64(n)) | U64(1)


def blocks(texts: list[str | None], max_chars: int = 1 << 18) -> Iterator[TextBlock]:
    """The texts in order, in blocks of about ``max_chars``; a missing text counts as empty.

    A longer text makes a longer block; it is never cut.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > max_chars:
            yield TextBlock(part)
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield TextBlock(part)


def row_ranges(texts: pa.Array, most_bytes: int = 1 << 21) -> list[tuple[int, int]]:
    """Where to cut a column of texts into parts of about ``most_bytes``; a longer text is a part of its own."""
    if not len(texts):
        return []
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most_bytes
    bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(texts)]
    return list(zip(bounds, bounds[1:]))


def ragged_take(flat: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[offsets[i]:offsets[i] + lengths[i]]`` for every ``i``, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(offsets - before, lengths) + np.arange(total)]


class HashCache:
    """A fixed-size map from hashes to numbers; a newer entry takes an older one's slot."""

    def __init__(self, bits: int = 20):
        self.shift = U64(64 - bits)
        self.keys = np.zeros(1 << bits, U64)
        self.values = np.zeros(1 << bits, np.int64)

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and whether each hash was found."""
        slots = (hashes >> self.shift).astype(np.int64)
        return self.values[slots], self.keys[slots] == hashes

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        slots = (hashes >> self.shift).astype(np.int64)
        self.keys[slots] = hashes
        self.values[slots] = values
        # Of several hashes for one slot the last write wins in both arrays alike.
