"""Words of whole texts as 64-bit hashes, computed a block of bytes at a time with numpy.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. In UTF-8 these separators are single bytes
that never occur inside another character, so words can be found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; bounds the temporary arrays (about 40 bytes a byte of text).
BLOCK_BYTES = 1 << 18

SPACES = bytes([*range(0x09, 0x0E), 0x20])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values end far apart."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_SUM_CODE = mix(np.arange(1001, 1257, dtype=np.uint64) * _BASE)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(int(_BASE), BLOCK_BYTES + 1)
_INVERSE = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK_BYTES + 1)


class Words:
    """The words of several texts.

    ``hashes`` has one value per word, ``first[i]:first[i + 1]`` are the words of
    text ``i``, and ``begin``/``end`` are byte positions in ``data``. ``between`` has the ASCII characters that part words.
    With ``sums``, each word also has a second hash in ``sums``, made in another way.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: bytes = SPACES, sums: bool = False):
        self.data = data
        separates = np.zeros(256, bool)
        separates[list(between)] = True
        space = separates[data]
        word = ~space
        opens, closes = word.copy(), word.copy()
        opens[1:] &= space[:-1]
        closes[:-1] &= space[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.hashes = self._hash(_LOWER if lower else None)
        if sums:
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_SUM_CODE[_LOWER[data] if lower else data], out=total[1:])
            self.sums = total[self.end] - total[self.begin]

    def _hash(self, fold: np.ndarray | None) -> np.ndarray:
        out = np.zeros(len(self.begin), np.uint64)
        at = 0
        while at < len(out):
            low = self.begin[at]
            upto = max(at + 1, int(np.searchsorted(self.end, low + BLOCK_BYTES, side="right")))
            part = self.data[low : self.end[upto - 1]]
            if len(part) > BLOCK_BYTES:
                out[at] = self._hash_long(part, fold)
            else:
                sums = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(_BYTE_CODE[part if fold is None else fold[part]] * _POWER[: len(part)], out=sums[1:])
                begin, end = self.begin[at:upto] - low, self.end[at:upto] - low
                out[at:upto] = (sums[end] - sums[begin]) * _INVERSE[begin]
            at = upto
        return mix(out + (self.end - self.begin).astype(np.uint64) * _BASE)

    @staticmethod
    def _hash_long(part: np.ndarray, fold: np.ndarray | None) -> np.uint64:
        """One word that is longer than a block: the same polynomial, summed block by block."""
        total, scale = 0, 1
        for at in range(0, len(part), BLOCK_BYTES):
            block = part[at : at + BLOCK_BYTES]
            codes = _BYTE_CODE[block if fold is None else fold[block]]
            total += int(np.sum(codes * _POWER[: len(block)], dtype=np.uint64)) * scale
            scale = scale * int(_POWER[BLOCK_BYTES]) % (1 << 64)
        return np.uint64(total % (1 << 64))

    def windows(self, k: int) -> np.ndarray:
        """Hash of the ``k`` words from each word on, across text ends too; the caller picks those inside a text."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, np.uint64)
        total, covered = np.zeros(n - k + 1, np.uint64), 0
        power, width = self.hashes, 1
        while True:
            if k & width:
                total += power[covered : covered + n - k + 1] * np.uint64(pow(int(_BASE), covered, 1 << 64))
                covered += width
            if covered == k:
                return mix(total)
            power = power[:-width] + power[width:] * np.uint64(pow(int(_BASE), width, 1 << 64))
            width *= 2


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column of texts into runs of rows of about ``BLOCK_BYTES``.

    Yields the first row, the row after the last, the bytes and each text's
    offsets in them. Nulls count as empty texts. A longer text is a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        upto = min(upto, len(texts))
        yield row, upto, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row]
        row = upto
