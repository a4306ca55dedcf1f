"""Stretches of a text that repeat the same words over and over, such as looping generator output.

A run is a stretch of consecutive words with period q: words q apart are identical. It is as long as it can be, at least
``LEAST_WORDS`` words and two periods, and has no smaller period.

Words that equal a word q places earlier lie on the diagonal of lag q. Going through the text, a sample of short windows
is looked up among the earlier windows at each lag. Every earlier occurrence lengthens the match on its diagonal;
where a diagonal ends, its exact ends are found and the run comes out if the match is long enough. Windows grow with the
lag, so a word that occurs in every line costs no more than others: the work for a text of n words is in proportion to n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.words import Words, mix, text_blocks

LEAST_WORDS = 12
# Lags below this are searched with windows of two words.
SHORT_LAGS = 8
# Windows compared with earlier ones at a time.
PAIRS = 1 << 19

_STEP = np.uint64(0xD6E8FEB86659FD93)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Windows:
    """Hashes of the 1, 2, 4, ... words from each word on. Those that reach beyond the last word hold no meaning."""

    def __init__(self, hashes: np.ndarray):
        self.sizes = [hashes]

    def of(self, size: int) -> np.ndarray:
        while 1 << (len(self.sizes) - 1) < size:
            half, last = 1 << (len(self.sizes) - 1), self.sizes[-1]
            longer = last.copy()
            longer[:-half] = mix(last[:-half] * _STEP + last[half:]) if half < len(last) else 0
            self.sizes.append(longer)
        return self.sizes[size.bit_length() - 1]

    def reach(self, at: np.ndarray, lag: np.ndarray, limit: np.ndarray, below: int, back: bool) -> np.ndarray:
        """How far, up to ``below`` - 1 words, a match on a diagonal goes on from ``at`` without passing ``limit``."""
        at, size = at.copy(), below // 2
        while size:
            hashes = self.of(size)
            begin = at - size if back else at
            inside = begin - lag >= limit if back else begin + size <= limit
            begin = np.where(inside, begin, lag)
            at += np.where(inside & (hashes[begin] == hashes[begin - lag]), -size if back else size, 0)
            size //= 2
        return at


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start, then period.

    ``hashes`` has a value per word; the words of text ``i`` are ``first[i]:first[i + 1]``, and runs stay inside a text.
    """
    windows, sizes = _Windows(hashes), np.diff(first)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    found = [np.zeros((3, 0), np.int64)]
    low, high, width = 1, SHORT_LAGS, 2
    while len(hashes) and sizes.max() >= max(LEAST_WORDS, 2 * low):
        at = np.arange(0, len(hashes) - width + 1, width)
        at = at[(sizes >= max(LEAST_WORDS, 2 * low))[text_of[at]]]
        begin, end = first[text_of[at]], first[text_of[at] + 1]
        inside = (at - low >= begin) & (at + width <= end)
        found.append(_level(windows, at[inside], begin[inside], end[inside], low, high, width))
        low, high, width = high, 2 * high, high // 2
    start, length, period = np.concatenate(found, axis=1)
    # A run also matches at multiples of its period: the same stretch counts once, with the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _level(windows: _Windows, at: np.ndarray, begin: np.ndarray, end: np.ndarray, low: int, high: int, width: int) -> np.ndarray:
    """Runs with periods from ``low`` to below ``high``, from the windows of ``width`` words that begin ``at``."""
    hashes, lags, hits = windows.of(width), np.arange(low, high), []
    rows = max(PAIRS // len(lags), 1)
    for i in range(0, len(at), rows):
        part = at[i : i + rows, None]
        earlier = part - lags
        row, column = np.nonzero((hashes[part] == hashes[earlier]) & (earlier >= begin[i : i + rows, None]))
        hits.append(np.stack([lags[column], row + i]))
    lag, row = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), np.int64)
    order = np.lexsort((row, lag))
    lag, row = lag[order], row[order]
    place, begin, end = at[row], begin[row], end[row]
    # Hits that follow each other on a diagonal of one text are one match.
    breaks = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + width) | (begin[1:] != begin[:-1])
    opens, closes = np.flatnonzero(np.r_[True, breaks][: len(lag)]), np.flatnonzero(np.r_[breaks, True][-len(lag) :] if len(lag) else breaks)
    lag = lag[opens]
    left = windows.reach(place[opens], lag, begin[opens], width, True)
    right = windows.reach(place[closes] + width, lag, end[closes], width, False)
    start, length = left - lag, right - left + lag
    enough = length >= np.maximum(LEAST_WORDS, 2 * lag)
    return np.stack([start[enough], length[enough], lag[enough]])


def _repeats(start: np.ndarray, length: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words some run contains after its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, collapsed, where, values = [], [], [0], []
        for lo, hi, data, offsets in text_blocks(batch.columns[-1]):
            words = Words(data, offsets)
            start, length, period = find_runs(words.hashes, words.first)
            bounds = np.searchsorted(start, words.first)
            repeated = _repeats(start, length, period, len(words.hashes))
            values.append(np.stack([start - np.repeat(words.first[:-1], np.diff(bounds)), length, period]))
            where += (where[-1] + bounds[1:]).tolist()
            counts += np.diff(words.first).tolist()
            for i in range(hi - lo):
                text = data[offsets[i] : offsets[i + 1]].tobytes().split()
                if bounds[i] < bounds[i + 1]:
                    text = [text[j] for j in np.flatnonzero(~repeated[words.first[i] : words.first[i + 1]])]
                collapsed.append(b" ".join(text))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *values], axis=1)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN_TYPE.value_type))
        made = [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(where, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, *carried: str) -> DataFrame:
    """One row per row of ``docs``: the carried columns, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and ``period``, by start, then period. ``collapsed`` is the text
    without the words that a run holds after its first period, words joined by one space. A null text has no
    words, so it gives no runs and an empty ``collapsed``. Rows are judged alone, so repeated ids and columns that
    aren't carried make no difference. Texts are taken whole: a task needs about 300 bytes of memory per word of its longest one.
    """
    rows = docs.select(*carried, F.col("text").cast("string").alias("_text"))
    types = [f"`{name}` {kind}" for name, kind in rows.select(*carried).dtypes]
    return rows.mapInArrow(_scan, ", ".join([*types, "n_words bigint", f"runs {RUNS}", "collapsed string"]))


def run_digest(found: DataFrame, *carried: str) -> DataFrame:
    """For each row of ``find_periodic_runs``: its number of runs, its longest run and digests of all runs and of the collapsed text.

    The longest run is null without runs; ties go to the smallest start, then period. ``exponent_milli`` tells how often
    the period fits into the run, in thousandths.
    """
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    longest = F.when(F.size("runs") > 0, best)
    return found.withColumn("_longest", longest).select(
        *carried, F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), (-F.col("_longest.shorter")).alias("length"),
        F.col("_longest.period").alias("period"), F.expr("-1000 * _longest.shorter div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
