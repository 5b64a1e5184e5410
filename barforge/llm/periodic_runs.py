"""Stretches of text in which the same words come round again and again.

A run is a stretch of words in which words ``period`` apart are equal. It counts
if it is at least four periods and six words long, and it is as long as it can
be. Every word of such a run occurs four times in it. So words that occur less
often split a text into segments, words that occur less often within their
segment split it again, and so on until nothing changes. Prose falls apart after
a few passes, for all texts of a batch together.

What survives is scanned lag by lag. A run of period q holds three equal blocks of q
words at multiples of q. Comparing the hashes of these blocks takes n/q steps for
a lag, so all lags of a long segment together take little more than its length.

Defined results: null and empty texts have no runs; words differ by case; rows are
judged one by one, so repeated rows repeat their result.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barforge.llm.words import word_chunks

MIN_PERIODS, MIN_WORDS = 4, 6
_BASE = np.uint64(0x9E3779B97F4A7C15)


def surviving_segments(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the segments whose every word occurs often enough in them to belong to a run.

    ``rows`` holds the first word of each text and the end of the last one.
    """
    at = np.arange(len(hashes))  # the words still in question
    word = np.unique(hashes, return_inverse=True)[1]
    segment = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    while len(at):
        key = segment * len(hashes) + word[at]
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order], prepend=-1) != 0
        times = np.diff(np.append(np.flatnonzero(same), len(key)))
        often = np.empty(len(at), bool)
        often[order] = np.repeat(times >= MIN_PERIODS, times)
        length = np.bincount(segment)
        stay = often & (length[segment] >= MIN_WORDS)
        if stay.all():
            break
        at, before = at[stay], segment[stay]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(before, prepend=-1) != 0)) - 1
        # A segment that lost nothing is stable: only the others are looked at again.
        kept = np.bincount(segment)
        first = np.cumsum(kept) - kept
        stable = kept == length[before[first]]
        yield from zip(at[first[stable]].tolist(), (at[first[stable]] + kept[stable]).tolist())
        at, segment = at[~stable[segment]], segment[~stable[segment]]
    if len(at):
        first = np.flatnonzero(np.diff(segment, prepend=-1) != 0)
        yield from zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + 1).tolist())


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in a segment of word hashes."""
    n = len(words)
    longest = n // MIN_PERIODS
    powers = np.cumprod(np.full(n + 1, _BASE)) if longest else np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:n])) if longest else powers
    found: list[tuple[int, int, int]] = []  # in the order of their starts
    starts = reach = np.zeros(0, np.int64)

    def inside(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a run of a smaller period holds the whole stretch, which then has that period."""
        k = np.searchsorted(starts, begins, "right")
        return (k > 0) & (np.append(0, reach)[k] >= ends)

    for q in range(1, longest + 1):
        blocks = np.diff(sums[::q])
        same = blocks[:-1] * powers[q - 1] == blocks[1:]
        seen = q * np.flatnonzero(same[:-1] & same[1:])
        if not len(seen) or inside(seen, seen + 3 * q).all():
            continue
        equal = np.diff(np.concatenate(([0], words[:-q] == words[q:], [0])).astype(np.int8))
        begins, ends = np.flatnonzero(equal == 1), np.flatnonzero(equal == -1) + q
        new = (ends - begins >= max(MIN_WORDS, MIN_PERIODS * q)) & ~inside(begins, ends)
        for begin, end in zip(begins[new].tolist(), ends[new].tolist()):
            insort(found, (begin, end, q))
        if new.any():
            starts = np.array([r[0] for r in found])
            reach = np.maximum.accumulate([r[1] for r in found])
    return found


def _report(runs: list[tuple[int, int, int]], words: list[bytes]) -> tuple:
    """The runs as start, length and period, the one with most rounds, and the words that stay."""
    runs = sorted((begin, end - begin, q) for begin, end, q in runs)
    top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    stay = np.ones(len(words), bool)
    for start, length, q in runs:
        stay[start + q:start + length] = False
    text = b" ".join(words if not runs else [w for w, s in zip(words, stay) if s]).decode()
    milli = 1000 * top[1] // top[2] if top else None
    return len(runs), *(top or (None,) * 3), milli, [dict(zip(("start", "length", "period"), r)) for r in runs], text


RESULT = pa.schema([
    ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
    ("exponent_milli", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed_text", pa.string())])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document, and its text with one period left of each.

    Returns ``doc_id``, ``n_runs``; ``start`` (word number), ``length``, ``period`` and
    ``exponent_milli`` (1000 * length / period) of the run with most rounds, the
    first and shortest of equals; all ``runs`` by start and period; and ``collapsed_text``, the words left.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(1)):
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(chunk))]
                for begin, end in surviving_segments(chunk.hashes, chunk.rows):
                    row = int(np.searchsorted(chunk.rows, begin, "right")) - 1
                    start = begin - int(chunk.rows[row])
                    runs[row] += [(start + b, start + e, q) for b, e, q in runs_of(chunk.hashes[begin:end])]
                data = chunk.data.tobytes()
                bounds = list(zip(chunk.starts.tolist(), chunk.ends.tolist()))
                rows = [_report(found, [data[b:e] for b, e in bounds[lo:hi]])
                        for found, lo, hi in zip(runs, chunk.rows[:-1], chunk.rows[1:])]
                ids = batch.column(0).slice(chunk.first_row, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(values, field.type) for values, field in zip(zip(*rows), RESULT))],
                    ["doc_id", *RESULT.names])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {id_type}, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
