"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

The terms of a text are its runs of two and of three words, lower-cased. Each
occurrence of a term votes on all 256 bits, for one where the term's hash has
one and for zero elsewhere, so a term weighs as often as it occurs. Texts that
share most terms therefore share most bits, and unrelated texts about half.

Two fingerprints within ``radius`` bits agree on at least one of ``radius + 1``
blocks of bits. The search keeps one table for each block, permuted so that this
block leads, and compares only what agrees on a leading block. Equal fingerprints
meet as one, and a block that many share is spread over tasks, so no task holds
all of them.

Defined results: a null text counts as empty; texts without words have the
fingerprint zero; a text shorter than a term is one term; equal texts have equal
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.words import Chunk, grams, mix, signed, word_chunks

TERM_WORDS = (2, 3)
BITS, LONGS = 256, 4
MOST_ADDED = 255  # ones that a byte can count
GROUP_ROWS = 1 << 14
PAIRS_AT_ONCE = 1 << 18

_ONE_A_BYTE = np.uint64(0x0101010101010101)
_SEEDS = np.arange(1, LONGS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def terms(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The term hashes of a chunk, row by row, and the number of them in each row."""
    first, words = chunk.rows[:-1], np.diff(chunk.rows)
    parts, rows = [], []
    for size in TERM_WORDS:
        every = grams(chunk.hashes, size)
        row = chunk.row_of_word()[:len(every)]
        inside = np.arange(len(every)) + size <= chunk.rows[1:][row]
        parts.append(every[inside])
        rows.append(row[inside])
        for r in np.flatnonzero((words > 0) & (words < size)):
            parts.append(grams(chunk.hashes[first[r]:first[r] + words[r]], int(words[r])))
            rows.append(np.array([r]))
    row = np.concatenate(rows)
    return np.concatenate(parts)[np.argsort(row, kind="stable")], np.bincount(row, minlength=len(chunk))


def vote(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Four 64-bit words for each row: the bits that most of its terms have.

    Eight bits are counted at once, each in its own byte of a 64-bit word, over at most 255 terms.
    """
    found = np.zeros((len(counts), LONGS), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return found
    n, start = counts[full], (np.cumsum(counts) - counts)[full]
    pieces = -(-n // MOST_ADDED)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(start, pieces) + MOST_ADDED * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    for k, seed in enumerate(_SEEDS):
        bits = mix(hashes + seed)
        for shift in range(8):
            ones = np.add.reduceat(bits >> np.uint64(shift) & _ONE_A_BYTE, cuts).view(np.uint8).reshape(-1, 8)
            ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
            won = (2 * ones > n[:, None]).astype(np.uint8)
            found[full, k] |= np.ascontiguousarray(won).view(np.uint64)[:, 0] << np.uint64(shift)
    return found


@F.arrow_udf(T.ArrayType(T.LongType()))
def simhash(text: pa.Array) -> pa.Array:
    """The 256-bit fingerprint of a text as four longs."""
    found = [vote(*terms(chunk)) for chunk in word_chunks(text, lower=True)]
    words = signed(np.concatenate(found).ravel()) if found else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, LONGS, dtype=np.int32)), pa.array(words))


def as_text(fingerprint: str) -> Column:
    """A fingerprint column as 64 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.col(fingerprint)[k]), 16, "0") for k in range(LONGS))))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprint columns: 1 for equal texts, about 0.5 for unrelated ones."""
    apart = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(LONGS)), F.lit(0))
    return 1 - apart / F.lit(float(BITS))


def near_fingerprints(rows: DataFrame, radius: int = 7) -> DataFrame:
    """``fingerprint`` and ``n_near``: how many other rows lie within ``radius`` bits, for all that have any.

    ``rows`` has a column ``fingerprint`` as ``simhash`` gives it; ``radius`` is 31 at most.
    """
    tables = max(LONGS, 1 << radius.bit_length())
    width = BITS // tables
    mask = (1 << width) - 1 if width < 64 else -1

    def block(table: int) -> Column:
        word, place = divmod(table * width, 64)
        return F.shiftrightunsigned(F.col("fingerprint")[word], place).bitwiseAND(F.lit(mask))

    known = rows.groupBy("fingerprint").agg(F.count("*").alias("n"))
    spread = known.select("fingerprint", "n", F.posexplode(F.array(*map(block, range(tables)))).alias("table", "block"))
    shared = spread.groupBy("table", "block").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    parts = F.ceil(F.col("size") / GROUP_ROWS).cast("int")
    met = spread.join(shared, ["table", "block"]).withColumn("parts", parts)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    sides = met.select("table", "block", "fingerprint", "n", F.lit(False).alias("seen"), own.alias("part")).unionAll(
        met.select("table", "block", "fingerprint", "n", F.lit(True), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, readers, near = None, np.zeros((0, LONGS), np.int64), np.zeros(0, np.int64)

        def result() -> pa.RecordBatch:
            kept = readers[near > 0]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, kept.size + 1, LONGS, dtype=np.int32)),
                                             pa.array(kept.ravel()))
            return pa.RecordBatch.from_arrays([lists, pa.array(near[near > 0])], ["fingerprint", "near"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy() for c in ("table", "block", "part")], axis=1)
            prints = batch["fingerprint"].flatten().to_numpy().reshape(-1, LONGS)
            times, seen = batch["n"].to_numpy(), batch["seen"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if group != tuple(keys[lo]):
                    if near.any():
                        yield result()
                    group, readers, near = tuple(keys[lo]), prints[:0], near[:0]
                middle = lo + int(np.searchsorted(seen[lo:hi], True))
                readers = np.concatenate([readers, prints[lo:middle]])
                near = np.concatenate([near, np.zeros(middle - lo, np.int64)])
                step = max(1, PAIRS_AT_ONCE // max(1, len(readers)))
                for at in range(middle, hi, step):
                    until = min(at + step, hi)
                    near += _within(readers, prints[at:until], radius, int(keys[lo, 0]), width) @ times[at:until]
        if near.any():
            yield result()

    order = ["table", "block", "part", "seen"]
    found = (sides.repartition("table", "block", "part").sortWithinPartitions(*order)
             .mapInArrow(count, "fingerprint array<bigint>, near long"))
    return (found.unionAll(known.where(F.col("n") > 1).select("fingerprint", F.col("n") - 1))
            .groupBy("fingerprint").agg(F.sum("near").alias("n_near")))


def _within(a: np.ndarray, b: np.ndarray, radius: int, table: int, width: int) -> np.ndarray:
    """Which pairs are near but not equal and agree on no block of an earlier table, where they met already."""
    apart = (a[:, None, :] ^ b[None, :, :]).view(np.uint64)
    bits = np.bitwise_count(apart).sum(axis=2, dtype=np.int64)
    earlier = apart.view(f"u{width // 8}")[:, :, :table] == 0
    return ((bits > 0) & (bits <= radius) & ~earlier.any(axis=2)).astype(np.int64)
