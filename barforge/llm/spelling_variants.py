"""Grouping the spellings of a word: each rare form leads to the common word one letter away.

The vocabulary is searched with a bit-sliced index: for every position and letter, a
bit set of the words that have this letter there. Reading a word letter by letter
against these sets, a few operations on 64-bit integers follow 64 other words at
once: those equal so far, and those with one letter replaced, left out or put in,
which read the sets of the same, the previous or the next position.

Two words one letter apart share their first half or their last half. Words meet
only within such a half, so the index is spread over tasks and never held whole. A group
holds distinct words of one length (or one letter more) with one half in common.

Defined results: a null text has no words; letters are A to Z in either case and
U+00C0 to U+00FF, of which only A to Z lose their case; ties go to the word first
in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_TIMES = 5, 3
FORM_FACTOR = 2
BATCH_WORDS = 1 << 13
LANES = 1 << 19
_ONE = np.uint64(1)


def vocabulary(documents: DataFrame, min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough letters that occur often enough."""
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return (found.where(F.length("word") >= min_letters)
            .select(F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_times))


def near_in_groups(letters: np.ndarray, group: np.ndarray, by_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (reader, other) of rows of one group that are one letter apart.

    ``letters`` has a row for each word, its letters as numbers above 0; the last column is 0 for
    the shorter words. ``group`` is sorted. Pairs of two longer words are left out, and so are pairs
    in groups ``by_end`` that share their first half: other groups have them.
    """
    n, width = letters.shape
    short = width - 1
    half = (short + 1) // 2
    first = np.flatnonzero(np.diff(group, prepend=-1) != 0)
    size = np.diff(np.append(first, n))
    blocks = -(-size // 64)
    first_block = np.cumsum(blocks) - blocks
    which = np.repeat(np.arange(len(first)), size)
    place = np.arange(n) - first[which]
    block, bit = first_block[which] + place // 64, _ONE << (place % 64).astype(np.uint64)
    start = np.repeat(first, blocks) + 64 * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
    symbols = int(letters.max()) + 1
    is_long = letters[:, short] > 0

    def bit_sets(position: int) -> np.ndarray:
        """For every block and letter, the words with this letter at the position."""
        sets = np.zeros((len(start), symbols), np.uint64)
        np.bitwise_or.at(sets, (block, letters[:, position]), bit)
        sets[:, 0] = 0
        return sets

    longer = np.zeros(len(start), np.uint64)
    np.bitwise_or.at(longer, block[is_long], bit[is_long])
    every = np.zeros(len(start), np.uint64)
    np.bitwise_or.at(every, block, bit)

    found = []
    lanes_before = np.append(0, np.cumsum(blocks[which]))
    at = 0
    while at < n:
        until = max(at + 1, int(np.searchsorted(lanes_before, lanes_before[at] + LANES, "right")) - 1)
        reader = np.repeat(np.arange(at, until), blocks[which[at:until]])
        lane = first_block[which[reader]] + np.arange(len(reader)) - (lanes_before[reader] - lanes_before[at])
        exact = every[lane]
        replaced, left_out, put_in = (np.zeros(len(reader), np.uint64) for _ in range(3))
        same_half = None
        before, now = np.zeros((len(start), symbols), np.uint64), bit_sets(0)
        for i in range(short):
            after = bit_sets(i + 1)
            letter = letters[reader, i]
            here = now[lane, letter]
            replaced = replaced & here | exact & ~here
            left_out = left_out & before[lane, letter] | exact
            put_in = (put_in | exact) & after[lane, letter]
            exact = exact & here
            if i + 1 == half:
                same_half = exact
            before, now = now, after
        last = letters[reader, short]
        reads_long = last > 0
        left_out = left_out & before[lane, last] | exact
        near = np.where(reads_long, left_out & ~longer[lane], replaced & ~longer[lane] | (put_in | exact) & longer[lane])
        near = np.where(by_end[reader], near & ~same_half, near)
        hit = np.flatnonzero(near)
        bits = np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        k, b = np.nonzero(bits)
        found.append((reader[hit[k]], start[lane[hit[k]]] + b))
        at = until
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n``, ``word``), the most frequent near word, for words that have any."""
    length = F.length("word")
    half = F.ceil(F.col("short") / 2).cast("int")
    spread = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
              .select("word", "n", "short", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
              .withColumn("half", F.when(F.col("by_end"), F.expr("right(word, short div 2)"))
                          .otherwise(F.substring(F.col("word"), F.lit(1), half))))
    key = ["short", "by_end", "half"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, key):
            short = table["short"][0].as_py()
            text = np.array([w.encode("latin-1") for w in table["word"].to_pylist()], f"S{short + 1}")
            letters = text.view(np.uint8).reshape(-1, short + 1)
            used = np.zeros(256, np.uint8)
            codes = np.flatnonzero(np.bincount(letters.ravel(), minlength=256)[1:]) + 1
            used[codes] = np.arange(1, len(codes) + 1)
            by_end = table["by_end"].to_numpy()
            group = np.cumsum(_changes(table, key)) - 1
            reader, other = near_in_groups(used[letters], group, by_end)
            if not len(reader):
                continue
            times = table["n"].to_numpy()
            rank = np.empty(len(text), np.int64)
            rank[np.argsort(text, kind="stable")] = np.arange(len(text))
            order = np.lexsort((rank[other], -times[other], reader))
            reader, other = reader[order], other[order]
            top = np.flatnonzero(np.diff(reader, prepend=-1) != 0)
            found, best = table["word"].take(pa.array(reader[top])), table["word"].take(pa.array(other[top]))
            near = np.diff(np.append(top, len(reader)))
            yield from pa.table([found, pa.array(near), pa.array(times[other[top]]), best],
                                ["word", "near", "best_n", "best_word"]).combine_chunks().to_batches()

    found = (spread.repartition(*key).sortWithinPartitions(*key)
             .mapInArrow(search, "word string, near long, best_n long, best_word string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best_word").alias("word")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best_word")))


def _changes(table: pa.Table, key: list[str]) -> np.ndarray:
    """True where a row's key differs from the row before it, and on the first row."""
    changed = np.zeros(len(table), bool)
    changed[0] = True
    for name in key:
        values = table[name].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return changed


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Tables of about ``BATCH_WORDS`` rows or one group, without cutting a group, all of one ``short`` length."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < BATCH_WORDS:
            continue
        table = pa.Table.from_batches(held)
        last = int(np.flatnonzero(_changes(table, key))[-1])
        yield from _one_length(table.slice(0, last))
        held, rows = table.slice(last).to_batches(), len(table) - last
    if held:
        yield from _one_length(pa.Table.from_batches(held))


def _one_length(table: pa.Table) -> Iterator[pa.Table]:
    if len(table):
        cuts = [*np.flatnonzero(_changes(table, ["short"])).tolist(), len(table)]
        yield from (table.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word with the common word that it may be a variant of.

    ``form`` is the most frequent near word, if it is at least twice as frequent, and ``form_n`` its
    occurrences; ``root`` is where the forms lead to in the end. As each step at least
    doubles the frequency, the ways to the roots are short and have no circles.
    """
    words = stored(vocabulary(documents), "vocabulary")
    is_form = F.col("best_n") >= FORM_FACTOR * F.col("n")
    known = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "near-words")
    steps = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not steps.where("moved").limit(1).count():
            break
        steps = steps.drop("moved")
    return known.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
