"""Removal of word passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. The first occurrence of
a window, by document id and then by position, stays; the words of all later
ones are removed.

1. Every window has an anchor: its eight-word run with the smallest hash. Equal windows have equal anchors,
   so only windows around anchors that occur twice can recur. Few anchors do.
2. Documents send the stretch of words around each such anchor to the anchor's shard.
3. A shard confirms which windows recur, compiles an Aho-Corasick automaton of them, and streams its stretches,
   in document order, through it. Every occurrence after the first gives a range of words to remove.

Shards are filled anchor by anchor up to ``SHARD_WORDS`` words. Defined results: null, empty and wordless texts
have no words and the digest of the empty text; rows that share an id count as one document, so repeated rows do not
remove each other; rows with a null id come before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.repeats import with_repeated_key
from barforge.llm.tables import stored
from barforge.llm.words import Chunk, grams, signed, word_chunks

WINDOW, ANCHOR = 20, 8
SHARD_WORDS = 1_000_000


def anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window starts of a chunk, the word where each one's anchor starts, and all anchor hashes."""
    hashes = grams(chunk.hashes, ANCHOR)
    if len(chunk.hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes
    row = chunk.row_of_word()
    starts = np.flatnonzero(row[:len(row) - WINDOW + 1] == row[WINDOW - 1:])
    span = WINDOW - ANCHOR + 1
    best, at = hashes[starts].copy(), starts.copy()
    for k in range(1, span):
        smaller = hashes[starts + k] < best
        best[smaller] = hashes[starts + k][smaller]
        at[smaller] = starts[smaller] + k
    return starts, at, hashes


def repeated_anchors(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the word positions of its anchors that occur twice or more anywhere."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(1)):
                _, at, hashes = anchors(chunk)
                at = np.unique(at)
                rows = chunk.row_of_word()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(hashes[at])), batch.column(0).take(pa.array(rows + chunk.first_row)),
                     pa.array((at - chunk.rows[rows]).astype(np.int32))], ["anchor", "doc_id", "position"])

    found = documents.select("doc_id", "text").mapInArrow(read, f"anchor long, doc_id {id_type}, position int")
    return with_repeated_key(found, "anchor").groupBy("doc_id").agg(F.collect_set("position").alias("positions"))


def stretches(documents: DataFrame) -> DataFrame:
    """The words around each repeated anchor: ``anchor``, ``doc_id``, ``start`` and ``words`` as 32-bit codes."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    held = (documents.select("doc_id", "text").join(repeated_anchors(documents).withColumnRenamed("doc_id", "owner"),
                                                    F.col("doc_id").eqNullSafe(F.col("owner"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2)
            for chunk in word_chunks(batch.column(1)):
                starts, at, hashes = anchors(chunk)
                wanted = [known[chunk.first_row + r].values.to_numpy() + chunk.rows[r] for r in range(len(chunk))]
                fitting = np.isin(at, np.concatenate(wanted))
                starts, at = starts[fitting], at[fitting]
                first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
                last = np.append(first[1:], len(at)) - 1
                if not len(at):
                    continue
                rows = chunk.row_of_word()[starts[first]]
                codes = (chunk.hashes >> np.uint64(33)).astype("<u4")
                words = [codes[a:b + WINDOW].tobytes() for a, b in zip(starts[first], starts[last])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(hashes[at[first]])), batch.column(0).take(pa.array(rows + chunk.first_row)),
                     pa.array((starts[first] - chunk.rows[rows]).astype(np.int32)), pa.array(words, pa.binary())],
                    ["anchor", "doc_id", "start", "words"])

    return held.select("doc_id", "text", "positions").mapInArrow(
        read, f"anchor long, doc_id {id_type}, start int, words binary")


def later_occurrences(stretches: list[tuple[object, bytes]]) -> Iterator[tuple[int, int]]:
    """(stretch, window start) of every window that an earlier stretch, or the same one before, holds too.

    Stretches are (place, words) in document order; those at one place come from repeated rows and are one.
    A stretch equal to an earlier one repeats it whole; only different ones meet the automaton.
    """
    first_place: dict[bytes, object] = {}
    different = []
    for k, (place, held) in enumerate(stretches):
        if held not in first_place:
            first_place[held] = place
            different.append((k, np.frombuffer(held, "<u4")))
        elif first_place[held] != place:
            yield from ((k, start) for start in range(len(held) // 4 - WINDOW + 1))
    words = [w for _, w in different]
    codes = np.concatenate(words)
    bounds = np.cumsum([0] + [len(w) for w in words])
    keys = grams(codes.astype(np.uint64), WINDOW)
    fits = np.ones(len(codes), bool)
    for k in range(1, WINDOW):
        fits[bounds[1:] - k] = False
    starts = np.flatnonzero(fits)
    _, first, counts = np.unique(keys[starts], return_index=True, return_counts=True)
    recurring = starts[first[counts > 1]]
    if not len(recurring):
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for number, start in enumerate(recurring.tolist()):
        automaton.add_word(tuple(codes[start:start + WINDOW].tolist()), number)
    automaton.make_automaton()
    seen: list[object] = [None] * len(recurring)
    for k, stretch in different:
        for end, number in automaton.iter(tuple(stretch.tolist())):
            here = stretches[k][0], end
            if seen[number] is None:
                seen[number] = here
            elif seen[number] != here:
                yield k, end - WINDOW + 1


def removed_ranges(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of word ranges that repeat earlier ones."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def search(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables)
        places = zip(table["doc_id"].to_pylist(), table["start"].to_pylist())
        found = np.array(sorted(later_occurrences(list(zip(places, table["words"].to_pylist())))), np.int64)
        found = found.reshape(-1, 2)
        edge = np.flatnonzero(np.append(True, (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] != found[:-1, 1] + 1)))
        edge = edge[:len(found)]
        last = np.append(edge[1:], len(found))[:len(edge)] - 1
        base = table["start"].to_numpy()[found[edge, 0]]
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(found[edge, 0])), pa.array(base + found[edge, 1]),
             pa.array(base + found[last, 1] + WINDOW)], ["doc_id", "start", "end"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            anchor = table["anchor"].to_numpy()
            if size > SHARD_WORDS and len(anchor):
                ends = int(np.searchsorted(anchor, anchor[0], "right"))
                whole = held[-1]["anchor"][-1].as_py() != anchor[0]
                if whole or ends < len(anchor):  # an anchor's stretches stay in one shard
                    yield search(held if whole else [*held, table.slice(0, ends)])
                    table = table if whole else table.slice(ends)
                    held, size = [], 0
            held.append(table)
            size += table["words"].nbytes // 4
        if held:
            yield search(held)

    return (stretches(documents).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(shards, f"doc_id {id_type}, start long, end long"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the digest of the kept words and the kept text, for every document."""
    documents = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    ranges = stored(removed_ranges(documents).groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("ranges")).withColumnRenamed("doc_id", "owner"), "ranges")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, digests, kept = [], [], [], []
            for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                stay = np.ones(len(words), bool)
                for start, end in cuts or ():
                    stay[start:end] = False
                left = b" ".join([words[k] for k in np.flatnonzero(stay)] if cuts else words)
                totals.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                digests.append(hashlib.sha256(left).hexdigest())
                kept.append(left.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return (documents.join(ranges, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select("doc_id", "text", "ranges")
            .mapInArrow(clean, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string"))
