"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items are compared as words with A-Z lower-cased. Runs
of ``seed_words`` words that both hold (compared by running Karp-Rabin hashes)
are joined, and runs on one diagonal grow into maximal matches. The longest
match is marked first; marked words are not used again, and what is left of an
overlapped match competes anew. The share of an item's words that end up marked
is its coverage, so a passage counts even when its parts appear in another order.

Items reach the tasks in blocks of at most ``block_bytes`` of text, so what is
broadcast stays bounded however large the benchmark is.

Defined results: null or empty texts match nothing; an item of fewer than
``MIN_WORDS`` words, which any text may hold by chance, is a leak only where it is the
whole document; repeated documents each return their rows; without items the result is empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.tables import row_key, without_rows
from barforge.llm.words import grams, word_chunks

SEED_WORDS, MIN_WORDS = 5, 8
MIN_COVERAGE = 0.6


def tiled_words(item: np.ndarray, text: np.ndarray, starts: list[tuple[int, int]], size: int) -> int:
    """Words of ``item`` covered by greedy tiling; ``starts`` are equal runs of ``size`` words (item, text)."""
    heap = []
    seeds = set(starts)
    for i, j in starts:
        if (i - 1, j - 1) in seeds:
            continue
        length = size
        while (i + length - size + 1, j + length - size + 1) in seeds:
            length += 1
        heap.append((-length, i, j))
    heapq.heapify(heap)
    used_item, used_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    while heap:
        length, i, j = heapq.heappop(heap)
        length = -length
        taken = used_item[i:i + length] | used_text[j:j + length]
        if not taken.any():
            used_item[i:i + length] = True
            used_text[j:j + length] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True])).astype(np.int8)))
        for lo, hi in zip(edges[::2], edges[1::2]):
            if hi - lo >= size:
                heapq.heappush(heap, (-int(hi - lo), i + int(lo), j + int(lo)))
    return int(used_item.sum())


class SeedIndex:
    """Items of one block with their seeds, by seed length; an item of too few words is one seed, and marked as whole."""

    def __init__(self, ids: list, texts: pa.Array, size: int):
        self.ids, self.items, self.size = ids, [], size
        for chunk in word_chunks(texts, lower=True):
            self.items += [chunk.hashes[lo:hi] for lo, hi in zip(chunk.rows[:-1], chunk.rows[1:])]
        self.tables = {}
        kinds = [(len(x), True) if len(x) < MIN_WORDS else (min(size, len(x)), False) for x in self.items]
        for length, whole in sorted(set(kinds) - {(0, True)}):
            own = [(k, grams(x, length)) for k, x in enumerate(self.items) if kinds[k] == (length, whole)]
            seeds = np.concatenate([g for _, g in own])
            item = np.concatenate([np.full(len(g), k) for k, g in own])
            place = np.concatenate([np.arange(len(g)) for _, g in own])
            order = np.argsort(seeds, kind="stable")
            self.tables[length, whole] = seeds[order], item[order], place[order]

    def leaks(self, chunk, min_coverage: float) -> Iterator[tuple[int, int, int]]:
        """(row, item, covered words) of every document of the chunk that holds enough of an item."""
        row_of = chunk.row_of_word()
        for (length, whole), (seeds, items, places) in self.tables.items():
            every = grams(chunk.hashes, length)
            first = np.searchsorted(seeds, every)
            found = np.flatnonzero(seeds[np.minimum(first, len(seeds) - 1)] == every)
            found = found[row_of[found] == row_of[found + length - 1]]
            if whole:
                found = found[np.diff(chunk.rows)[row_of[found]] == length]
            pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for at in found:
                row, here = int(row_of[at]), int(at - chunk.rows[row_of[at]])
                for k in range(first[at], np.searchsorted(seeds, every[at], "right")):
                    pairs.setdefault((row, int(items[k])), []).append((int(places[k]), here))
            for (row, item), starts in pairs.items():
                words = self.items[item]
                reach = len({p + d for p, _ in starts for d in range(length)})
                if reach < min_coverage * len(words):
                    continue  # even all its seeds together cover too little
                text = chunk.hashes[chunk.rows[row]:chunk.rows[row + 1]]
                covered = tiled_words(words, text, starts, length)
                if covered >= min_coverage * len(words):
                    yield row, item, covered


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                    seed_words: int = SEED_WORDS, block_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``covered_words``, ``item_words`` and ``coverage`` of every leaked item."""
    spark = documents.sparkSession
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    item_field = benchmark.schema["item_id"].dataType
    schema = (f"doc_id {doc_type}, item_id {item_field.simpleString()}, covered_words long, item_words long, "
              "coverage double")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-2 * size // block_bytes))
    parts = []
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if not held.num_rows:
            continue
        index = SeedIndex(held["item_id"].to_pylist(), held["text"].combine_chunks(), seed_words)
        shared = spark.sparkContext.broadcast(index)
        id_type = held.schema.field("item_id").type

        def search(batches: Iterator[pa.RecordBatch], shared=shared, id_type=id_type) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found = [(chunk.first_row + row, index.ids[item], covered, len(index.items[item]))
                         for chunk in word_chunks(batch.column(1), lower=True)
                         for row, item, covered in index.leaks(chunk, min_coverage)]
                rows, ids, covered, words = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, id_type),
                     pa.array(covered, pa.int64()), pa.array(words, pa.int64()),
                     pa.array([c / w for c, w in zip(covered, words)], pa.float64())],
                    ["doc_id", "item_id", "covered_words", "item_words", "coverage"])

        parts.append(documents.select("doc_id", "text").mapInArrow(search, schema))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item; a row is kept unless its own text leaks, whatever rows share its id."""
    key = row_key("doc_id", "text")
    leaks = benchmark_leaks(documents.select(key.alias("doc_id"), "text"), benchmark, min_coverage)
    return without_rows(documents, key, leaks.select("doc_id"))
