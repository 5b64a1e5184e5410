"""Log-bilinear language model trained with noise-contrastive estimation.

Spark counts all words of the training documents. Every word with a share of at
least ``1 / (VOCABULARY * cube root of all words)`` is told apart by the model, so its vocabulary
grows with the corpus but stays small enough to send to every task. Words are put into
classes of equal share, by frequency. The model predicts the class of the next word
and then the word within its class. Both have vectors; they are compared with the sum of
the vectors of the words before, each scaled by its distance. All rarer words form one
more class, inside which a word has its smoothed unigram share from the joined counts.

Documents are dealt to rounds and shards by a hash, however the table is split. In
each round every shard goes on from the same parameters with its own documents, and
the results are averaged by words. A shard is large compared with the model, so moving
parameters costs little. Scoring takes normalised log-probabilities from matrix products.

Defined results: a null or empty text is the end token alone; repeated rows each
return a row; without training documents every word has the same probability.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.quality_classifier import held_out
from barforge.llm.tables import stored
from barforge.llm.words import Chunk, signed, word_chunks

VOCABULARY, REACH, WIDTH = 100, 4, 8
COUNTED = 8  # times as many words are sent with their counts, which saves most of the join
CLASS_NOISE, WORD_NOISE, BATCH, RATE, SMOOTHING = 32, 1, 4096, 0.1, 0.1
ROUNDS, SHARD_WORDS, SHARD_SIZE = 3, 1 << 19, 32  # a shard has SHARD_WORDS words a round, or SHARD_SIZE for each of the model
PARAMETERS_A_ROW, STRETCH = 1 << 16, 1 << 15
END = np.uint64(1)


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row, and where rows begin."""
    return np.insert(chunk.hashes, chunk.rows[1:], END), chunk.rows + np.arange(len(chunk.rows))


def count_words(documents: DataFrame) -> DataFrame:
    """``token`` and its count ``c``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(chunk)[0] for chunk in word_chunks(batch.column(0), lower=True)]
            words, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(words)), pa.array(counts)], ["token", "c"])

    return documents.select("text").mapInArrow(count, "token long, c long").groupBy("token").agg(F.sum("c").alias("c"))


class Model:
    """The vocabulary, most frequent word first and all rarer words last, its classes and the parameters.

    ``words`` may go on with words beyond the vocabulary, of which only the counts are of use.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, vocabulary: int):
        order = np.argsort(words)
        self.words, self.order = words[order], order
        self.total, self.scale = total, total + SMOOTHING * (distinct + 1)
        self.unigram = np.log10((counts + SMOOTHING) / self.scale)
        self.other = n = vocabulary
        counts = counts[:n]
        self.rest = total - counts.sum() + SMOOTHING * (distinct - n + 1)
        weight = counts + SMOOTHING
        middle = (np.cumsum(weight) - weight / 2) / max(weight.sum(), 1)
        classes = np.unique(np.floor(middle * np.sqrt(n)), return_inverse=True)[1]
        self.class_of = np.append(classes, classes.max(initial=-1) + 1)  # rarer words are the last class
        self.first = np.flatnonzero(np.diff(self.class_of, prepend=-1, append=-1))
        weight = np.append(weight, self.rest)
        self.upto = np.append(0, np.cumsum(weight / weight.sum()))
        self.class_share = np.diff(self.upto[self.first])
        word_share = np.diff(self.upto) / self.class_share[self.class_of]
        start = np.random.default_rng(5)
        self.vectors = start.normal(0, 0.1, (n + 1, WIDTH)).astype(np.float32)
        self.places = np.ones((REACH, WIDTH), np.float32)
        # The last column of output vectors is the bias.
        self.classes = np.zeros((len(self.class_share), WIDTH + 1), np.float32)
        self.classes[:, -1] = np.log(self.class_share)
        self.outputs = np.zeros((n + 1, WIDTH + 1), np.float32)
        self.outputs[:, -1] = self.word_level = np.log(word_share)

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.places, self.classes, self.outputs]

    def with_parameters(self, flat: np.ndarray) -> Model:
        """The same model with other parameters, all in one row."""
        new, at = copy.copy(self), 0
        for name in ("vectors", "places", "classes", "outputs"):
            old = getattr(self, name)
            setattr(new, name, flat[at:at + old.size].reshape(old.shape))
            at += old.size
        return new

    def place(self, found: np.ndarray) -> np.ndarray:
        """Place of each token among the words by frequency; all that are not there share the place after the last."""
        if not len(self.words):
            return np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[at] == found, self.order[at], len(self.words))

    def rank(self, found: np.ndarray) -> np.ndarray:
        """Place of each token in the vocabulary; rarer words share the last one."""
        return np.minimum(self.place(found), self.other)

    def contexts(self, ranks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The ``REACH`` words before each token of its own row; -1 before its beginning."""
        place = np.arange(len(ranks)) - np.repeat(rows[:-1], np.diff(rows))
        before = np.full((len(ranks), REACH), -1)
        for k in range(1, REACH + 1):
            inside = np.flatnonzero(place >= k)
            before[inside, k - 1] = ranks[inside - k]
        return before

    def guesses(self, before: np.ndarray) -> np.ndarray:
        """The predicted vector of each token, with a one for the bias."""
        found = np.ones((len(before), WIDTH + 1), np.float32)
        vectors = self.vectors[before] * (before >= 0)[:, :, None]
        found[:, :-1] = np.einsum("bkw,kw->bw", vectors, self.places)
        return found

    def log_shares(self, ranks: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 probability of each token, normalised over classes and over the words of its class."""
        guess, own = self.guesses(before), self.class_of[ranks]
        logs = chosen_log(guess @ self.classes.T, own)
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(len(self.first)))
        for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)):
            at, lo, hi = order[cuts[c]:cuts[c + 1]], self.first[c], self.first[c + 1]
            logs[at] += chosen_log(guess[at] @ self.outputs[lo:hi].T, ranks[at] - lo)
        return logs / np.log(10)


def chosen_log(energy: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log of the softmax of each row at its chosen column."""
    own = energy[np.arange(len(chosen)), chosen]
    if energy.max(initial=0) > 80:  # beyond what a float can hold as a power
        top = energy.max(1, keepdims=True)
        energy, own = energy - top, own - top[:, 0]
    return own - np.log(np.exp(energy, out=energy).sum(1))


class Trainer:
    """Noise-contrastive estimation with Adagrad, from a model's parameters."""

    def __init__(self, model: Model, seed: int):
        self.model, self.rng = copy.copy(model), np.random.default_rng(seed)
        self.model.vectors, self.model.places, self.model.classes, self.model.outputs = map(np.copy, model.parameters())
        self.squares = [np.ones_like(p) for p in model.parameters()]

    def step(self, ranks: np.ndarray, before: np.ndarray) -> None:
        """One batch: the class of each word against classes drawn for the batch, the word against others of its class."""
        m = self.model
        guess, own = m.guesses(before), m.class_of[ranks]
        drawn = (np.searchsorted(m.upto[m.first], self.rng.random(CLASS_NOISE), "right") - 1).clip(0, len(m.classes) - 1)
        level = np.log(CLASS_NOISE * m.class_share).astype(np.float32)
        mine, noise = m.classes[own], m.classes[drawn]
        hit = 1 / (1 + np.exp((guess * mine).sum(1) - level[own]))
        miss = -1 / (1 + np.exp(level[drawn] - guess @ noise.T))
        back = hit[:, None] * mine + miss @ noise
        keys = np.concatenate([own, drawn])
        change = np.concatenate([hit[:, None] * guess, miss.T @ guess])

        inner = np.flatnonzero(np.diff(m.first)[own] > 1)
        lo, hi = m.upto[m.first[own[inner]]], m.upto[m.first[own[inner] + 1]]
        others = np.searchsorted(m.upto, lo[:, None] + (hi - lo)[:, None] * self.rng.random((len(inner), WORD_NOISE)), "right") - 1
        words = np.concatenate([ranks[inner, None], others.clip(m.first[own[inner], None], m.first[own[inner] + 1, None] - 1)], 1)
        vectors, here = m.outputs[words], guess[inner]
        apart = np.einsum("bkw,bw->bk", vectors, here) - np.log(WORD_NOISE) - m.word_level[words]
        pull = -1 / (1 + np.exp(-apart))
        pull[:, 0] += 1
        pull = pull.astype(np.float32)
        back[inner] += np.einsum("bk,bkw->bw", pull, vectors)
        self.update(3, words.ravel(), (pull[:, :, None] * here[:, None, :]).reshape(-1, WIDTH + 1))
        self.update(2, keys, change)
        back = back[:, :-1]
        known = before >= 0
        self.update(0, before[known], (back[:, None, :] * m.places)[known])
        self.update(1, np.arange(REACH), np.einsum("bkw,bw->kw", m.vectors[before] * known[:, :, None], back))

    def update(self, part: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Move the rows named by ``keys`` by their summed gradients."""
        size = len(self.squares[part])
        at = np.flatnonzero(np.bincount(keys, minlength=size))
        total = np.stack([np.bincount(keys, column, size)[at] for column in rows.T], 1)
        self.squares[part][at] += total * total
        self.model.parameters()[part][at] += RATE * total / np.sqrt(self.squares[part][at])


def trained(documents: DataFrame, model: Model) -> Model:
    """Train on every document, in rounds; between them the parameters of all shards are averaged by words."""
    words = max(SHARD_WORDS, SHARD_SIZE * len(model.outputs))
    shards = max(1, -(-model.total // (ROUNDS * words)))
    dealt = documents.select("text", F.xxhash64("doc_id", "text").alias("place"))
    dealt = dealt.withColumn("round", F.pmod("place", F.lit(ROUNDS))).withColumn(
        "shard", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int"))

    for number in range(ROUNDS):
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def code(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ranks = []
                for chunk in word_chunks(batch.column(2), lower=True):
                    found, rows = tokens(chunk)
                    ranks += [r.tobytes() for r in np.split(shared.value.rank(found).astype(np.int32), rows[1:-1])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ranks, pa.binary())], ["shard", "place", "ranks"])

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for shard, documents in by_shard(batches):
                trainer, seen = Trainer(shared.value, shard), 0
                for ranks, rows in together(documents):
                    before = trainer.model.contexts(ranks, rows)
                    for lo in range(0, len(ranks), BATCH):
                        trainer.step(ranks[lo:lo + BATCH], before[lo:lo + BATCH])
                    seen += len(ranks)
                flat = np.concatenate([p.ravel() for p in trainer.model.parameters()])
                parts = [flat[lo:lo + PARAMETERS_A_ROW].tobytes() for lo in range(0, len(flat), PARAMETERS_A_ROW)]
                for part, values in enumerate(parts):
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([seen]), pa.array([values])],
                                                     ["part", "seen", "parameters"])

        coded = (dealt.where(F.col("round") == number).select("shard", "place", "text")
                 .mapInArrow(code, "shard int, place long, ranks binary"))
        learned = coded.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(
            learn, "part long, seen long, parameters binary")
        means = learned.groupBy("part").applyInArrow(mean, "part long, parameters binary").toArrow().sort_by("part")
        if len(means):
            flat = np.concatenate([np.frombuffer(p.as_buffer(), np.float32) for p in means["parameters"]])
            model = model.with_parameters(flat)
    return model


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """The documents of each shard, one after another; rows come sorted by shard."""
    rows = ((shard, np.frombuffer(ranks.as_buffer(), np.int32)) for batch in batches
            for shard, ranks in zip(batch.column(0).to_pylist(), batch.column(2)))
    for shard, group in groupby(rows, key=itemgetter(0)):
        yield shard, (ranks for _, ranks in group)


def together(documents: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents joined into stretches of many batches, with the first word of each and the end of the last."""
    held, words = [], 0
    for ranks in documents:
        held.append(ranks)
        words += len(ranks)
        if words >= STRETCH:
            yield np.concatenate(held), np.cumsum([0, *map(len, held)])
            held, words = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held)])


def mean(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one part of the parameters over all shards, weighted by their words."""
    seen, total = 0, 0.0
    for batch in batches:
        for words, values in zip(batch.column("seen").to_pylist(), batch.column("parameters")):
            seen += words
            total = total + words * np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([(total / seen).astype(np.float32).tobytes()])],
                                     ["part", "parameters"])


def score_texts(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Unigram and model log10 probabilities of every text, learned from all but one fold of the documents."""
    documents = documents.select("doc_id", "text", held_out(F.col("doc_id"), folds).alias("held_out"))
    learning = documents.where(~F.col("held_out"))
    counts = stored(count_words(learning), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    bound = VOCABULARY * max(total, 1) ** (1 / 3)  # no more words can have such a share
    frequent = counts.where(F.col("c") * bound * COUNTED >= total).orderBy(F.desc("c"), "token").toArrow()
    often = frequent["c"].to_numpy()
    model = trained(learning, Model(frequent["token"].to_numpy().view(np.uint64), often, total, distinct,
                                    int((often * bound >= total).sum())))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        unigram = np.append(model.unigram, 0.0)
        expected = np.append(unigram[:model.other], np.log10(model.rest / model.scale))
        for batch in batches:
            parts = []
            for chunk in word_chunks(batch.column(1), lower=True):
                found, rows = tokens(chunk)
                places = model.place(found)
                ranks = np.minimum(places, model.other)
                before = model.contexts(ranks, rows)
                logs = np.concatenate([model.log_shares(ranks[lo:lo + STRETCH], before[lo:lo + STRETCH])
                                       for lo in range(0, len(ranks), STRETCH)])
                base, gain = unigram[places], logs - expected[ranks]
                cut = rows[:-1]
                rare = places == len(model.words)
                owner = np.repeat(np.arange(len(chunk)), np.diff(rows))[rare]
                ends = np.searchsorted(owner, np.arange(1, len(chunk)))
                parts.append((np.diff(rows), np.add.reduceat((~rare).astype(np.int64), cut),
                              np.add.reduceat(base, cut), np.add.reduceat(gain, cut),
                              [w.tolist() for w in np.split(signed(found[rare]), ends)]))
            n, known, base, gain, rare = zip(*parts) if parts else ([[]],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n), pa.int64()), pa.array(np.concatenate(known), pa.int64()),
                 pa.array(np.concatenate(base), pa.float64()), pa.array(np.concatenate(gain), pa.float64()),
                 pa.array([w for part in rare for w in part], pa.list_(pa.int64()))],
                ["key", "n_tokens", "n_known", "base", "gain", "rare"])

    id_key = F.xxhash64("doc_id", "text")
    scored = stored(documents.select(id_key.alias("key"), "text").mapInArrow(
        score, "key long, n_tokens long, n_known long, base double, gain double, rare array<long>").dropDuplicates(["key"]),
        "scored")
    met = scored.select("key", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = met.groupBy("key").agg(F.count("c").alias("rare_known"), F.sum(
        F.log10((F.coalesce("c", F.lit(0)) + SMOOTHING) / F.lit(float(model.scale)))).alias("rare_base"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return (documents.select("doc_id", "held_out", id_key.alias("key"))
            .join(scored.drop("rare"), "key").join(rare, "key", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain")).alias("score")))
