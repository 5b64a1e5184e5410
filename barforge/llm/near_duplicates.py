"""Near-duplicate groups: documents whose word shingles have a Jaccard similarity of 0.8 or more.

1. Every document becomes the set of its five-word shingles. Equal sets are one node from here on.
2. Shingles get one global order, the frequent ones last, from a counting sketch of fixed size. Two similar
   sets share ``k`` of their first ``n - ceil(0.8 n) + k`` shingles. Inverted lists of the first shingles with
   ``k = n / 10`` show which sets share that many with others of like size; only these sets go on. Of their
   lists those for ``k = 1`` name every pair; equal lists and lists inside longer ones are left out.
3. The sets of a list meet in blocks of bounded size (a long list becomes pairs of parts), first those of each
   set's longest list. Lists whose sets are connected by then are left out; in the others small bitmaps
   of the sets meet first, and only sets that can still be similar to one of another component follow whole.
   A block is a T-occurrence search after DivideSkip: short inverted lists are merged, the long ones probed by binary
   search, and sets that reach the required overlap are linked. Sets already known to be connected are not
   compared again, so a large group of near copies costs little more than its size.
4. Links become components.

The result is exact: no link is lost, and no list is cut.

Defined results: null, empty and wordless texts have no shingles and are alone; texts with fewer than five words
are one shingle, their whole word sequence; rows with a null id take part and have the smallest id of the others
in their component; different texts that share an id, or have none, are told apart; repeated rows each return a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import connected_components
from barforge.llm.repeats import with_repeated_key
from barforge.llm.tables import row_key, stored
from barforge.llm.words import mix, shingle_sets, signed, word_chunks

PERCENT = 80
SLOTS, SLOT_BLOCK = 1 << 20, 1 << 13
BLOCK_SHINGLES = 2_000_000


def required(n, percent: int = PERCENT):
    """The least overlap of a set of ``n`` shingles with any similar set."""
    return (percent * n + 99) // 100


def margin(n):
    """Shared first shingles that two sets of ``n`` are asked for."""
    return n // 10 + 1


def frequency_levels(documents: DataFrame) -> np.ndarray:
    """How far each slot of hashed shingles exceeds a usual slot, in powers of two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for chunk in word_chunks(batch.column(0), lower=True):
                sets = list(shingle_sets(chunk))
                total += np.bincount((np.concatenate(sets) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        if total.any():
            blocks = total.astype("<u4").reshape(-1, SLOT_BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                ["block", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOT_BLOCK, np.int64)
        for batch in batches:
            for counts in batch.column(batch.schema.get_field_index("counts")):
                total += np.frombuffer(counts.as_buffer(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         ["block", "counts"])

    schema = "block int, counts binary"
    summed = documents.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    total = np.zeros((SLOTS // SLOT_BLOCK, SLOT_BLOCK), np.int64)
    for block, counts in zip(summed["block"].to_pylist(), summed["counts"].to_pylist()):
        total[block] = np.frombuffer(counts, np.int64)
    usual = np.median(total)
    over = np.maximum(total.ravel() - usual - 6 * np.sqrt(usual + 1), 0)
    return np.ceil(np.log2(over + 1)).astype(np.uint8)


def shingled(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``set_id`` and the first shingles in the global order, for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(frequency_levels(documents))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            sizes, ids, firsts = [], [], []
            for chunk in word_chunks(batch.column(2), lower=True):
                for s in shingle_sets(chunk):
                    n = len(s)
                    order = np.argsort(levels[(s & np.uint64(SLOTS - 1)).astype(np.int64)], kind="stable")
                    sizes.append(n)
                    ids.append(np.add.reduce(mix(s ^ np.uint64(n))))
                    firsts.append(s[order[:n - required(n, percent) + margin(n)]].tobytes() if n else b"")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(signed(np.array(ids, np.uint64))),
                 pa.array(firsts, pa.binary())], ["doc_id", "row_key", "n_shingles", "set_id", "firsts"])

    return stored(documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), "text").mapInArrow(
        read, f"doc_id {id_type}, row_key long, n_shingles long, set_id long, firsts binary"), "shingled")


def shared_lists(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Inverted lists that name every candidate pair: ``shingle``, ``set_id``, ``n_shingles``."""
    schema = "shingle long, set_id long, n_shingles long, leading boolean"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(f.as_buffer(), np.int64) for f in batch.column(2)]
            times = [len(p) for p in parts]
            sizes = batch.column(1).to_numpy()
            leading = [np.arange(t) <= n - required(n, percent) for t, n in zip(times, sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts)), *(pa.array(np.repeat(batch.column(k).to_numpy(), times))
                                                    for k in (0, 1)), pa.array(np.concatenate(leading))],
                ["shingle", "set_id", "n_shingles", "leading"])

    rows = sets.select("set_id", "n_shingles", "firsts").mapInArrow(spread, schema)
    lists = stored(with_repeated_key(rows, "shingle", "n_shingles", percent), "lists")
    smallest = F.floor((F.col("n_shingles") * percent + 99) / 100)
    able = (lists.groupBy("set_id", "n_shingles").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= F.floor(smallest / 10) + 1).select("set_id"))
    return stored(with_repeated_key(lists.where("leading").join(able, "set_id").select(lists.columns),
                                    "shingle", "n_shingles", percent).drop("leading"), "lists")


def divide_skip(query: int, sets: list[np.ndarray], index: tuple, percent: int) -> np.ndarray:
    """Numbers of the sets similar to set ``query``, from inverted lists of set numbers."""
    shingles, starts, owners = index
    own = sets[query]
    need = required(len(own), percent)
    at = np.searchsorted(shingles, own)
    lengths = starts[at + 1] - starts[at]
    order = np.argsort(lengths, kind="stable")
    n_long = need - 1
    short, long = at[order[:len(own) - n_long]], at[order[len(own) - n_long:]]
    merged = np.sort(np.concatenate([owners[starts[k]:starts[k + 1]] for k in short]), kind="stable")
    found, counts = np.unique(merged, return_counts=True)
    fitting = counts >= need - n_long
    found, counts = found[fitting], counts[fitting]
    found, counts = found[found != query], counts[found != query]
    for k in long:
        if not len(found):
            break
        members = owners[starts[k]:starts[k + 1]]
        place = np.minimum(np.searchsorted(members, found), len(members) - 1)
        counts = counts + (members[place] == found)
    sizes = np.array([len(sets[k]) for k in found], np.int64)
    return found[100 * counts >= percent * (len(own) + sizes - counts)]


def block_links(sets: list[np.ndarray], percent: int = PERCENT, leaders: int = 4) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that similarity connects."""
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)

    def join(a: int, b: int) -> None:
        if group[a] != group[b]:
            links.append((a, b))
            group[group == group[b]] = group[a]

    alone = np.ones(len(sets), bool)
    for _ in range(leaders):  # most near copies are similar to one of a few leaders
        rest = np.flatnonzero(alone)
        if len(rest) < 2:
            break
        leader = int(rest[np.argsort(sizes[rest])[len(rest) // 2]])
        place = np.minimum(np.searchsorted(sets[leader], every), sizes[leader] - 1)
        common = np.bincount(owner[sets[leader][place] == every], minlength=len(sets))
        for k in np.flatnonzero(100 * common >= percent * (sizes + sizes[leader] - common)):
            join(leader, int(k))
            alone[k] = False
    names, counts = np.unique(group, return_counts=True)
    if len(names) > 1:
        order = np.lexsort((owner, every))
        shingles, starts = np.unique(every[order], return_index=True)
        index = shingles, np.append(starts, len(every)), owner[order]
        for query in np.flatnonzero(group != names[np.argmax(counts)]):  # one end of any link still missing
            for k in divide_skip(int(query), sets, index, percent):
                join(int(query), int(k))
    return links


def uncovered(lists: DataFrame) -> DataFrame:
    """The lists that no longer list replaces: one whose members all have the same longest list adds no pair."""
    longest = lists.groupBy("set_id").agg(F.max(F.struct("c", "shingle"))["shingle"].alias("longest"))
    compared = lists.join(longest, "set_id").groupBy("shingle").agg(
        F.min("longest").alias("low"), F.max("longest").alias("high"))
    return compared.where((F.col("low") != F.col("high")) | (F.col("low") == F.col("shingle"))).select("shingle")


def set_contents(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id``, all shingles and their parity bitmap for each of ``sets``, read from the row whose key it has.

    Repeated rows have one key, so they become one before they are joined.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for c in word_chunks(batch.column(1), lower=True) for s in shingle_sets(c)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in found], pa.binary()),
                 pa.array([parity(s) for s in found], pa.binary())], ["set_id", "shingles", "parity"])

    texts = documents.select(row_key("doc_id", "text").alias("row_key"), "text").dropDuplicates(["row_key"])
    return texts.join(sets, "row_key").select("set_id", "text").mapInArrow(
        read, "set_id long, shingles binary, parity binary")


def in_blocks(lists: DataFrame) -> DataFrame:
    """The rows of each list by ``block``: a list of bounded size is one block, a long one all pairs of its parts."""
    totals = lists.groupBy("shingle").agg(F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    part = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    others = [c for c in lists.columns if c != "shingle"]
    blocks = lists.join(totals, "shingle").select(
        "shingle", *others, part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return blocks.select(*others, F.xxhash64("shingle", F.least("part", "other"),
                                             F.greatest("part", "other")).alias("block"))


def parity(shingles: np.ndarray) -> bytes:
    """A bitmap of at least four bits a shingle; each bit tells whether an odd number of shingles fell on it."""
    bits = 1 << max(6, (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_partners(bitmaps: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be similar to a set of another group.

    Two parity bitmaps differ in at most as many bits as the sets have shingles of their own, so a pair with
    more different bits than similar sets may have is ruled out. A longer bitmap is folded to the shorter one.
    """
    widths = np.array([len(b) for b in bitmaps])
    stacks, place = {}, np.zeros(len(bitmaps), np.int64)
    for width in np.unique(widths):
        members = np.flatnonzero(widths == width)
        stacks[width], place[members] = np.stack([bitmaps[k] for k in members]), np.arange(len(members))
    found = np.zeros(len(bitmaps), bool)
    for query, own in enumerate(bitmaps):
        others = np.flatnonzero((groups != groups[query]) & (sizes <= sizes[query])
                                & (100 * sizes >= percent * sizes[query]))
        for width in np.unique(widths[others]):
            some = others[widths[others] == width]
            folded = own if width == len(own) else own[:width] ^ own[width:]
            differing = np.bitwise_count(stacks[width][place[some]] ^ folded).sum(1, dtype=np.int64)
            both = sizes[some] + sizes[query]
            near = some[differing <= both - 2 * (-(-percent * both // (100 + percent)))]
            found[near] = True
            found[query] |= len(near) > 0
    return found


def promising(blocks: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The rows of ``blocks`` whose set can be similar to one of another component in the same block."""
    def compare(table: pa.Table) -> pa.Table:
        bitmaps = [np.frombuffer(b.as_buffer(), "<u8") for chunk in table["parity"].chunks for b in chunk]
        found = possible_partners(bitmaps, table["n_shingles"].to_numpy(), table["root"].to_numpy(), percent)
        return table.select(["set_id", "block"]).filter(pa.array(found))

    return stored(blocks.join(contents.select("set_id", "parity"), "set_id").groupBy("block")
                  .applyInArrow(compare, "set_id long, block long"), "promising")


def linked(blocks: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of each block."""
    def search(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        _, once = np.unique(ids, return_index=True)
        held = table["shingles"].take(pa.array(once)).to_pylist()
        links = np.array(block_links([np.frombuffer(s, np.uint64) for s in held], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[once[links[:, 0]]], "b": ids[once[links[:, 1]]]})

    return stored(blocks.select("set_id", "block").join(contents.select("set_id", "shingles"), "set_id").groupBy("block")
                  .applyInArrow(search, "a long, b long"), "linked")


def similar_sets(documents: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect all similar sets.

    Each set first meets the others of its longest list. What that connects needs no further search, so only
    lists that still hold several components follow, and of these only sets with a possible partner.
    """
    lists = shared_lists(sets, percent)
    contents = stored(set_contents(documents, sets.join(lists.select("set_id").distinct(), "set_id")
                                   .select("row_key", "set_id")), "contents")
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("c"))
    longest = lists.join(lengths, "shingle").groupBy("set_id", "n_shingles").agg(
        F.max(F.struct("c", "shingle"))["shingle"].alias("shingle"))
    links = linked(in_blocks(longest), contents, percent)
    rooted = (lists.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("shingle", "set_id", "n_shingles", F.coalesce("root", "set_id").alias("root")))
    described = rooted.groupBy("shingle").agg(
        F.count("*").alias("c"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("members"),
        F.min("root").alias("low"), F.max("root").alias("high"))
    chosen = (described.where("low != high").groupBy("c", "members").agg(F.min("shingle").alias("shingle")))
    chosen = stored(rooted.join(chosen.drop("members"), "shingle"), "chosen")
    rest = promising(in_blocks(chosen.join(uncovered(chosen), "shingle").drop("c")), contents, percent)
    return links.unionAll(linked(rest, contents, percent))


def near_duplicate_rows(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The groups with the ``row_key`` of every document and ``first_key``, that of the one row that stands for its group."""
    documents = documents.select("doc_id", "text")
    nodes = shingled(documents, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "firsts"))
    sets = stored(nodes.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(first.alias("first"))
                  .select("set_id", "n_shingles", "first.doc_id", "first.row_key", "first.firsts"), "sets")
    roots = connected_components(similar_sets(documents, sets, percent))
    rooted = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "set_id", "doc_id", "row_key", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    named = rooted.join(smallest, "root").select(
        "set_id", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("first_key"))
    grouped = F.col("n_shingles") > 0
    return nodes.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(grouped, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "row_key", F.when(grouped, F.col("first_key")).otherwise(F.col("row_key")).alias("first_key"))


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every document."""
    return near_duplicate_rows(documents, percent).select("doc_id", "n_shingles", "component_id")
