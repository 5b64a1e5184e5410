"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and an end id. Documents longer than a
sequence are cut into full pieces after a shorter first one. Pieces are dealt
out to groups of about ``group_pieces``; each group is packed by best fit, the
longest piece first, and then improved by local search: moves and exchanges of
one for one or two for one between underfull sequences that raise the sum of
squared fills, until sequences empty. Only the last few sequences of a group
stay underfull, so the loss does not grow with the data.

Defined results: a null or empty text is the end id alone; repeated rows each
return their pieces; no document loses a token.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.tables import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 20_000
KNOWN_WORDS = 400_000
# The split of byte-level vocabularies into pieces: contractions, letters, digits, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GAP_RUNS = re.compile(r"\s\s")


class TokenBytes:
    """Token ids as little-endian 32-bit bytes, remembering the ids of words already seen.

    The file is a byte-level BPE whose ids follow the order of its merges. Such a
    tokenizer never joins text across a single space between two other
    characters, so ``" word"`` can be encoded alone. Texts with runs of white
    space are encoded whole, those with special tokens by the file's own tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Printable stand-ins of byte-level vocabularies: visible Latin-1 characters stand for themselves.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.tokenizer.get_vocab(False).items()
                 if token not in self.special}
        self.encode = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _GAP_RUNS.search(text) or text[:1].isspace() or text[-1:].isspace():
            return array("I", self.encode(text)).tobytes()
        known, encode = self.known, self.encode
        if len(known) > KNOWN_WORDS:
            known.clear()
        first, *rest = text.split(" ")
        for word in {*rest}.difference(known):
            known[word] = array("I", encode(f" {word}")).tobytes()
        return array("I", encode(first)).tobytes() + b"".join([known[w] for w in rest])


_TOKENIZERS: dict[str, TokenBytes] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and a spread number for dealing pieces out."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _TOKENIZERS:  # kept for the worker's later tasks
            _TOKENIZERS[tokenizer_file] = TokenBytes(tokenizer_file)
        encode, dealt = _TOKENIZERS[tokenizer_file], (TaskContext.get().partitionId() * 7919) & 0xFFFFFF
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start) % size or size
                    out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), dealt))
                    rows.append(row)
                    start, piece, dealt = start + length, piece + 1, dealt + 1
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "dealt"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, dealt long")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of item numbers: the longest item first, each into the fullest bin that holds it."""
    room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set while a bin with r free places exists
    bins = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = open_rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            target = room[free].pop()
            if not room[free]:
                open_rooms &= ~(1 << free)
        else:
            free, target = size, []
            bins.append(target)
        target.append(item)
        left = free - need
        if left:
            room[left].append(target)
            open_rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Swap-based local search over the underfull bins.

    Bins give way in order of their fill. Each takes from emptier bins the change
    that fills it most: a single item, one item for one of its own, or two for one.
    All raise the sum of squared fills, so the search ends.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    under = sorted((k for k, f in enumerate(fill) if f < size), key=lambda k: -fill[k])
    where: dict[int, dict[int, int]] = defaultdict(dict)  # length -> item -> bin, over underfull bins
    for k in under:
        for i in bins[k]:
            where[lengths[i]][i] = k

    def donor(length: int, taker: int, apart: int = -1) -> int | None:
        for item, k in where.get(length, {}).items():
            if k != taker and item != apart and fill[k] <= fill[taker]:
                return item
        return None

    def move(item: int, target: int) -> None:
        source = where[lengths[item]][item]
        bins[source].remove(item)
        bins[target].append(item)
        where[lengths[item]][item] = target
        fill[source] -= lengths[item]
        fill[target] += lengths[item]

    for taker in under:
        while 0 < fill[taker] < size:
            free, best = size - fill[taker], None
            for out in (None, *bins[taker]):
                given = lengths[out] if out is not None else 0
                for length in range(given + free, given + (best[0] if best else 0), -1):
                    item = donor(length, taker)
                    if item is not None:
                        best = (length - given, out, (item,))
                        break
                if best and best[0] == free:
                    break
            if best is None or best[0] < free:
                best = two_for_one(bins[taker], lengths, where, donor, taker, free) or best
            if best is None:
                break
            _, out, items = best
            source = where[lengths[items[0]]][items[0]]
            if out is not None and fill[source] - sum(lengths[i] for i in items
                                                      if where[lengths[i]][i] == source) + lengths[out] > size:
                break
            for item in items:
                move(item, taker)
            if out is not None:
                move(out, source)
        for item in bins[taker]:
            where[lengths[item]].pop(item, None)
    return [b for b in bins if b]


def two_for_one(own: list[int], lengths: list[int], where: dict, donor, taker: int, free: int):
    """Two items of emptier bins that fill the bin exactly in place of one of its own."""
    sizes = sorted(where, reverse=True)
    for out in own:
        target = lengths[out] + free
        for first in sizes:
            if first >= target or not where[first]:
                continue
            a = donor(first, taker)
            b = donor(target - first, taker, a) if a is not None else None
            if b is not None:
                return free, out, (a, b)
    return None


def pack(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of every document: its ``sequence_id`` and its ``offset`` there."""
    pieces = stored(token_pieces(documents, tokenizer_file, size, end_id), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        items = lengths.tolist()
        bins = improve(best_fit(lengths, size), items, size)
        sequence, offset = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
        for number, members in enumerate(bins):
            sizes = lengths[members]
            sequence[members] = (key[0].as_py() << 32) + number
            offset[members] = np.cumsum(sizes) - sizes
        return (table.drop_columns(["dealt", "pack_group"])
                .append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (pieces.withColumn("pack_group", F.pmod("dealt", F.lit(groups)))
            .groupBy("pack_group").applyInArrow(
                place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                       "sequence_id long, offset long"))
