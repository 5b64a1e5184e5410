"""Main text of web pages by deducing each host's page template.

Tokens are block-level tags and blocks of text, told apart by their path. Tokens
of a host that occur equally often on every page, that is, with equal occurrence
vectors, form an equivalence class. Vectors are compared by a sum of per-page
hashes, so the pages of a host are never brought together. Pages with the same
content count once, and a valid class holds tags too: text alone also repeats
where pages copy an article. Classes that are large and cover most pages are valid; as tokens carry
their paths, valid classes nest into one template. What lies between template
tokens are slots, and the slot with the most text that is not template is the
host's main slot.

A page's text is what its best slot holds without the text of the template, but with
headings that the pages share and that stand above text of their own, and with what
stands beside the slot in the element around it. The
slot with the most text is the best; text in the host's main slot, and text that
the page marks as ``article`` or ``main``, counts ``HINT`` times. Such an element
is one slot with all its sections. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and comments never count.

Defined results: null, empty and textless pages return an empty text; a page
that is the only one of its host is judged by its own slots; repeated rows each
return a row; a null URL counts as a host of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.page_markup import HEADINGS, Block, read_page
from barforge.llm.tables import stored
from barforge.llm.url_reputation import url_host

MIN_PAGES, MIN_SHARE, MIN_CLASS, HINT = 3, 0.5, 4, 3
TAG, TEXT, PAGE = 0, 1, 2
NO_SLOT = 0


def _code(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\x00".join(parts)) - (1 << 63)


def slot_of(block: Block) -> str:
    """The article around a block, or the element around its own element: the paragraphs of one text share it."""
    return block.article or block.path.rpartition("/")[0]


def weight(block: Block) -> int:
    return len(block.text) * (HINT if block.article else 1)


def page_tokens(html: str | None) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """A code of the page's content, and its tokens as (kind, token, count, slot, weight).

    Tags and page chrome belong to no slot. One token stands for the page itself.
    """
    tags, blocks = read_page(html)
    found = [(PAGE, 0, 1, NO_SLOT, 0)]
    found += [(TAG, _code(path), n, NO_SLOT, 0) for path, n in Counter(tags).items()]
    texts = defaultdict(list)
    for block in blocks:
        texts[block.path, block.text].append(block)
    for key, same in texts.items():
        own = [b for b in same if not b.chrome]
        found.append((TEXT, _code(*key), len(same), _code(slot_of(own[0])) if own else NO_SLOT, sum(map(weight, own))))
    return _code(*(b.text for b in blocks if not b.chrome)), found


def host_templates(pages: DataFrame) -> DataFrame:
    """One row for each host: the text tokens of its template and its main slot.

    The list is bounded by the size of one page, as template tokens occur on most pages of a host.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_tokens(html) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([content for content, _ in found], pa.int64()),
                 pa.array([np.array(tokens, np.int64).T.tobytes() for _, tokens in found], pa.binary())],
                ["host", "page", "tokens"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            held = [np.frombuffer(t.as_buffer(), np.int64).reshape(5, -1) for t in batch.column(2)]
            times = np.repeat(np.arange(len(held)), [t.shape[1] for t in held])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(times)) for k in (0, 1)), *map(pa.array, np.concatenate(held, 1))],
                ["host", "page", "kind", "token", "n", "slot", "weight"])

    contents = pages.select("host", "html").mapInArrow(read, "host string, page long, tokens binary")
    tokens = contents.groupBy("host", "page").agg(F.min("tokens").alias("tokens")).mapInArrow(
        spread, "host string, page long, kind long, token long, n long, slot long, weight long")
    counted = tokens.groupBy("host", "kind", "token").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"),
        F.min("slot").alias("slot"), F.sum("weight").alias("weight"))
    common = F.col("pages") >= MIN_PAGES  # the others are not template and only add to their slot
    counted = stored(counted.groupBy("host", "slot", *(F.when(common, F.col(c)).alias(c) for c in ("kind", "token", "vector")))
                     .agg(F.max("pages").alias("pages"), F.sum("weight").alias("weight")), "host-tokens")
    of_host = counted.where(F.col("kind") == PAGE).select("host", F.col("pages").alias("host_pages"))
    classes = (counted.join(of_host, "host")
               .where(F.col("kind").isin(TAG, TEXT) & (F.col("pages") >= MIN_SHARE * F.col("host_pages")))
               .groupBy("host", "vector").agg(
                   F.count("*").alias("size"), F.min("kind").alias("kind"),
                   F.collect_list(F.when(F.col("kind") == TEXT, F.struct("token", "slot", "weight"))).alias("texts"))
               .where((F.col("size") >= MIN_CLASS) & (F.col("kind") == TAG)))
    template = classes.select("host", F.inline("texts"))
    slots = (counted.select("host", "slot", "weight")
             .unionAll(template.select("host", "slot", -F.col("weight"))).where(F.col("slot") != NO_SLOT)
             .groupBy("host", "slot").agg(F.sum("weight").alias("weight"))
             .groupBy("host").agg(F.max(F.struct("weight", "slot"))["slot"].alias("main_slot")))
    texts = template.groupBy("host").agg(F.collect_list("token").alias("template_texts"))
    return slots.join(texts, "host", "full")


def is_heading(block: Block) -> bool:
    return block.path.rpartition("/")[2].partition(".")[0] in HEADINGS


def main_text(html: str | None, template_texts: set[int], main_slot: int | None) -> str:
    blocks = [b for b in read_page(html)[1] if not b.chrome]
    own = [_code(b.path, b.text) not in template_texts for b in blocks]
    slots = Counter()
    for b, of_page in zip(blocks, own):
        if of_page:
            slots[slot_of(b)] += weight(b)
    if not slots:
        return ""
    home = max(slots, key=lambda s: slots[s] * (HINT if _code(s) == main_slot else 1))
    # A title or first lines may stand beside the element that holds the body; straight below the page only a title does.
    around = home.rpartition("/")[0] if all(b.article != home for b in blocks) else None
    top = around is not None and around.rpartition("/")[2].partition(".")[0] in ("", "html", "body")
    kept, headings, passed = [], [], False
    for b, of_page in zip(blocks, own):
        inside = slot_of(b) == home or f"{b.path}/".startswith(f"{home}/")
        if of_page and (inside or slot_of(b) == around and (is_heading(b) or not top)):
            kept += [*headings, b.text]
            headings = []
        elif inside and is_heading(b):
            # Pages of a host share headings such as "Results": one stays if text of this page follows below it.
            headings = [b.text] if passed else [*headings, b.text]
            passed = False
        else:
            passed = True
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, set(known or ()), slot)
                     for html, known, slot in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.join(host_templates(pages), "host", "left")
            .select("page_id", "url", "html", "template_texts", "main_slot")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long"))
