"""Stages of the corpus pipeline judge every row by itself, also without an id. All texts are made up for the tests."""

import random

import corpus_pipeline
from barforge.llm import decontamination


def prose(rng, n=80):
    return " ".join("".join(rng.choice("abcde") for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_rejected_rows_take_no_others_with_them(spark):
    rng = random.Random(4)
    clean = [prose(rng) for _ in range(20)]
    leak, near = prose(rng), clean[0] + " more"
    rows = [(None if k % 2 else 7, text) for k, text in enumerate(clean)]
    rows += [(None, "too short"), (7, "short too")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(clean)

    extra = spark.createDataFrame([(None, leak, "en"), (7, leak, "en")], docs.schema)
    items = spark.createDataFrame([(1, leak)], "item_id int, text string")
    found = decontamination.without_leaks(kept.unionAll(extra), items)
    assert sorted(r.text for r in found.collect()) == sorted(clean)

    extra = spark.createDataFrame([(None, near, "en"), (7, near, "en")], docs.schema)
    found = corpus_pipeline.near_duplicates(spark, kept.unionAll(extra), "").collect()
    texts = [r.text for r in found]
    assert len(texts) == 20 and set(clean[1:]) < set(texts)


def test_usual_pairs_in_an_unusual_order_leave_the_corpus(spark):
    rng = random.Random(3)

    def text(syllables):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(100))

    rows = [(i, text(["abx", "cby", "dex", "fey"]), "en") for i in range(200)] + [(200, text(["aby", "cbx", "dey", "fex"]), "en")]
    kept = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    ids = {r.doc_id for r in kept.collect()}
    assert 200 not in ids and len(ids) >= 195


def test_texts_of_symbols_or_repeated_lines_leave_the_corpus(spark):
    """Tables and menus are common enough here to lie inside the perplexity bands."""
    rng = random.Random(8)
    rows = [(i, "\n".join(prose(rng, 20) for _ in range(6)), "en") for i in range(60)]
    rows += [(100 + i, prose(rng, 100).replace(" ", " | ", 40), "en") for i in range(30)]
    rows += [(200 + i, "\n".join(line for _ in range(8) for line in (prose(rng, 20), "share", "add")) + "\nadd", "en")
             for i in range(30)]
    kept = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_further_columns_of_any_name_stay(spark):
    rng = random.Random(9)
    names = ["rejected", "other", "leaked", "_", "key", "row_key"]
    text = prose(rng)
    docs = spark.createDataFrame([(1, text, "en", *names), (2, text + " more", "en", *names), (3, "too short", "en", *names)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 2
    first = corpus_pipeline.near_duplicates(spark, kept, "")
    assert [tuple(r)[3:] for r in first.collect()] == [tuple(names)]
    items = spark.createDataFrame([(1, text)], "item_id int, text string")
    assert decontamination.without_leaks(docs, items).columns == docs.columns
    assert [r.doc_id for r in decontamination.without_leaks(docs, items).collect()] == [3]


def test_short_benchmark_items_leak_only_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "yes"), (2, "Yes we can do that"), (3, "to be or not to be"), (4, "to be or not to be that is")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "to be or not to be"), (3, ""), (4, None)], "item_id int, text string")
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 4]
