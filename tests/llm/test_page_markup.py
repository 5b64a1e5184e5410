"""Reading markup and choosing a page's own text. All pages are made up for the tests."""

import time

import pytest

from barforge.llm.page_markup import read_page
from barforge.llm.page_templates import extract_main_text


@pytest.mark.parametrize("element, kept", [
    ('<h2 id="social-housing">', True), ('<section id="search-methods">', True), ('<div id="related-work">', True),
    ('<div class="notice-of-intent">', True), ('<div class="comments">', False), ('<div class="text share-buttons">', False),
    ('<div role="navigation">', False)])
def test_parts_of_an_article(element, kept):
    tag = element[1:].split()[0]
    _, blocks = read_page(f"<article class='post tag-social'><p>first</p>{element}held</{tag}><p>last</p></article>")
    assert [b.text for b in blocks if not b.chrome] == (["first", "held", "last"] if kept else ["first", "last"])


def test_heading_ids_outside_articles():
    _, blocks = read_page('<div class="c"><h2 id="search-methods">Search methods</h2></div><div id="search">find</div>')
    assert [b.chrome for b in blocks] == [False, True]


@pytest.mark.parametrize("unit", ["<a ", "<a>", "<div>", "<", "<!", "<!--", "<a '", '<a x="', "</", "<p><b>x", "<script", "&amp", '"<a" ',
                                  "<svg>", "</script "])
def test_reading_takes_time_in_proportion_to_the_page(unit):
    html = unit * (300_000 // len(unit))
    start = time.process_time()
    read_page(html)
    assert time.process_time() - start < 3


def test_tags_that_never_end_are_text():
    assert [b.text for b in read_page("<p>if a <b and c")[1]] == ["if a <b and c"]
    assert [b.text for b in read_page("<p title='x>y</p><p>z</p>")[1]] == ["y", "z"]


def texts(spark, pages):
    rows = [(i, f"http://h.example.com/{i}", html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_headings_that_pages_share_stay_above_their_own_text(spark):
    page = ("<article><h1>Study {0}</h1><h2>Introduction</h2><p>We look at {0}.</p><h2>Results</h2><p>All about {0} is new.</p>"
            "<h2>Licence</h2><p>Free to copy for everyone.</p></article>")
    assert texts(spark, [page.format(i) for i in range(6)]) == [
        f"Study {i}\nIntroduction\nWe look at {i}.\nResults\nAll about {i} is new." for i in range(6)]


def test_titles_beside_the_body_stay(spark):
    page = ("<body><div class=top><p>Our site</p></div><div class=c><h1>Title {0}</h1><div class=body><p>First words of {0}.</p>"
            "<p>Last words of {0}.</p></div></div><div class=end><p>Our address</p></div></body>")
    assert texts(spark, [page.format(i) for i in range(6)]) == [
        f"Title {i}\nFirst words of {i}.\nLast words of {i}." for i in range(6)]


def test_the_host_template_decides_without_an_article_element(spark):
    """The longest text of every page is the same offer; alone, a page would return it."""
    page = ("<body><div class=x><p>Buy our yearly plan now and read every story of the town for less than a coffee.</p></div>"
            "<div class=y><p>Story {0}.</p></div></body>")
    assert texts(spark, [page.format(i) for i in range(6)]) == [f"Story {i}." for i in range(6)]
    assert texts(spark, [page.format(1)])[0].startswith("Buy our")
