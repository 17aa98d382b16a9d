"""Main text of small pages made up for the test."""

from random import Random
from time import process_time

import pytest

from shopledger.llm.page_text import element_hashes, extract_text, main_text, parse

ARTICLE = "<article><h1>A &amp; B</h1><p>One\n two<br><p><b>Three</b>&lt;four&gt;<!-- x --><div class='comments'>no</div></article>"


def test_templates_go_and_articles_stay(spark):
    pages = []
    for k in range(12):
        head = "<html><head><title>t</title><script>var a='</p>';</script></head><body><div>Site menu</div>"
        pages.append((k, "https://a.example/x", f"{head}<nav>n{k}</nav>{ARTICLE}<div>Own {k}</div><footer>f"))
    pages += [(50, "https://b.example/", "<div>Site menu</div> tail &am"), (51, None, None), (52, "", ""), (53, "x", "a < b")]
    pages += [(54, "https://c.example/", "<div>One page sent often</div>")] * 12
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert all(found[k] == f"A & B\nOne two\nThree<four>\nOwn {k}" for k in range(12))
    assert [found[k] for k in (50, 51, 52, 53)] == ["Site menu\ntail &am", "", "", "a < b"]
    assert found[54] == "One page sent often"
    assert extract_text(table.limit(0)).collect() == []


def test_recurring_parts_of_any_wrapper_go_and_copied_pages_stay(spark):
    pages = []
    for k in range(12):
        pages.append((k, "https://a.example/", f"<div><div>Our shops</div><p>Text {k}</p></div>"))
        pages.append((20 + k, "https://b.example/", f"<main><p>Call us</p><p>Text {k}</p></main>"))
        pages.append((40 + k, f"https://c.example/{k}", "<div><p>One page, many addresses</p></div>"))
    pages += [(100 + k, "https://d.example/", f"<div><p>{'Rare' if k < 12 else k}</p><p>Text {k}</p></div>") for k in range(200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert all(found[k] == found[20 + k] == f"Text {k}" for k in range(12))
    assert all(found[40 + k] == "One page, many addresses" for k in range(12))
    assert found[100] == "Rare\nText 0"


def test_classes_of_wrappers_and_articles_drop_nothing():
    for wrapper in ("body class='sidebar'", "div class='layout has-sidebar'", "div id=menu", "body class='page right-sidebar'"):
        page = f"<{wrapper}><article class='post comments'><p>Text</p><div class='big share'>no</div></article>"
        assert main_text(page, set()) == "Text"
    assert main_text("<body class='menu'><div class='no-comments'>Text</div><div id='comments'>no</div>", set()) == "Text"


def test_comments_and_notices_go_by_compound_class_names():
    for name in ("comment-list", "cookie-banner", "site-footer", "ad-slot", "sidebar-left", "comments_section"):
        assert main_text(f"<div class='{name}'>no</div><p>Text</p>", set()) == "Text"
    comments = "<section class='comments'><article class='comment'>no</article></section><article class=comment-12>no</article>"
    assert main_text(f"<main><header>no</header><article><header>Title</header>Text</article>{comments}</main>", set()) == "Title\nText"


def test_attributes_with_brackets_and_stray_quotes():
    page = """<p title="a > b">One</p><p title=it's>Two</p><p data-x='"' hidden>Three</p><a href=x<1>Four</a><p class = "menu">no"""
    assert main_text(page, set()) == "One\nTwo\nThree\nFour"


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<p title="x', "<script ", "<!", "<div>", "<p>", "<div><p>", "<article>", "</div>", "<b ="])
def test_broken_pages_take_time_in_proportion_to_their_size(part):
    page = part * (500_000 // len(part))
    start = process_time()
    template = element_hashes(page)
    main_text(page, template)
    assert process_time() - start < 10


def test_elements_are_counted_as_a_plain_search_counts_them():
    """Two elements have one hash exactly when their markup is the same."""
    random = Random(5)
    seen = {}
    for _ in range(300):
        page = "".join(random.choice(["<div>", "</div>", "<ul>", "</ul>", "<b>", "</b>", "a", "b"]) for _ in range(12))
        for element in parse(page)[1]:
            assert seen.setdefault(page[element.start : element.end], element.digest) == element.digest
    assert len(set(seen.values())) == len(seen)
