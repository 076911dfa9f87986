"""Main text of web pages.  The pages are made up for the test."""

import pytest

from tradecast.llm.html_text import extract_text, main_text

PROSE = "The river was high and the people of the town had to leave it for the hills, which were dry and safe. " * 3


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><li><a href=/>Home</a></nav>
    <div class="ad">{PROSE}</div><article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>x | y
    <div class="share">Share</div><section id="comments"><p>{PROSE}</p></section></article><footer>&copy; me</footer>"""
    assert main_text(page) == "A & B\n\nOne two three\n\nx | y"


def test_short_blocks_follow_their_neighbours():
    page = f"<div>Logo</div><div><a href=/>All the news of the day for you and for the others</a></div><h2>Floods</h2><p>{PROSE}</p><p>Ends.</p><p>{PROSE}</p>"
    assert main_text(page) == "\n\n".join(["Floods", PROSE.strip(), "Ends.", PROSE.strip()])


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{0}</article><div class=sidebar>{1}</div></div>",
    "<div class='page-with-nav'><p>{0}</p></div><div class=nav>{1}</div>",
    "<div class=sidebar-layout><nav>{1}</nav><article>{0}</article><div class=related><article>{1}</article></div></div>",
    "<div id=nav-page><div class=widgets><main class=nav-offset>{0}</main></div></div><div class=related><article>{1}</article></div>",
    "<div>{0}</div><div id=comments><article>{1}</article></div>",
    "<article>{0}</article><div class=related><article>{1}</article></div>",
])
def test_names_of_layouts_do_not_hide_the_text(page):
    assert main_text(page.format(PROSE, "Other. " + PROSE)) == PROSE.strip()


@pytest.mark.parametrize("tag", ["article", "div"])
def test_rules_decide_with_and_without_an_article_element(tag):
    links = "<p><a href=/>Ten more stories that you and the others may like to read on the site today</a></p>"
    listing = "Flour, sugar, butter, eggs, milk, vanilla, cinnamon, nutmeg, raisins, almonds, walnuts, honey."
    page = f"<nav>Home</nav><div class=ad>{PROSE}</div><{tag}><h1>Cake</h1><p>Easy.</p><p>{listing}</p><p>{PROSE}</p>{links}</{tag}><footer>Us</footer>"
    assert main_text(page) == "\n\n".join(["Cake", "Easy.", listing, PROSE.strip()])


def test_outside_of_an_article_only_long_running_text_counts():
    page = f"<div>{PROSE}</div><div>Call us for the best of all the offers that we have for you in the shop today.</div><article><p>{PROSE}</p></article><div>Top</div>"
    assert main_text(page) == "\n\n".join([PROSE.strip()] * 2)


@pytest.mark.parametrize("text", [
    "Rzeka była wysoka, więc mieszkańcy miasta musieli je opuścić i schronić się na suchych wzgórzach za lasem.",
    "Река поднялась высоко, и жителям города пришлось уйти на холмы, где было сухо и безопасно до самой весны.",
    "河水涨得很高，镇上的居民不得不离开家园，搬到干燥而安全的山上，直到春天来临。",
    "Il fiume era alto e gli abitanti della città dovettero lasciarla per le colline, asciutte e sicure fino a maggio.",
])
def test_text_in_languages_without_listed_stop_words(text):
    page = f"<div><a href=/>{text}</a></div><div class=cookies>{PROSE}</div><h2>1997</h2><p>{text}</p><p>{text}</p><footer>{text}</footer>"
    assert main_text(page) == f"1997\n\n{text}\n\n{text}"


def test_odd_pages(spark):
    rows = [(1, None), (1, ""), (None, "<p"), (2, "<article>" + "<p>a &am" * 20_000), (3, "<article>cut &amp")]
    got = [(r.page_id, r.text[:9]) for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (1, ""), (None, got[2][1]), (2, "a &am\n\na "), (3, "cut &")], key=str)
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
