"""Articles stay whole whatever wraps them, and neighbours decide where markup tells nothing (pages made up here)."""

import re
import time
from html import unescape

import pytest

from touchline.llm import html_text

TREE = html_text.train_tree()
PARAGRAPHS = [f"Paragraph {i} of the story says that the ferry left the quay at dawn with nine crates of pears." for i in range(12)]
STORY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LEAD = "<p>" + "Every morning the harbour wakes to bells and gulls. " * 8 + "</p>"


def text_of(page):
    return html_text.main_text(page, TREE)


@pytest.mark.parametrize("story", [STORY, f"<article>{STORY}</article>"])
@pytest.mark.parametrize("start, end", [("<div class='content has-sidebar'>", "</div>"), ("<form action=/x>", "</form>"), ("<div id=page class=comments-open>", "</div>")])
def test_any_lead_keeps_the_article(start, end, story):
    assert text_of(f"<body>{start}{story}{end}").split("\n\n") == PARAGRAPHS
    assert text_of(f"<body>{LEAD}{start}{story}{end}").endswith("\n\n".join(PARAGRAPHS))


def test_paragraph_that_is_mostly_a_link_stays():
    link = "<p>See <a href=/t>the table of all tides on this coast for next year</a></p>"
    for story in (f"<article>{STORY}{link}{STORY}</article>", f"<div>{STORY}{link}{STORY}</div>"):
        assert "table of all tides" in text_of(f"<body>{story}")


def test_neighbours_decide_where_markup_tells_nothing():
    links = "".join(f"<div><a href=/{i}>Part {i} of ten</a></div>" for i in range(5))
    one = "<div><a href=/7>Part 7 of ten</a></div>"
    assert "Part 7" in text_of(f"<body>{links}{STORY}{one}{STORY}{links}")
    assert "Part 1" not in text_of(f"<body>{links}{STORY}{one}{STORY}{links}")

    def splits(node):
        return {html_text.FEATURES[node.feature], *splits(node.low), *splits(node.high)} if node.low else set()

    assert splits(TREE) & {"words", "words_before", "words_after"} and splits(TREE) & {"links_before", "links_after"}


def test_articles_equal_a_plain_reading_of_simple_pages():
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>{}</article><footer>&copy; Post</footer>"
    for count in range(1, 12):
        markup = page.format("".join(f"<p>{text}</p>" for text in PARAGRAPHS[:count]))
        inside = re.search("<article>(.*)</article>", markup)[1]
        blocks = [unescape(re.sub("<[^>]*>", "", block)).strip() for block in re.split("</h1>|</p>", inside)]
        assert text_of(markup) == "\n\n".join(filter(None, blocks))


def test_unmatched_closing_tags_take_little_time():
    started = time.process_time()
    text_of("<div>" * 20_000 + "</span></b></section>" * 20_000)
    assert time.process_time() - started < 5


def test_odd_pages_and_empty_table(spark):
    rows = [(1, "u", None), (1, "u", ""), (None, None, "<p>"), (4, "u", f"<article>{STORY * 500}</article>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' text", "0 n_chars")
    found = html_text.extract_pages(pages).collect()
    assert [row.n_chars for row in found[:3]] == [0, 0, 0] and found[3].text.count("\n\n") == 12 * 500 - 1
    assert html_text.extract_pages(pages.where("false")).collect() == []
