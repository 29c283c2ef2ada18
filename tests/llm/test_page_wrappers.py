"""Names of asides on elements that wrap the article."""

import pytest

from touchline.llm import html_text

STORY = (
    "<p>The ferry left before dawn and carried nine crates of pears to the market on the island.</p>"
    "<p>It came back in the evening with the mail, two goats and a letter for the harbour master.</p>"
    "<p>Nobody had written to the harbour master for years, so the whole village came to hear the letter.</p>"
)
COMMENTS = "<div class=comments>" + "<article><p>What a lovely story, my uncle was on that ferry too and still talks of it.</p></article>" * 9 + "</div>"


@pytest.mark.parametrize("story", [STORY, f"<article>{STORY}</article>"])
@pytest.mark.parametrize("wrapper", ["<div class='content has-sidebar'>", "<div id=page class='sticky-header'>"])
def test_wrapper_does_not_hide_the_article(story, wrapper):
    page = f"<body><nav><a href=/>Home</a></nav>{wrapper}{story}<div class=sidebar>Open on Sundays.</div></div>"
    text = html_text.main_text(page, html_text.train_tree())
    assert text.startswith("The ferry left") and text.endswith("hear the letter.")


def test_long_comments_stay_out():
    text = html_text.main_text(f"<body><div>{STORY}</div>{COMMENTS}", html_text.train_tree())
    assert text.startswith("The ferry left") and "uncle" not in text
