"""Text of pages whose scripts look like markup or whose head is never closed."""

from touchline.llm import html_text

ARTICLE = "<article><p>The ferry left before dawn.</p></article>"


def text_of(page):
    return html_text.main_text(page, html_text.train_tree())


def test_script_ends_at_its_closing_tag():
    for script in ("for(i=0;i<n;i++)x();", "s = '<!--'; t = a <b", "if (a<b && c == \"it's\") y()"):
        assert text_of(f"<body><script>{script}</script>{ARTICLE}") == "The ferry left before dawn."
        assert text_of(f"<head><script>{script}</SCRIPT ></head><body>{ARTICLE}") == "The ferry left before dawn."
    assert text_of(f"<body><svg><title/></svg>{ARTICLE}<script>x") == "The ferry left before dawn."


def test_head_without_closing_tag():
    assert text_of(f"<html><head><meta charset=utf-8><title>Ferries</title><body>{ARTICLE}") == "The ferry left before dawn."
