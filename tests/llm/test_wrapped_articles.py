"""Articles inside elements that usually stand beside the text.  All pages are made up for the tests."""

import time

import pytest

from forumlens.llm import html_text

PARAGRAPHS = [f"Paragraph {i} has a good many words, so that it reads like the text of an article and not like a menu." for i in range(6)]
TEXT = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = "<nav><a href=/>Home</a> <a href=/news>News</a></nav>"
LEAD = "The lead says in one sentence what the article is about."


@pytest.mark.parametrize("page, before", [
    (f"<div class='content has-sidebar'><article><h1>Title</h1>{TEXT}</article><div class=sidebar>Other pages</div></div>", ["Title"]),
    (f"<article class='post comments-open'><h1>Title</h1>{TEXT}</article>", ["Title"]),
    (f"<form>{MENU}<h1>Title</h1><div>{TEXT}</div><footer>Legal text</footer></form>", ["Title"]),
    (f"<h1>Title</h1><p>{LEAD}</p><div class=text>{TEXT}</div><footer>Legal text</footer>", ["Title", LEAD]),
    (f"<div class=sidebar><form><div class=widget><h2>Title</h2>{TEXT}</div></form></div>", ["Title"]),
])
def test_articles_are_kept_whole(page, before):
    assert html_text.main_text(f"<html><body>{MENU}{page}</body></html>") == "\n\n".join(before + PARAGRAPHS)


def test_long_comments_below_a_short_article_stay_out():
    page = f"<body>{MENU}<article><h1>Title</h1><p>{LEAD}</p></article><div class=comment-list>{TEXT * 5}</div></body>"
    assert html_text.main_text(page) == f"Title\n\n{LEAD}"


def test_time_grows_with_the_page_and_not_with_its_depth():
    started = time.monotonic()
    found = html_text.main_text("<div>" * 5_000 + "<p>Some words in a line.</p>" * 50_000 + "</div>" * 5_000)
    assert found.count("Some words") == 50_000 and time.monotonic() - started < 20
