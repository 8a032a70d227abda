"""Pages below are made up for the tests."""

import time

import pytest

from strata.llm.block_labeller import extract_main_text, train_labeller
from strata.llm.html_blocks import blocks

SAID = "The river rose in spring and the farmers moved their cattle to higher ground before the night came."


@pytest.mark.parametrize("markup", [
    "<a" * 500_000, "<!" * 500_000, "<b>" * 170_000 + "</i>" * 120_000, "<a \">\" " * 140_000 + "'", "<p><td>" + "<div>" * 200_000,
    "<" * 1_000_000 + ">", "<script>" * 120_000, "<a " + 'id="' * 250_000 + ">x",
])
def test_time_grows_with_the_length_of_a_page(markup):
    start = time.process_time()
    blocks(markup)
    assert time.process_time() - start < 8  # a second or less here; hours if every tag were looked for to the end


def test_quotes_and_unfinished_tags():
    text = lambda page: [b.text for b in blocks(page)]
    assert text('<p title="a > b">one</p><p class="x>two</p>') == ["one", "two"]
    assert text("1 < 2 and 3 > 2") == ["1 < 2 and 3 > 2"]
    assert text("<p>kept <a") == ["kept <a"]
    assert text("<!-- a <p> --><p>one<!doctype x></p><!-- open <p>two") == ["one"]


def test_unnamed_footers_and_readers_comments_are_left_out(spark):
    body = f"<h1>River news</h1><p>{SAID}</p><p>Short.</p>"
    pages = [
        f'<body><div class="menu"><a href=/>Home</a></div><div class="content">{body}</div><div>Copyright 2024 Site</div></body>',
        f'<body><nav><a href=/>Home</a></nav><article>{body}<h2>Comments</h2><div class="comments"><p>Great read, thanks!</p></div></article></body>',
        f'<body><article>{body}<section class="comments"><h2>Comments</h2><p>Great read!</p></section></article><div>© 2024 Site. All rights reserved.</div></body>',
    ]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame, model=train_labeller()).collect()}
    assert set(got.values()) == {f"River news\n{SAID}\nShort."}
