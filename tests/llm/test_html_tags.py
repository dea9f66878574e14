"""Reading of broken tags, and of classes that name topics.  All pages are made up for the tests."""

import time

import pytest

from tilewise.llm import html_text


@pytest.mark.parametrize("page, text", [
    ("<p title='it's'>Hello there</p><p>Don't lose me</p><p>end</p>", "Hello there\nDon't lose me\nend"),
    ('<a href=x">link text</a>', "link text"),
    ('<p title="a > b">one</p><p data-id="nav">two</p>', "one\ntwo"),
    ("a<!-->b<!-- <p> -->c<!doctype x>d<?php e?>f</> x < y", "abcdf x < y"),
    ("<p>kept</p><a href=", "kept"),
    ("<article><h1>T</h1><p class=share-price>12 euros</p><div class='popup-art'>art</div>"
     "<section class=search-engine-history>history</section><div class='share-buttons'>Share</div></article>",
     "T\n12 euros\nart\nhistory"),
])
def test_broken_tags_and_topics(page, text):
    assert html_text.main_text(page, None) == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", '<a x="', "<p><b>", "<!", "</", "<a b", "<li>", "<a ==", "<div>x", "<!--", "<a href=x><p>y"])
def test_a_large_page_of_broken_tags_is_read_in_linear_time(piece):
    started = time.process_time()
    html_text.main_text(piece * (300_000 // len(piece)), None)
    assert time.process_time() - started < 8
