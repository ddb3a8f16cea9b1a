"""Main text extraction: labelled layouts held out of training, and odd markup."""

import time

import pytest

from panelcraft.llm import main_text
from panelcraft.llm.page_layouts import labelled_pages

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad -->
<div class="ad">Buy this fine product today.</div>
<article><h1>A &amp; B</h1><p><b>First&nbsp;words.<br><p>Second   paragraph
with more words, and a <a href="/x">link</a> inside it.</p>{inside}<p>Sh.</p></article>
{after}<footer>&copy; m.example.org &middot; All rights of this site are reserved.</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return main_text.train()


@pytest.mark.parametrize("part", [
    "", '<form><label>Your mail</label><button>Send</button></form>',
    '<section class="comments"><h2>Comments</h2><p>I liked this long story very much, thank you.</p></section>',
    '<aside class="sidebar"><p>Read another story of ours that is about something else.</p></aside>',
    '<div class="cookie-notice"><p>We use cookies to give you the best experience on our site.</p></div>',
])
def test_article_only(model, part):
    expected = "A & B\nFirst words.\nSecond paragraph with more words, and a link inside it.\nSh."
    assert model.main_text(PAGE.format(inside=part, after="")) == expected
    assert model.main_text(PAGE.format(inside="", after=part)) == expected


def test_held_out_layouts(model):
    right = total = 0
    for page in labelled_pages(100, seed=99):
        html = "".join(m for m, _ in page)
        wanted = [b[1] for m, label in page if label for b in main_text.leaf_blocks(m)]
        got = model.main_text(html).split("\n")
        right += len(set(wanted) & set(got))
        total += len(set(wanted) | set(got))
    assert right / total > 0.9


# Made up for the test.
STORY = ["The town and its river", "A long first paragraph tells of the river, which rose last week and then fell again.",
         "The second paragraph names the people who watched it, and says what they plan to do next time.", "Short one."]
ARTICLE = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{t}</p>" for t in STORY[1:])
COMMENTS = "<p>I liked this long story very much, thank you for it.</p><p>So did I, though it was wetter in my youth.</p>"
NOTICE = "<p>We use cookies to give you the best experience on our site.</p>"
MENU, END = '<nav><ul><li><a href="/a">Home</a></li></ul></nav>', "<footer>&copy; m.example.org, all rights reserved.</footer>"


@pytest.mark.parametrize("body", [
    f"<div>{ARTICLE}</div>",
    f'<article class="has-sidebar">{ARTICLE}</article>',
    f'<div class="wrapper with-sidebar"><article>{ARTICLE}</article><aside><p>Read another story.</p></aside></div>',
    f'<div class="layout-sidebar"><div>{ARTICLE}</div></div>',
    f'<article>{ARTICLE}</article><div class="responses">{COMMENTS}</div>',
    f'<article>{ARTICLE}<div id="disqus_thread">{COMMENTS}</div></article>',
    f'<article>{ARTICLE}<div class="qzx">{COMMENTS}</div></article>',
    f'<div class="gdpr">{NOTICE}</div><article>{ARTICLE}</article>',
    f'<div class="zzq">{NOTICE}</div><div>{ARTICLE}</div>',
])
def test_unnamed_and_misleading_containers(model, body):
    assert model.main_text(f"<html><body>{MENU}{body}{END}</body></html>").split("\n") == STORY


def test_deep_nesting_takes_linear_time(model):
    began = time.process_time()
    assert model.main_text("<div>" * 50_000 + f"<article>{ARTICLE}" + "</p></x>" * 50_000).split("\n") == STORY
    assert time.process_time() - began < 10


def test_no_pages(spark, model):
    none = spark.createDataFrame([], "page_id long, html string")
    assert none.select(main_text.main_text("html", model)).collect() == []


def test_odd_pages(spark, model):
    rows = [(1, None), (2, ""), (3, "<![if x]><p>"), (4, "<article><p>" + "word " * 50_000 + "</article>"), (5, "</div></p><")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.t for r in df.select("page_id", main_text.main_text("html", model).alias("t")).collect()}
    assert got[1] == got[2] == got[3] == "" and len(got[4]) == 249_999
