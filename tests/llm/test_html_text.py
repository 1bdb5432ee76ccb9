"""Main text of pages made up in several layouts, and a round trip through random markup."""

import html
import random

import pytest
from pyspark.sql import functions as F

from callmeter.llm.html_text import extract_text, inherit, main_text
from tests.llm.rows import ODD_TEXTS, documents

LONG = ("The river had been rising for a week, and on the last day of it the people of the town "
        "moved their things to the upper floors.")
SECOND = "It was not the first time that this had happened, and with luck it would not be the last that they saw of it."
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News of the day</a><li><a href=/about>About us</a></ul>"

PAGES = {
    "article with side parts": (f"""<!doctype html><html><head><title>T | Site</title><style>p{{}}</style></head>
        <body class="has-sidebar"><header><h1>Site</h1>{MENU}</header><div class="cookie-notice"><p>{SECOND}</p></div>
        <main><article><header><h1>The flood</h1></header><p>{LONG}<div class="ad-slot">Buy it now</div><p>Short.
        <form><label>Your name</label></form><p>{SECOND}</p><aside><p>{LONG}</p></aside></article>
        <section id="comments"><article class="comment"><p>{SECOND} {LONG} {LONG}</p></article></section></main>
        <footer>&copy; Site</footer></body></html>""", ["The flood", LONG, "Short.", SECOND]),
    "divisions only": (f"""<div id=wrap class="layout sidebar-left"><div class=top>{MENU}</div><h1>The flood</h1><div>{LONG}</div>
        <div>Short.</div><div>{SECOND}</div><div class="related-posts">{SECOND}</div><div class=bottom>{MENU}</div></div>""",
                       ["The flood", LONG, "Short.", SECOND]),
    "line breaks": (f"{LONG}<br>\n<br/>Short<br>line.<BR><BR>{SECOND}", [LONG, "Short line.", SECOND]),
    "short article": (f"<nav>{MENU}</nav><p>{LONG}</p><article><h1>Yes</h1><p>No.</p></article><footer>{LONG}</footer>",
                      ["Yes", "No."]),
    "broken markup": (f"""<p>a < b &amp;&amp; b > c &lt;p&gt; &#233;&eacute;<script>var a = "</p><p>";</script><!-- <p>no</p> -->
        <P title='x > y'>{LONG}</b></div><p class="never closed>{SECOND}<p>End""", None),
    "comments after the text": (f"""<div class="post-content"><p>{LONG}</p><p>Short.</p></div>
        <div class="comment-list"><div>{SECOND}</div><div>Me too</div></div>""", [LONG, "Short."]),
    "hidden parts": (f"<main><p>{LONG}<p hidden>{SECOND}<p style='display: none'>x<p>&nbsp; Fin &nbsp;</main>", [LONG, "Fin"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    page, want = PAGES[name]
    got = main_text(page).split("\n")
    if want is None:
        want = ["a < b && b > c <p> éé", LONG, SECOND, "End"]
    assert got == want


def test_open_blocks_follow_the_nearest_decided_one():
    assert inherit([None, False, None, None, True, None], False) == [False, False, False, True, True, True]
    assert inherit([True, None, False], False) == [True, True, False]
    assert inherit([None, None], True) == [True, True]


def test_marked_up_texts_come_back(spark):
    rng, texts, pages = random.Random(3), [], []
    for text in [*ODD_TEXTS, LONG * 20]:
        blocks = [" ".join(b.split()) for b in (text or "").split("\n")]
        texts.append("\n".join(b for b in blocks if b))
        marked = ["<b>" + html.escape(b) + rng.choice(["</b>", ""]) if rng.random() < 0.5 else html.escape(b) for b in blocks]
        pages.append(None if text is None else "<nav>menu</nav><article>" + "".join(
            f"<{t}>{m}" + rng.choice([f"</{t}>", ""]) for m in marked for t in [rng.choice(["p", "h2"])]) + "</article>end")
    rows = documents(spark, pages, text2="clash").select("doc_id", extract_text(F.col("text")).alias("found")).collect()
    assert {r.doc_id: r.found for r in rows} == dict(enumerate(texts))
    assert documents(spark, pages).limit(0).select(extract_text(F.col("text"))).collect() == []


def test_long_broken_pages_take_linear_time():
    # Broken on purpose: no tag ends, no quote is closed, nothing is closed.
    for part in ("<a '", '<p title="', "<div class=ad>", "<", "<!--", "<b><p>", "<script>", "</p>", "<div><h1>", "<a href=x>y"):
        assert isinstance(main_text(part * 100_000), str)
