import time

import pytest

from closeloop.llm.html_text import extract_text, text_blocks

SCHEMA = "page_id long, html string, text string, words string"
LONG = "The council met on Tuesday and agreed to repair the old bridge before the winter comes."


@pytest.fixture(scope="module")
def texts(spark):
    """Main texts of some pages."""
    def run(pages):
        found = extract_text(spark.createDataFrame([(i, p, "old", "w") for i, p in enumerate(pages)], SCHEMA))
        assert found.columns == ["page_id", "html", "words", "text"]
        return [r["text"] for r in sorted(found.collect())]

    return run


def test_main_text_of_unseen_pages(texts):
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("News", "Sport", "Weather"))
    pages = [
        f'<title>T</title><body class="with-sidebar"><nav><ul>{menu}</ul></nav><article><h1>Bridge &amp; road</h1><p>{LONG}<p>Yes.<aside>Read more</aside><p><a href="/x">The whole report</a></article><footer>{LONG}</footer>',
        f'<div class="page-header">Daily News</div><div class="sidebar"><p>{LONG}</p></div><div class="post-content"><h2>Bridge</h2><div>{LONG}</div><div>Soon.</div></div><div id="comments"><article>{LONG}</article></div>',
        f'<ul>{menu}</ul><h1>Bridge news</h1><p>{LONG}</p><p>{LONG}</p><ul>{menu}</ul>',
        f'<main><h1>Bridge</h1><div class="cookie-notice"><p>{LONG}</p></div><p>{LONG}</p><form><p>{LONG}</p></form></main>',
    ]
    assert texts(pages) == [f"Bridge & road\n{LONG}\nYes.\nThe whole report", f"Bridge\n{LONG}\nSoon.", f"Bridge news\n{LONG}\n{LONG}", f"Bridge\n{LONG}"]


def test_odd_pages(texts):
    article = "<article>{}</article>".format
    pages = [None, "", "   ", "<", article(""), article("a &lt;b&gt; &#233;&nbsp;\n c"), article("a<!-- b -->c<b>d</b>e<br>f"), article('<p title="a>b">x</p><p title=it\'s>y'),
             article("<script>if (a < b) '</p>'</script>x<style>y</style>"), article("x<p>y") + "<!-- z", article("1 < 2 <3") + "<p title='"]
    assert texts(pages) == ["", "", "", "", "", "a <b> é c", "acde f", "x\ny", "x", "x\ny", "1 < 2 <3"]
    assert texts([]) == []


def test_broken_markup_takes_linear_time():
    started = time.time()
    for piece in ("<", "<a ", "<!--", "<div>", "</div>", "<p class=", '"', "<b", "<script>", "= ", "<p>x", "&am"):
        text_blocks(piece * 200_000)
    assert time.time() - started < 30
