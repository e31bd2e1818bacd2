"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from tidewire.llm.html_text import extract_text, main_text

LONG = "A sentence that is long enough to look like the text of an article, with commas and all."


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("<html><body><nav><a href=x>Home</a></nav></body></html>", ""),
        ("plain words", "plain words"),
        (f"<article><h1>T&amp;C</h1><p>{LONG}<p>No.<p>It is <b>bo</b>ld\n\t now</article><footer>&copy; me</footer>", f"T&C {LONG} No. It is bold now"),
        (f"<header>Site</header><div class='ad-box'>Buy</div><main><header><h1>Title</h1></header><p>{LONG}</p></main>", f"Title {LONG}"),
        (f"<article><p>{LONG}</p><section class=comments><p>First! {LONG}</p></section><p>End.</p></article>", f"{LONG} End."),
        (f"<div class=sidebar>{LONG}</div><div id=content><p>{LONG}</p><p>Yes.</p></div>", f"{LONG} Yes."),
        (f"<div id=c><p>{LONG}<br>more</p></div><div><a href=a>x</a> <a href=b>y</a> <a href=c>z</a> <a href=d>w</a></div>", f"{LONG} more"),
        (f"<script>if (a < b) '<p>no</p>'</script><style>p{{}}</style><article><p>{LONG}<p><b>open", f"{LONG} open"),
        ("<article>&lt;tag&gt; &#233;&nbsp;&eacute;<form><input>Name</form></article>", "<tag> é é"),
        ("<article><p>broken <![if x]></i></div> <p>markup<", "broken markup<"),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("long, short, n", [(1500, 150, 4), (3000, 300, 9)])
@pytest.mark.parametrize("block", ["<section><p>{}</p></section>", "<div>{}</div>", "<div><div><p>{}</p></div></div>"])
def test_blocks_of_uneven_length_all_stay(long, short, n, block):
    texts = [("word " * (size // 5)).strip() for size in [short] * (n // 2) + [long] + [short] * (n - n // 2)]
    links = "<div>" + "<a href=x>go</a> " * 9 + "</div>"
    assert main_text(f"{links}<div>{''.join(map(block.format, texts))}</div>{links}") == " ".join(texts)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='site has-sidebar'>{}</div>",
        "<main class='no-sidebar'>{}</main>",
        "<article class='post comments-open'>{}</article>",
        "<form id=form1 action=page.aspx>{}</form>",
        "<form role=form>{}</form>",
        "<div class=widget><main>{}</main></div>",
        "<div class=search><article>{}</article></div>",
        "<div class='page-form'><div class='left-nav'>Home</div><div>{}</div></div>",
    ],
)
def test_wrappers_of_the_page_are_not_furniture(wrapper):
    inner = f"<div class=sidebar>Links</div><p>{LONG}</p><p>{LONG}</p><div class=comments>First!</div>"
    assert main_text("<body>" + wrapper.format(inner) + "<footer>Us</footer>") == f"{LONG} {LONG}"


def test_articles_each_in_a_wrapper_stay():
    assert main_text(f"<div class=post-widget><article>{LONG}</article></div>" * 9) == " ".join([LONG] * 9)


@pytest.mark.parametrize("comment", ["<p>{}</p>", "<article class=comment-body>{}</article>"])
def test_comments_longer_than_the_text_stay_out(comment):
    comments = f"<div id=comments class=comments-area>{comment.format(LONG) * 9}</div>"
    for post in (f"<div class=post><p>{LONG}</p></div>", f"<article>{LONG}</article>"):
        assert main_text(post + comments) == LONG


def test_table_with_odd_rows(spark):
    pages = [(1, None, "clash"), (1, "", "clash"), (None, "<p>" + "word " * 50_000, "clash")] * 2
    found = extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert sorted(len(r.text) for r in found) == [0, 0, 0, 0, 249_999, 249_999]
    assert extract_text(spark.createDataFrame([], "page_id long, html string, text string")).collect() == []
