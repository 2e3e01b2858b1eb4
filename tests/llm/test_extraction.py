"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accrue.llm.extraction import extract, extract_main_text
from tests.llm.texts import collect_by_id, documents, prose

ARTICLE_TEXTS = [prose(n, 40) for n in range(4)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS)
COMMENTS_HTML = "".join(f"<div><p>{prose(-n, 60)}</p></div>" for n in range(1, 9))
SINGLE_COMMENT_HTML = f"<p>{prose('remark', 60)}</p>"
LINKS_HTML = "".join(f"<li><a href='/'>{prose(n, 8)}</a>" for n in range(20))
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><aside>{COMMENTS_HTML}</aside>
    <div class="cookieNotice">We use cookies, too.</div><div class="ad">Buy, buy, buy!</div>
    <form><label>Name</label><textarea>Say more</textarea><button>Send</button></form>
    <section id="comments">{COMMENTS_HTML}</section><div hidden>{COMMENTS_HTML}</div>
    <script>document.write("<p>No</p>")</script><style>p {{ color: red }}</style><!-- <p>No -->
    <footer>&copy; Someone</footer>
"""
LAYOUTS = {
    "landmarks": f"{BOILERPLATE_HTML}<main><article>{ARTICLE_HTML}</article></main>{BOILERPLATE_HTML}",
    "furniture inside": f"<article>{ARTICLE_HTML}{BOILERPLATE_HTML.partition('</header>')[2]}</article>",
    "no hints": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Since 1999</div>",
    "links inside": f"<div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></div>",
    "misleading wrapper": f"<div class='sidebar-page'><main>{ARTICLE_HTML}</main>{BOILERPLATE_HTML}</div>",
    "misleading classes": f"<div class='has-sidebar tag-cookies'>{ARTICLE_HTML}</div>{BOILERPLATE_HTML}",
    "comments as articles": f"<article>{ARTICLE_HTML}<article>{COMMENTS_HTML}</article></article>",
    "page in a form": f"<form><div>{ARTICLE_HTML}</div><div><a href='/'>Home</a></div></form>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br><br>'.join(ARTICLE_TEXTS)}</table>",
    "unclosed": f"<div><p><b>{'<p><i>'.join(ARTICLE_TEXTS)}</div><footer>End",
    "split by an advert": f"""
        <div><p>{ARTICLE_TEXTS[0]}<p>{ARTICLE_TEXTS[1]}<p>{ARTICLE_TEXTS[2]}</div><div class='ads'>Buy</div>
        <div><p>{ARTICLE_TEXTS[3]}</div><div>Print</div>""",
    "names run together": f"""
        <div id='cookiebar'>{SINGLE_COMMENT_HTML}</div><div class='topnav'>{SINGLE_COMMENT_HTML}</div><div>{ARTICLE_HTML}</div>
        <div class='side-bar'>{SINGLE_COMMENT_HTML}</div><ol class='commentlist'><li>{SINGLE_COMMENT_HTML}</ol>""",
    "open for comments": f"<article class='comments-open'>{ARTICLE_HTML}</article>{BOILERPLATE_HTML}",
    "main by role": f"<div class='sidebar-page'><div role='main'>{ARTICLE_HTML}</div></div>{SINGLE_COMMENT_HTML}",
    "more outside main": f"<main>{ARTICLE_HTML}</main><div>{SINGLE_COMMENT_HTML * 20}</div>",
    "form and footer": f"<form><div>{ARTICLE_HTML}</div></form><footer>End</footer>",
    "thread by its heading": f"""
        <main><article>{ARTICLE_HTML}</article>
        <section><h2>Comments (3)</h2>{f'<article>{SINGLE_COMMENT_HTML * 9}</article>' * 3}</section></main>""",
    "prose beside an article": f"{SINGLE_COMMENT_HTML}<article>{ARTICLE_HTML}</article><div>{SINGLE_COMMENT_HTML * 3}</div>",
    "numbered columns": f"<div class='col-8'>{ARTICLE_HTML}</div><div class='col-4'>About</div>",
    "open link target": f"<a name='top'><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div>",
}
HEADLINE_HTML = "<h1>Headline</h1>"
HEADLINE_LAYOUTS = {
    "beside the text": f"<div><ul>{LINKS_HTML}</ul></div><div>{HEADLINE_HTML}<div>{ARTICLE_HTML}</div></div>",
    "wrapped": f"<div><div>{HEADLINE_HTML}</div><div>Print</div><div>{ARTICLE_HTML}</div></div>",
    "header of main": f"{BOILERPLATE_HTML}<main><header>{HEADLINE_HTML}</header>{ARTICLE_HTML}</main>",
    "header by class": f"<div class='post-header'>{HEADLINE_HTML}</div><div>{ARTICLE_HTML}</div>",
    "header left open": f"<header><ul>{LINKS_HTML}</ul><main>{HEADLINE_HTML}{ARTICLE_HTML}</main>",
    "longer thread without names": f"<div>{HEADLINE_HTML}{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "meaningless names": f"""
        <div class='x1'>{SINGLE_COMMENT_HTML}</div><div class='x2'>{HEADLINE_HTML}{ARTICLE_HTML}</div>
        <div class='x3'>{SINGLE_COMMENT_HTML}</div><div class='x4'>{COMMENTS_HTML}</div>""",
    "halves with different classes": f"""
        <div class='first'>{HEADLINE_HTML}<p>{ARTICLE_TEXTS[0]}<p>{ARTICLE_TEXTS[1]}</div><div class='ad'>Buy</div>
        <div class='rest'><div><p>{ARTICLE_TEXTS[2]}<p>{ARTICLE_TEXTS[3]}</div></div>""",
    "teaser as an article": f"<article>{HEADLINE_HTML}{ARTICLE_HTML}</article><article>Up, next</article>",
    "layout named after the sidebar": f"""
        <div class='content-sidebar-wrap'><div>{HEADLINE_HTML}{ARTICLE_HTML}</div>
        <div class='sidebar'>{SINGLE_COMMENT_HTML}</div></div><footer>End</footer>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}"
    )
    assert extract(page).split("\n") == ARTICLE_TEXTS


@pytest.mark.parametrize("layout", HEADLINE_LAYOUTS)
def test_extracts_headline_with_article(layout):
    assert extract(HEADLINE_LAYOUTS[layout]).split("\n") == ["Headline", *ARTICLE_TEXTS]


def test_site_name_is_not_treated_as_headline():
    page = f"<div><h1>Site</h1></div><div><a href='/'>Home</a></div><div>{ARTICLE_HTML}</div>"
    assert extract(page).split("\n") == ARTICLE_TEXTS


@pytest.mark.parametrize(
    "page",
    [
        f"<section>{ARTICLE_HTML}</section><section><h2>End</h2></section>",
        "<div>"
        + "".join(
            f"<div><div><p>{text}</div></div>" for text in [*ARTICLE_TEXTS, "End"]
        ),
        f"<article>{ARTICLE_HTML}<h2 id='related-work'>End</h2></article>",
        f"<div>{ARTICLE_HTML}<pre><span class='comment'>End</span></pre></div>",
        f"<div><div>{ARTICLE_HTML}</div><table><tr><td>End</table></div>",
    ],
    ids=["section", "wrapped paragraphs", "heading", "listing", "table"],
)
def test_keeps_short_article_blocks(page):
    assert extract(page).split("\n") == [*ARTICLE_TEXTS, "End"]


def test_keeps_text_next_to_large_numeric_table():
    rows = "<tr><td>1,000,000<td>2,000,000" * 50
    lines = extract(
        f"<div><p>{ARTICLE_TEXTS[0]}<table><tbody>{rows}</table></div>"
    ).split("\n")
    assert lines == [ARTICLE_TEXTS[0], *["1,000,000", "2,000,000"] * 50]


def test_article_section_titled_comments_is_not_treated_as_comment_thread():
    page = f"<article><p>Syntax<section><h2>Comments</h2>{ARTICLE_HTML}</section></article>"
    assert extract(page).split("\n") == ["Syntax", "Comments", *ARTICLE_TEXTS]


def test_unclosed_anchor_is_closed_by_next_anchor():
    page = f"<div><p><a href='/'>a <a href='/'>b</a> {ARTICLE_TEXTS[0]}</div><div>Print</div>"
    assert extract(page) == f"a b {ARTICLE_TEXTS[0]}"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><header><h1> A&nbsp;&amp;\n B </h1></header><p>Hi.</p><p> </p>
        <p>x<b>y</b> &lt;p&gt; &#x1F600; &amp;amp; <a href="/">link</a></p>
        <ul><li>one<li>two</ul><blockquote>quote</blockquote>tail</article>"""
    assert extract(page) == "A & B\nHi.\nxy <p> 😀 &amp; link\none\ntwo\nquote\ntail"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <ul> <td> <tr> <br/> <p/> <article> <nav> </html>"
            " <h2> comments <form> <table> <b>"
            " <main> <h1> <script> <![ <!-- <? < > & &# x ,".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "plain  text": "plain text",
        "<nav>Home</nav>": "",
        ARTICLE_HTML * 3000: "\n".join(ARTICLE_TEXTS * 3000),
        "<div><span>" * 20_000 + ARTICLE_HTML: "\n".join(ARTICLE_TEXTS),
    }
    result_df = documents(spark, list(expected_by_page) * 2).withColumn(
        "text", extract_main_text("text")
    )
    assert collect_by_id(result_df, "text") == list(expected_by_page.values()) * 2
    assert result_df.filter("doc_id < 0").collect() == []
