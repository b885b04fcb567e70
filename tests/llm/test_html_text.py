import html
import re
import time

from conftest import data_dir

from qualstar.llm.html_text import extract_text, main_text, page_texts

# A page made up for this test, with every kind of text that is not part of an article.
PAGE = """<!doctype html><html><head><title>T &amp; co</title><style>p{x:y}</style><script>var a="<p>no</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=sidebar><p>Most read today on this site</p></div>
<main><article><header><h1>Head&shy;line &eacute;t&#233;</h1></header><p>First  paragraph,
 with <b>bold</b> and <a href=z>a link</a>.<p>Second &lt;tag&gt;<br>line.
<div class="ad">Buy now</div><section><h2>Part</h2><ul><li>one<li>two</ul></section><section><p>End.</section></article>
<form><label>Mail</label><input></form><section class="comments"><p>First! I disagree with all of this at length.</p></section></main>
<footer>&copy; 2024</footer></body></html>"""


def test_page_with_all_kinds_of_boilerplate():
    assert main_text(PAGE).split("\n") == [
        "Head­line été", "First paragraph, with bold and a link.", "Second <tag> line.", "Part", "one", "two", "End."
    ]


def test_article_without_article_element():
    page = "<body><div><a href=a>x</a> <a href=b>y</a></div><div><p>" + "A long text. " * 20 + "</p><p>" + "More of it. " * 9 + "</p></div><div>Imprint</div>"
    assert main_text(page).split("\n") == [("A long text. " * 20).strip(), ("More of it. " * 9).strip()]


def _paragraphs(n, name):
    return [f"{name}{k} " + "word " * 49 + "end." for k in range(n)]


def _tagged(blocks):
    return "".join(f"<p>{b}</p>" for b in blocks)


def test_sections_without_article_element():
    first, second, third = _paragraphs(6, "a"), _paragraphs(5, "b"), ["Short closing words."]
    sections = f"<section>{_tagged(first)}</section><section>{_tagged(second)}</section><section><h2>End</h2>{_tagged(third)}</section>"
    wanted = ["Title", *first, *second, "End", *third]
    menu = "<div>" + "<a href=x>Some page</a> " * 30 + "</div>"
    for page in (f"<h1>Title</h1>{sections}", f"{menu}<h1>Title</h1>{sections}<div>Imprint</div>", f"<div><div><h1>Title</h1></div><div>{sections}</div></div>{menu}"):
        assert main_text(f"<body>{page}</body>").split("\n") == wanted


def test_marked_wrappers_keep_what_they_wrap():
    blocks = _paragraphs(4, "a")
    menu = "<nav><a href=x>Home</a></nav><div class=sidebar><p>Most read today</p></div>"
    for wrapper in ("div class=elementor-widget-container", "div class='content has-sidebar'", "div class='layout no-sidebar'", "form", "div class=page-banner", "span class=share"):
        tag = wrapper.split()[0]
        for inner in (f"<article>{_tagged(blocks)}</article>", f"<div>{_tagged(blocks)}</div>"):
            assert main_text(f"<body><{wrapper}>{menu}{inner}</{tag}></body>").split("\n") == blocks, wrapper
    widgets = "".join(f"<div class=elementor-widget-container><p>{b}</p></div>" for b in blocks)
    assert main_text(f"<body>{menu}<main>{widgets}</main></body>").split("\n") == blocks


def test_sections_named_like_boilerplate_stay():
    """Chapters whose ids contain such words stay; comments and menus of the same names go."""
    intro, part, end = _paragraphs(3, "a"), _paragraphs(2, "b"), _paragraphs(2, "c")
    menu = "<ul class=related-stories>" + "<li><a href=x>Some other page</a>" * 9 + "</ul>"
    talk = "<div class=comments><p>First! I disagree with all of this at length.</p></div>"
    for name in ("discussion", "related-work", "notice-period", "search-methods", "navigation-at-sea"):
        chapter = f"<section id={name}><h2>Chapter</h2>{_tagged(part)}</section>"
        inner = f"<h1>Title</h1>{_tagged(intro)}{chapter}{menu}<section>{_tagged(end)}</section>"
        for page in (f"<article>{inner}</article>{talk}", f"<article>{inner}{talk}</article>", f"<div>{inner}</div>{talk}"):
            assert main_text(f"<body>{page}</body>").split("\n") == ["Title", *intro, "Chapter", *part, *end], (name, page[:9])


def test_deep_nesting_takes_linear_time():
    began = time.time()
    assert main_text("<div>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    assert time.time() - began < 2


def test_footer_longer_than_the_article():
    assert main_text("<article><h1>News</h1><p>Short.</article><footer>A long line about who holds the rights.</footer>") == "News\nShort."


def test_long_discussion_is_left_out():
    blocks = _paragraphs(2, "a")
    talk = "<section class=comments>" + "".join(f"<article class=comment>{b}</article>" for b in _paragraphs(9, "c")) + "</section>"
    assert main_text(f"<main><article>{_tagged(blocks)}</article>{talk}</main>").split("\n") == blocks


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain text"), (4, "<p>"), (5, "<div>" * 3000 + "deep"), (6, "</p></b>x<![CDATA[y"), (7, "<script>never closed")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string")).collect()}
    assert got[1] == got[2] == got[4] == got[7] == "" and got[3] == "plain text" and got[5] == "deep" and got[6].startswith("x")
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []


def test_pages_give_their_article(spark):
    """The pages' articles are well marked, so a pattern for their blocks gives the same text."""
    pages = {r.page_id: r.html for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    for r in page_texts(spark, data_dir("sf0.01")).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:h1|p)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split()) for b in blocks]
        assert [b for b in r.text.split("\n") if b] == [b for b in blocks if b], r.page_id
        assert r.n_chars == len(r.text)
