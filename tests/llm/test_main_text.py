"""Main text of made-up pages, whose articles are known."""

from __future__ import annotations

import pytest

from fundlens.llm.main_text import extract, main_text

ARTICLE = "<h1>A title</h1><p>First  long\nparagraph with <b>bold</b> words &amp; a <a href=/x>link</a>.<p>Second one,<br>after a break.</p>"
TEXT = "A title\nFirst long paragraph with bold words & a link.\nSecond one, after a break."
AROUND = (
    "<header><a href=/>Site</a> name</header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class='cookie-notice'>We use cookies,"
    " as you may know by now.</div>{}<aside>Read more of the same kind here</aside><form>Name <input></form>"
    "<div id=comments><p>I found this a very good article, thank you for it.</p></div><div class=ad>Buy!</div><footer>&copy;</footer>"
)


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main>{}</main>", "<div class=content>{}</div>", "<div><div>{}</div></div>"])
def test_article_without_its_frame(frame):
    page = f"<html><head><title>No</title><style>p{{}}</style></head><body>{AROUND.format(frame.format(ARTICLE))}<script>'<p>'</script></body>"
    assert extract(page) == TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [(None, ""), ("", ""), ("just text", "just text"), ("<p>cut off <b>he", "cut off he"), ("<nav>menu</nav>", ""),
     ("<div>" * 3000 + "deep", "deep"), ("<article><p>" + "w " * 50_000, ("w " * 50_000).strip())],
)
def test_odd_pages(html, text):
    assert extract(html) == text


@pytest.mark.parametrize(
    "page",
    ["<div class='layout has-sidebar'><article>{}</article><div class=sidebar>Other pages</div></div>",
     "<form action=/><div>{}</div></form>",
     "<div>{}</div><section><article><a href=/1>One teaser</a></article><article><a href=/2>Another teaser</a></article></section>"],
)
def test_names_and_tags_do_not_hide_the_densest_text(page):
    assert extract(page.format(ARTICLE)) == TEXT


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><div class=post>{}</div></main>", "<div class=content>{}</div>"])
def test_title_and_all_sections_stay(frame):
    sections = [f"<section><h2>Part {i}</h2>" + f"<p>{'Some plain words of part ' * (3 + 4 * i)}{i}.</p>" * (1 + i) + "</section>" for i in range(3)]
    text = extract(f"<body>{AROUND.format(frame.format('<h1>The title</h1>' + ''.join(sections)))}</body>")
    lines = text.split("\n")
    assert lines[0] == "The title" and [x for x in lines if x.startswith("Part")] == ["Part 0", "Part 1", "Part 2"] and len(lines) == 10


def test_header_and_links_of_an_article_stay():
    links = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(6))
    page = f"<article><header class='entry-header'><h1>The title</h1></header><p>{'Words of the text. ' * 20}</p><ul>{links}</ul></article>"
    lines = extract(f"<body>{AROUND.format(page)}</body>").split("\n")
    assert lines[0] == "The title" and lines[2:] == [f"Source {i}" for i in range(6)]


def test_unknown_declarations_are_comments():
    assert extract("<p>one</p><![x[ y ]]><p>two</p><!FOO bar><![CDATA[z]]><![if !IE]><p>three</p>") == "one\ntwo\nthree"
    assert extract("<p>one</p><![x[") == "one"


def test_each_row_has_a_result(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (2, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in main_text(pages).fillna("-", "url").collect()) == [(1, "u", "a"), (1, "u", "a"), (2, "-", "")]
    assert main_text(pages.limit(0)).count() == 0
