"""Test main content extraction by round-tripping an article through several page templates."""

import html
import re

import pytest
from tallyhouse.llm.extraction import extract_content_blocks, page_texts
from tests.llm.support import generate_text
from tests.support import assert_same_rows, physical_plan, read_table

SENTENCES = [
    f"{generate_text(n, 25)}, {generate_text(n + 9, 20)}. {generate_text(n + 19, 9)}."
    for n in range(4)
]
BODY = (
    f"<p>{SENTENCES[0]}<h2>Part two</h2><p>{SENTENCES[1]}</p><ul><li>first<li>second</ul>"
    f"<table><tr><td>1<td>2</table><p>Yes.</p><p>{SENTENCES[2]}</p>"
)
SHORT_BLOCKS = ["first", "second", "1", "2", "Yes."]
BLOCKS = ["Title", SENTENCES[0], "Part two", SENTENCES[1], *SHORT_BLOCKS, SENTENCES[2]]
MENU = "<ul>" + "<li><a href='/'>Home, and more</a></li>" * 8 + "</ul>"
TEMPLATES = {
    "semantic": (
        f"<title>T</title><header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1>"
        f"</header>{BODY}<aside>{SENTENCES[3]}</aside><form><p>Join us, now.</form></article>"
        f"<section id=comments><article><p>{SENTENCES[3] * 9}</article></section></main>"
        f"<footer>{SENTENCES[3]}</footer>"
    ),
    "named divisions": (
        f"<body class='has-sidebar'><div class='cookieNotice'>{SENTENCES[3]}</div><h1>Title</h1>"
        f"<div class='post tag-social'>{BODY}<div class='ad-slot'>{SENTENCES[3]}</div>"
        f"<p hidden>unseen</p></div><div id='sidebar'><p>{SENTENCES[3]}</div>"
    ),
    "nameless divisions": (
        f"<div><div class=x>{MENU}</div><div class=y><h1>Title</h1>{BODY}</div>"
        "<div class=z><p>We use cookies, as all do.<p>Buy now!</div>"
        "<div>© 2024. All ours.</div></div>"
    ),
}


@pytest.mark.parametrize("style", TEMPLATES)
def test_extracts_article_from_template(style):
    assert extract_content_blocks(TEMPLATES[style]) == BLOCKS


@pytest.mark.parametrize("style", TEMPLATES)
@pytest.mark.parametrize(
    "frame", ["<form>", "<div class='sidebar-left'><form id=page>"]
)
def test_full_page_wrapper_is_not_boilerplate(style, frame):
    assert extract_content_blocks(frame + TEMPLATES[style]) == BLOCKS


@pytest.mark.parametrize("style", ["semantic", "named divisions"])
@pytest.mark.parametrize(
    "around",
    [
        "<a href='#top'>Skip to content</a><form>{}</form>",
        "<form>{}</form><footer>All rights reserved, always.</footer>",
        "<div class='sidebar-left'><form id=page>{}</form></div><div>Made by us</div>",
    ],
    ids=["link", "footer", "line"],
)
def test_wrapper_around_most_of_page_is_not_boilerplate(style, around):
    assert (
        extract_content_blocks(around.format(TEMPLATES[style].replace("main>", "div>")))
        == BLOCKS
    )


@pytest.mark.parametrize("name", ["comments", "cookie-modal"])
def test_long_boilerplate_with_heading_is_not_a_page_wrapper(name):
    boilerplate = f"<div class={name}><h1>More</h1><article><p>{SENTENCES[3] * 30}</article></div>"
    assert extract_content_blocks(f"<div><p>{SENTENCES[0]}</div>{boilerplate}") == [
        SENTENCES[0]
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<form><p>Sign in, please.</form>",
        f"<header><h1>Site</h1><nav>{MENU}</nav></header>",
        f"<form><nav>{MENU}</nav><footer>{SENTENCES[3]}</footer></form>",
        "<nav>Home</nav><form><h1>Sign in</h1><p>Your name, please.</form>",
    ],
    ids=["form", "header", "framed", "titled form"],
)
def test_boilerplate_only_page_has_no_content(page):
    assert extract_content_blocks(page) == []


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&nbsp;&lt;b&gt;\n&#233;<b>x</b>y<br>z <svg><title>icon</title></svg><i>&amp;amp;"
    assert extract_content_blocks(page) == ["a <b> éxy z &amp;"]


def test_extracts_sample_articles_without_shuffle(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (r["page_id"], r["url"], extract_article(r["html"]))
        for r in read_table(medium_dir, "pages")
    ]
    extracted_df = page_texts(spark, medium_dir)
    assert "Exchange" not in physical_plan(extracted_df)
    assert_same_rows(extracted_df, [(*row, len(row[2])) for row in expected])
