"""Tests for main-text extraction on synthetic pages with known articles. Some markup is deliberately malformed."""

import random
import time
from html import escape
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.html_blocks import Page
from meterlake.llm.main_text import extract_main_text, extract_page_text
from meterlake.llm.queries import page_texts
from meterlake.sources.snapshots import read_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, sample_dir

HTML_FRAGMENTS = (
    '< </ > p li td tr h1 div article a svg script <!-- = " hidden href x. &#'.split()
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{notice}</header><nav>{menu}</nav><main><article><header>{headline}
        </header>{body}<aside>{teaser}</aside><footer>{notice}</footer></article><section id="comments">
        <h2>Comments</h2><article>{comments}</article><form>{notice}</form></section></main>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div>
        <div class="cookie-bar">{notice}</div>
        <div class="post">{headline}{body}<div class="ad slot-2">{teaser}</div></div>
        <div class="sidebar">{teaser}</div><ol class="comment-list"><li>{comments}</ol></div>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2">{notice}</div><div class="k3">{headline}</div>
        <div class="k4">{body}{menu}</div><div class="k5"><h3>More</h3>{teaser}</div>
        <div class="k6">{notice}</div>""",
    "nameless": """<div>{menu}</div><div>{headline}{body}</div>
        <div><h3>More</h3>{teaser}</div><div>{notice}</div>""",
    "table": "<table><tr><td>{menu}<td>{headline}{body}<tr><td colspan=2>{notice}</table>",
    "one form": """<form id="all"><div class="nav">{menu}</div><div class="text">{headline}{body}</div>
        <div class="footer">{notice}</div></form>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng, article_lines = random.Random(seed), []

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randrange(10**6), rng.randint(min_words, max_words))

    def add_block(tag: str, min_words: int, max_words: int) -> str:
        first_word, _, rest = (text := random_text(min_words, max_words)).partition(" ")
        article_lines.append(" ".join(text.split()))
        opening = (
            f'<a href="/x">{first_word}</a>'
            if max_words > 30
            else f"<em>{first_word}</em>"
        )
        return f"<{tag}>\n  {opening} {escape(rest)}</{tag}>"

    headline = add_block("h1", 2, 8)
    body = [
        add_block("p", 60, 120),
        add_block("p", 1, 3),
        add_block("h2", 1, 4),
        add_block("p", 60, 120),
        "<ul>",
    ]
    body += [
        *(add_block("li", 1, 5) for _ in range(rng.randint(1, 12))),
        "</ul><blockquote>",
        add_block("p", 5, 20),
    ]
    body += ["</blockquote><table><tr>", add_block("td", 1, 2), add_block("td", 1, 2)]
    body += ["</table>", add_block("p", 60, 120)]
    boilerplate = {
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{random_text(1, 9)}</a>' for n in range(20))}</ul>",
        "notice": f"<p>{random_text(5, 20)}</p>",
        "teaser": f"<p>{random_text(10, 20)}</p><p>{random_text(10, 20)}</p>",
        "comments": "".join(f"<p>{random_text(100, 300)}</p>" for _ in range(9)),
    }
    page = LAYOUTS[layout].format(headline=headline, body="".join(body), **boilerplate)
    html = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{page}</body></html>"
    return html, "\n".join(article_lines)


class ArticleParser(HTMLParser):
    """Extract the text blocks of a page's article element using the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html)
        self.text = "\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.blocks += [""] * (tag != "b")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"

    def handle_data(self, data):
        self.blocks[-1] += data * self.inside


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_every_layout(layout):
    for seed in range(25):
        html, article = generate_page(layout, seed)
        assert extract_page_text(html) == article


@pytest.mark.parametrize("layout", ["opaque", "nameless", "table", "one form"])
def test_ratio_heuristics_extract_article_without_hints(layout):
    for seed in range(25):
        html, article = generate_page(layout, seed)
        assert extract_page_text(html, hints=False) == article
        assert len(extract_page_text(html, threshold=0.0, hints=False)) > len(article)


def test_sample_page_texts_match_article_elements(spark):
    data_dir = sample_dir("sf0.01")
    pages = read_table(spark, data_dir, "pages").collect()
    articles = [
        (page.page_id, page.url, ArticleParser(page.html).text) for page in pages
    ]
    result_df = page_texts(spark, data_dir)
    assert_rows_equal(result_df, [(*article, len(article[-1])) for article in articles])
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x41;&#66; &bogus; 1 < 2",
            ["a &lt; b AB &bogus; 1 < 2"],
        ),
        (
            "<P>un<B>bro</b>ken<BR/>a<p>open<div>box</div>z</p>",
            ["unbroken", "a", "open", "box", "z"],
        ),
        (
            '<script>x="</p><p>no"</script ><style>p{}</style><!-- <p>no --><!-->yes',
            ["yes"],
        ),
        ("""<p title="a>b" alt='c>d'>text<img src=x></p><?xml no?>""", ["text"]),
        (
            "a<span hidden>no<span>no</span>no</span>b<p style='display: none'>no<p>c<svg/>d",
            ["ab", "cd"],
        ),
        (
            "<select><option>no</select><button>no</button><textarea><p>no</textarea>yes",
            ["yes"],
        ),
        ("</div></p>stray<script>never closed", ["stray"]),
        ("\ufeffcut <a href='", ["cut"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=range(9),
)
def test_parsed_blocks_match_browser_rendering(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("Just text,\n no tags.", "Just text, no tags."),
        ("<nav>Home</nav><footer>All rights, and more, reserved.</footer>", ""),
        ("<div><a href=/a>One link</a> | <a href=/b>Another</a></div>", ""),
        (
            f"<div class=ad>{generate_text(1, 200)}</div><article><h1>Hi</h1><p>No</article>",
            "Hi\nNo",
        ),
        (
            "<h1><a href=/self>Title</a></h1><div class=x><p>Some text.</div>",
            "Title\nSome text.",
        ),
        (
            "<div><div>One, two, three. Four.</div><div>Five</div></div>",
            "One, two, three. Four.\nFive",
        ),
        (
            "<div class=a>首页</div><div class=b><p>今天，天气很好。我们去公园。<p>好</div>",
            "今天，天气很好。我们去公园。\n好",
        ),
        (
            "<div id=header><h1>Site</h1></div><div><header>Own</header><p>Text.</div>",
            "Own\nText.",
        ),
        (
            "<p>Some text.<h2 id=related-work>Related work</h2>",
            "Some text.\nRelated work",
        ),
    ],
    ids=range(9),
)
def test_pages_with_little_or_no_content(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    tags = [
        f"<{start_tag}>x</{end_tag}>"
        for start_tag, end_tag in zip(fragments, fragments[::-1])
    ]
    for html in map("".join, (fragments, tags)):
        assert all(
            line == line.strip() != "" for line in extract_page_text(html).splitlines()
        )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<p>x.", "</b>x", "<a b='", "<!--", "<", "<style ", "<a href>x"]
)
def test_huge_and_deeply_nested_pages_take_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = make_edge_case_documents_df(spark).selectExpr("*", "text AS html")
    result_df = extract_main_text(pages_df)
    assert_input_columns_preserved(result_df)
    expected = [
        (row.html, " ".join((row.html or "").split())) for row in pages_df.collect()
    ]
    assert_rows_equal(result_df.select("html", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
