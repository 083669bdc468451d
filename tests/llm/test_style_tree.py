"""Tests for main-text extraction with site style trees. All pages and sites are synthetic."""

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from ledgersift.llm.queries import page_texts, read_table
from ledgersift.llm.style_tree import PruningSettings, SiteStyleTree
from ledgersift.sources.tabular import create_local_df
from tests.llm.corpus import make_prose

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("home", "news", "about")
)

SEMANTIC_LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}</header>{body}"
    "<div class=share>{advert}</div></article><section id=comments>{comments}</section></main>"
    "<aside>{teaser}</aside><form><label>{notice}</label></form><footer>{notice}</footer>",
    '<div class="page has-sidebar"><div id="topMenu">{menu}</div><p class="cookie-notice">{notice}</p>'
    '<div class="post category-social">{title}{body}</div><div class="comment-list">{comments}</div>'
    '<div class="side_bar widget">{teaser}</div><div class="ad">{advert}</div></div>',
    '<form><div class="header">{notice}</div><div class="content">{title}{body}</div><ul>{menu}</ul></form>',
]
NON_SEMANTIC_LAYOUTS = [
    "<div class=a1><h1>Site</h1><ul>{menu}</ul></div><div class=b2>{notice}</div><div class=c3>{title}{body}"
    "<div class=d4>{advert}</div><p class=e5>{notice}</p></div>"
    "<div class=f6>{comments}</div><div class=g7>{teaser}</div>",
    "<table><tr><td><ul>{menu}</ul><td>{title}{body}<td>{teaser}<tr><td>{notice}</table>",
    "{sometimes}<div>{menu}</div><div><div>{title}</div><div>{body}</div></div>"
    "<div>{comments}</div><div>{notice}</div>",
]


def make_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title, *paragraphs = (
        make_prose(f"{layout} {page_number} {n}", 60 if n else 6)
        for n in range(3 + page_number % 4)
    )
    html = layout.format(
        menu=MENU,
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        notice=make_prose("notice", 300),
        advert=make_prose(f"advert {page_number % 3}", 12),
        teaser=make_prose(f"teaser {page_number}", 25),
        comments="".join(
            f"<div><p>{make_prose(f'comment {page_number} {n}', 30)}</p></div>"
            for n in range(page_number % 7)
        ),
        sometimes="<div>We are closed today</div>" * (page_number % 2),
    )
    return html, " ".join([title, *paragraphs])


def extract_main_texts(
    spark, pages: list[tuple], settings: PruningSettings = PruningSettings()
) -> list[str]:
    pages_df = create_local_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "id int, url string, html string",
    )
    return [
        row.text
        for row in sorted(
            SiteStyleTree(pages_df.repartition(3), settings).main_texts().collect()
        )
    ]


def test_extracts_full_articles_from_sample_pages(spark, data_root):
    def extract_article(html: str) -> str:
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )

    pages = read_table(spark, data_root / "sf0.01", "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert sorted(page_texts(spark, data_root / "sf0.01").collect()) == sorted(expected)


def test_extracts_articles_using_entropy_only(spark):
    layouts = enumerate(SEMANTIC_LAYOUTS + NON_SEMANTIC_LAYOUTS)
    pages = [
        (f"https://site{site}.invalid/{n}", *make_page(layout, n))
        for site, layout in layouts
        for n in range(30)
    ]
    texts = extract_main_texts(
        spark, [page[:2] for page in pages], PruningSettings(trust_markup=False)
    )
    assert texts == [page[2] for page in pages]


def test_falls_back_to_markup_for_single_page_or_duplicate_only_sites(spark):
    pages = [(None, *make_page(layout, 6)) for layout in SEMANTIC_LAYOUTS]
    pages += [("http://copies.invalid/", *make_page(SEMANTIC_LAYOUTS[1], 3))] * 20
    assert extract_main_texts(spark, [page[:2] for page in pages]) == [
        page[2] for page in pages
    ]


def test_duplicate_article_sections_are_not_treated_as_boilerplate(spark):
    def make_article(
        site: int, block_template: str, page_number: int, num_blocks: int
    ) -> tuple[str, str, str]:
        title, *texts = (
            make_prose(f"{page_number} {n}", 60 if n else 6)
            for n in range(num_blocks + 1)
        )
        html = f"<nav>{MENU}</nav><article><h1>{title}</h1>{''.join(map(block_template.format, texts))}</article>"
        return (
            f"https://site{site}.invalid/{page_number}",
            html,
            " ".join([title, *texts]),
        )

    pages = []
    for site, (block_template, num_copies) in enumerate(
        [("<section>{}</section>", 2), ("<p class=text>{}</p>", 9)]
    ):
        pages += [make_article(site, block_template, n, 2) for n in range(20)] + [
            make_article(site, block_template, 20, 3)
        ] * num_copies
    assert extract_main_texts(spark, [page[:2] for page in pages]) == [
        page[2] for page in pages
    ]


def test_handles_markup_edge_cases(spark):
    long_text = make_prose(1, 200_000)
    cases = {
        None: "",
        "": "",
        "bare  text,\n1 < 2": "bare text, 1 < 2",
        "<nav>only a menu</nav>": "",
        "<title>t</title><p>un<b>broken</b> &lt;b&gt; &amp;amp;&nbsp;&#x1F600;<br>next": "unbroken <b> &amp; 😀 next",
        '<P title="a > b">one<script>"</p>"</script><!-- <p>no -->two<span hidden>no</span></p></div>': "onetwo",
        "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td><a href=x>e</a></table>f</article>g": "a b c d e f",
        '<pre>x = 1 <span class="comment"># kept</span></pre>': "x = 1 # kept",
        f"&#{'9' * 5_000};": "\ufffd",
        "<div><header><h1>Title</h1></header><p>and its text</div>": "Title and its text",
        "<div><div>first</div><div>by far the longest paragraph</div><div>last</div></div>": (
            "first by far the longest paragraph last"
        ),
        "<p>cut<script>never closed": "cut",
        "<p>cut" + "<a " * 50_000: "cut",
        "<div>" * 5_000 + "deep": "deep",
        f"<article>{long_text}</article>": long_text,
    }
    assert extract_main_texts(spark, [("no address", html) for html in cases]) == list(
        cases.values()
    )


def test_node_importance_is_entropy_across_pages_of_same_host(spark):
    html = [
        f"<div id=a>x</div><div id=b>y{n % 2}</div><div id=c>zz{n}{'<p></p>' * n}</div>"
        for n in range(4)
    ]
    urls = [
        "http://site.invalid",
        "https://SITE.invalid:8/a",
        "//me@site.invalid?q",
        "http://site.invalid#top",
    ]
    nodes_df = (
        SiteStyleTree(
            create_local_df(spark, zip(urls, html), "url string, html string")
        )
        .nodes()
        .orderBy("chars")
    )
    assert nodes_df.select("pages", "presentation", "content").collect()[1:] == [
        (4, 0, 0),
        (4, 0, 0.5),
        (4, 1, 1),
    ]


@pytest.mark.parametrize("count", [0, 2])
def test_preserves_extra_columns_with_duplicate_rows_or_empty_input(spark, count):
    pages_df = create_local_df(
        spark, [(None, "<p>new")] * count, "url string, html string"
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["Text", "layout", "row", "host"], F.lit("old"))
    )
    assert (
        SiteStyleTree(conflicting_df).main_texts().collect()
        == [(None, "<p>new", "new", "old", "old", "old")] * count
    )
