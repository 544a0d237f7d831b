"""Tests that main-text extraction recovers the exact article across page layouts.

All pages are synthetic test data.
"""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from tallyhouse.llm.jobs import page_texts
from tallyhouse.llm.main_text import extract_main_text, with_tag_paths
from tallyhouse.llm.markup import ParsedPage
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, random_words, join_words

PAGE_SCHEMA = "page_id long, html string"

# The last seven layouts have no tag or name that identifies a region's role.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><div role=dialog><p>{notice}</div><main>
        <article><header>{headline}<p>{note}</header>{body}</article>
        <section id=comments>{comments}</section></main><aside>{side}</aside>
        <form><p>{note}<input></form><footer>{note}</footer>""",
    "named": """<form id=page><div class="layout has-sidebar"><div class=topNav>{menu}</div>
        <p class=cookie-notice>{notice}<div class=post>{headline}<div class=ad_slot>{note}</div>
        <div class=text>{body}</div></div><div id=sidebar>{side}</div>
        <div class=comments>{comments}</div></div><div class=site-footer>{note}</div></form>""",
    "tagged": """<div class=menu>{menu}</div><div class="site site--with-sidebar">
        <article class="post tag-social category-ads">{headline}{body}</article>
        <div class=comments>{comments}</div><div class=sidebar>{side}</div></div>""",
    "wrapped": """<div class=content-sidebar-wrap><main>{headline}{body}</main>
        <aside>{side}</aside></div><div id=comments>{comments}{comments}{comments}</div>""",
    "entry header": """<div class=site-header><h1>Site</h1>{menu}</div><div>
        <div class=entry-header>{headline}<p>{note}</div><div class=entry-content>{body}</div></div>
        <div class=comments>{comments}</div>""",
    "main header": """<header><h1>Site</h1>{menu}</header>
        <main><header>{headline}</header><div>{body}</div></main><aside>{side}</aside>""",
    "inline adverts": """<nav>{menu}</nav><article>{headline}<p><span class=promo>{notice}</span>
        {body}</p><ins class=ad><b>{note}</b></ins> <span class=share>{note}</span></article>""",
    "microdata": """<article>{headline}<div itemprop=articleBody>{body}</div>
        <div itemprop=comment><p>{notice}<p>{note}</div></article>""",
    "comments inside": """<div>{menu}</div><article>{headline}{body}
        <section><h2>What you told us</h2>{comments}</section></article>""",
    "titled comments": """<article>{headline}{body}<section><div><h2>12 Kommentare</h2></div>
        <ol><li><p>{notice}<li><p>{note}</ol></section>
        <section><h2>Leave a reply</h2><p>{note}</section></article>""",
    "links inside": """<article>{headline}{body}<div><h3>Elsewhere</h3>{menu}</div></article>""",
    "scrambled": """<div class=q1>{menu}</div><div class=q2><p>{notice}</div><div class=q3>
        <div class=q4>{headline}{body}<div class=q5>{note}</div>{menu}</div>
        <div class=q6>{side}</div></div><div class=q7>{comments}</div><div class=q8>{note}</div>""",
    "bare": """<div>{menu}</div><div>{notice}</div><div>{side}</div><div>{headline}{body}</div>
        <div>{comments}</div><div>{note}</div>""",
    "nested": """<div><div>{menu}</div><div><div>{headline}<div><div>{body}</div></div></div>
        <div>{comments}</div></div><div>{side}</div></div><div>{note}</div>""",
    "table": """<table><tr><td>{notice}<tr><td>{menu}<td>{headline}{body}<td>{side}
        <tr><td>{comments}<tr><td>{note}</table>""",
}


def make_synthetic_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its article text. The comments may be longer than the article."""
    rng, article_lines = random.Random(seed), []

    def make_sentences(count: int, max_words: int = 14) -> str:
        word_lists = (
            random_words(rng.getrandbits(32), rng.randint(3, max_words))
            for _ in range(count)
        )
        return " ".join(f"{join_words(words)}." for words in word_lists)

    def emit_line(text: str) -> str:
        article_lines.append(text)
        return html.escape(text).replace(" ", rng.choice([" ", " \n\t", "&#32;"]))

    headline = emit_line(make_sentences(1).rstrip("."))
    builders = [
        lambda: f"<p>{emit_line(make_sentences(rng.randint(1, 6)))}",
        lambda: f"<p><em>{emit_line('Yes & <no>')}</em></p>",
        lambda: f"<h2>{emit_line(make_sentences(1, 4).rstrip('.'))}</h2>",
        lambda: f"<ul><li>{emit_line('one')}<li>{emit_line(make_sentences(1))}</ul>",
        lambda: f"<blockquote><p>{emit_line(make_sentences(2))}</blockquote>",
        lambda: f"<table><tr><th>{emit_line('Year')}<td>{emit_line('1999')}</table>",
    ]
    body = [
        build()
        for build in (
            builders[0],
            *rng.choices(builders, k=rng.randrange(12)),
            builders[0],
        )
    ]
    comments = (
        f"<div><b>reader</b><p>{make_sentences(3)}</div>"
        for _ in range(rng.randrange(12))
    )
    page = LAYOUTS[layout].format(
        headline=f"<h1>{headline}</h1>",
        body="".join(body),
        menu=f"<ul>{''.join(f'<li><a href=/{w}>{w}</a>' for w in random_words(seed, 8))}</ul>",
        notice=make_sentences(2),
        note=make_sentences(1),
        side=f"<h3>About</h3><p>{make_sentences(3)}<p>{make_sentences(1)}",
        comments="".join(comments),
    )
    return f"<title>{headline} | Site</title><body>{page}", "\n".join(article_lines)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(frame, layout):
    pages, articles = zip(*(make_synthetic_page(layout, seed) for seed in range(60)))
    actual = collect_by_id(
        extract_main_text(frame(PAGE_SCHEMA, *enumerate(pages))), "text"
    )
    assert actual == dict(enumerate(articles))


def test_keeps_content_with_boilerplate_like_classes_and_short_final_section(frame):
    line = "A sentence, with some marks. Another one follows it, too."
    expected = {
        f"<div class='post tag-social'><h2>Head</h2><p>{line}</div>": ["Head", line],
        f"<h1><span class=header>Head</span></h1><p>See <i class=related>this</i>. {line}": [
            "Head",
            f"See this. {line}",
        ],
        f"<p>{line}<pre><span class=comment># note</span></pre>": [line, "# note"],
        f"""<div><h1>Head</h1><div class=part>{f"<p>{line}" * 5}</div><div class=ad>Buy.</div>
            <div class=part><p>The end.</div></div>""": [
            "Head",
            *[line] * 5,
            "The end.",
        ],
    }
    actual = collect_by_id(
        extract_main_text(frame(PAGE_SCHEMA, *enumerate(expected))), "text"
    )
    assert actual == dict(enumerate(map("\n".join, expected.values())))


def test_keeps_sections_with_comment_like_titles_and_standalone_headings(frame):
    line = "A sentence, with some marks. Another one follows it, too."
    titles = ["Names", "Comments", "Loops"]
    sections = "".join(
        f"<section><h2>{title}</h2><p>{line}</section>" for title in titles
    )
    expected = {
        f"<article><h1>Head</h1><p>{line}{sections}</article>": [
            "Head",
            line,
            "Names",
            line,
            "Comments",
            line,
            "Loops",
            line,
        ],
        f"<article><h1>Head</h1><div><h2>Comment</h2><p>{line}</div>": [
            "Head",
            "Comment",
            line,
        ],
        f"<article><h1>Head</h1><p>{line}<h2>The end</h2></article>": [
            "Head",
            line,
            "The end",
        ],
        f"<article><h1>Head</h1><h2>Only this</h2></article><footer>{line}": [
            "Head",
            "Only this",
        ],
    }
    actual = collect_by_id(
        extract_main_text(frame(PAGE_SCHEMA, *enumerate(expected))), "text"
    )
    assert actual == dict(enumerate(map("\n".join, expected.values())))


def test_aggregates_blocks_by_tag_path_and_selects_by_ratio_without_headline(frame):
    page = """<div class=a><p>One, two, and three.<p>Four; five, <a href=x>six</a>.<h2>Seven</div>
              <div class=b><p>just some words<p>more words</div>"""
    pages_df = frame(PAGE_SCHEMA, (1, page))
    paths_df = with_tag_paths(pages_df).select(inline("paths")).filter("nodes > 0")
    assert rows(paths_df, "step", "nodes", "chars", "link_chars", "marks") == [
        ("h2", 1, 5, 0, 0),
        ("p", 2, 25, 0, 0),
        ("p", 2, 36, 3, 6),
    ]
    assert collect_by_id(extract_main_text(pages_df), "text") == {
        1: "One, two, and three.\nFour; five, six.\nSeven"
    }


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> <i>c<br>d<p>e", ["ab c", "d", "e"]),
        (
            "<p id='a>b'>&lt;p&gt; &amp;amp;&nbsp;&#x1F600;&copy</P>1 <2",
            ["<p> &amp; 😀©", "1 <2"],
        ),
        (
            '<script>x="</p>a"</script><style>b</STYLE >c<!-- <p>d -->e<?f?><![g]>',
            ["ce"],
        ),
        (
            "<div hidden>a</div><p style='display: none'>b<p>c<button>d</button><svg/>e",
            ["ce"],
        ),
        ("</div>a</b><div>b</span>c</div>d<a href='e", ["a", "bc", "d"]),
        (f"a&#{'9' * 5000};&#{'0' * 5000}98;<script>never closed", ["a�b"]),
    ],
    ids=["unclosed", "references", "scripts", "hidden", "stray", "long numbers"],
)
def test_parses_malformed_html(page, blocks):
    assert [block.text for block in ParsedPage(page).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a&", "<p", "<li>", "<td>", "</a", "<!--", "</title>"]
        )
    )
)
def test_parses_arbitrary_input(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in ParsedPage("".join(fragments)).blocks
    )


def test_handles_edge_case_pages_ties_and_column_conflicts(frame):
    long_lines = [f"Line {n}." for n in range(50_000)]
    expected = {
        None: "",
        "": "",
        "<nav>Home.</nav><footer>All rights reserved, really.</footer>": "",
        "<ul><li><a href=a>Only links.</a></ul>": "",
        "plain 😀": "plain 😀",
        "<div class=a><p>A.<p>B.</div><div class=b><p>C.<p>D.</div>": "A.\nB.\nC.\nD.",
        "<div>" * 20_000 + "Deep.": "Deep.",
        "<p>".join(long_lines): "\n".join(long_lines),
    }
    pages_df = frame(PAGE_SCHEMA, *[(None, page) for page in expected] * 2)
    input_df = pages_df.withColumns(
        dict.fromkeys(["text", "n_chars", "paths", "a.b"], lit("own"))
    )
    expected_rows = sorted(
        (None, text, len(text), "own", "own") for text in [*expected.values()] * 2
    )
    assert rows(extract_main_text(input_df)) == expected_rows
    assert extract_main_text(input_df.limit(0)).collect() == []


def test_sample_page_texts_match_article_elements(spark, larger_sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = pq.read_table(f"{larger_sample_dir}/pages.parquet").to_pylist()
    actual = collect_by_id(page_texts(spark, larger_sample_dir), "text")
    assert actual == {page["page_id"]: extract_article(page["html"]) for page in pages}
