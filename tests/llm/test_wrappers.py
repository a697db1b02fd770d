"""Test main-text extraction on synthetic sites, malformed markup and the sample pages."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.dom import TEXT, Node, parse_page
from ordermill.llm.queries import extract_articles
from ordermill.llm.wrappers import Slot, Wrapper, align, extract_main_text
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    PAGES,
    generate_text,
    create_df,
    read_sample_rows,
    with_conflicting_columns,
)


def extract_main_texts(*pages):
    trees = [parse_page(page) for page in pages]
    return list(map(Wrapper(trees).main_text, trees))


def generate_paragraphs(number):
    return [generate_text(10 * number + index, 12) for index in range(1 + number % 4)]


def unmarked_page(number):
    """Build a page without semantic markup. Every third page has an extra banner at the top."""
    banner = "<div>Sale ends today</div>" * (number % 3 == 0)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in generate_paragraphs(number))
    links = f'<div><a href="/a">{generate_text(number, 2)}</a> | <a href="/b">{generate_text(-number, 2)}</a></div>'
    return f"<body>{banner}<div>The Daily Tent</div>{links}<div>{body}</div><div>{generate_text(0, 200, 'bb')}</div></body>"


def test_detecting_unmarked_template_requires_multiple_pages():
    assert extract_main_texts(*map(unmarked_page, range(9))) == [
        "\n\n".join(generate_paragraphs(number)) for number in range(9)
    ]
    assert "The Daily Tent" in extract_main_texts(unmarked_page(1))[0]


def test_removes_constant_blocks_from_article_but_keeps_shared_prose():
    make_page = '<article><h1>{}</h1><div class="x">Print this</div><p>Same line</p><p>{}</p></article>'.format
    assert extract_main_texts(make_page("A", "one"), make_page("B", "two")) == [
        "A\n\nSame line\n\none",
        "B\n\nSame line\n\ntwo",
    ]


def test_duplicate_pages_are_not_treated_as_template():
    assert extract_main_texts(*["<div><p>Only text</p></div>"] * 5) == ["Only text"] * 5


def test_removes_boilerplate_that_varies_between_pages():
    def make_page(number):
        boilerplate = generate_text(number, 50, "bb")
        return f"""<body class="has-sidebar"><form><header>{boilerplate}</header><div id="cookie-notice">{boilerplate}</div>
            <main><div><h1>Title {number}</h1><div class="story"><p>{generate_text(number)}<span class="ad">{boilerplate}</span></div>
            <div>{generate_text(number, 3, "cc")}<form>{boilerplate}</form></div></div><p hidden>{boilerplate}</p>
            <section id="comments"><article><p>{boilerplate}</article></section></main><aside>{boilerplate}</aside></form>"""

    expected = [
        f"Title {number}\n\n{generate_text(number)}\n\n{generate_text(number, 3, 'cc')}"
        for number in range(3)
    ]
    assert extract_main_texts(*map(make_page, range(3))) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F642; &amp;lt;", "a&b <i> é🙂 &lt;"),
        ("<p> one\n\ttwo<br>three </p><p>fo<b>ur", "one two three\n\nfour"),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><title>no</title><p>yes',
            "yes",
        ),
        (
            "<article>loose<ul><li>a<li>b</ul>end<table><tr><td>c<td>d<tr><td>e</table>",
            "loose a b end c d e",
        ),
        ("</div></p><![odd]><p>text</span>", "text"),
        ("no markup", "no markup"),
        (f"<p>a&#{'9' * 5000};", "a\ufffd"),
    ],
    ids=range(7),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_texts(page) == [
        text.replace(" ", "\n\n") if "loose" in page else text
    ]


def test_preserves_all_text_in_very_deep_and_very_wide_pages():
    deep_page = (
        "<article>"
        + "".join(f"<div>{n}" for n in range(3000))
        + "".join(f"</div>{n}" for n in range(3000, 6000))
    )
    wide_page = "<article>" + "".join(
        f"<h2>{n}</h2><p>{n + 1}</p>" for n in range(0, 6000, 2)
    )
    expected = "\n\n".join(map(str, range(6000)))
    assert extract_main_texts(deep_page) == [expected]
    assert extract_main_texts(wide_page, wide_page + "<p>more") == [
        expected,
        f"{expected}\n\nmore",
    ]


@pytest.mark.parametrize("sections", [(10, 2), (10, 5), (700, 5, 40)])
def test_removes_shared_boilerplate_from_wide_pages_of_unequal_length(sections):
    boilerplate = "".join(f"<div>Box {n}</div>" for n in range(20))
    articles = [
        [(f"Title {page}.{n}", f"Text {page}.{n}") for n in range(count)]
        for page, count in enumerate(sections)
    ]
    pages = [
        boilerplate
        + "".join(f"<h2>{title}</h2><p>{text}</p>" for title, text in article)
        for article in articles
    ]
    assert extract_main_texts(*pages) == [
        "\n\n".join(map("\n\n".join, article)) for article in articles
    ]


@pytest.mark.parametrize("width", [2, 6, 70])
def test_alignment_score_matches_dynamic_programming_reference(width):
    rng = random.Random(width)

    def make_random_tree(depth):
        tag = rng.choice(["div", "h2", "section"])
        if depth:
            return Node(
                tag,
                tag,
                [
                    make_random_tree(rng.randrange(depth))
                    for _ in range(rng.randrange(4))
                ],
            )
        return Node(tag, tag, [Node(TEXT, TEXT, text=rng.choice("abc"))])

    def to_slot(node):
        return Slot(
            node.tag,
            node.label,
            list(map(to_slot, node.children)),
            {0: {node.text}} if node.text else {},
        )

    def compute_best_score(left_nodes, right_nodes):
        row = [0] * (len(right_nodes) + 1)
        for left in left_nodes:
            prev_row, row = row, [0]
            for j, right in enumerate(right_nodes):
                same_text = left.tag == TEXT and left.text == right.text
                score = (
                    1 + same_text + compute_best_score(left.children, right.children)
                    if left.label == right.label
                    else 0
                )
                row.append(max(row[j], prev_row[j + 1], prev_row[j] + score))
        return row[-1]

    for _ in range(20):
        left_nodes, right_nodes = (
            [make_random_tree(rng.randrange(3)) for _ in range(rng.randint(0, width))]
            for _ in range(2)
        )
        assert align(list(map(to_slot, left_nodes)), [[node] for node in right_nodes])[
            0
        ] == compute_best_score(left_nodes, right_nodes)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <a> <article> <svg> < > <! &# x y".split()
            )
        ),
        max_size=4,
    )
)
def test_extraction_never_raises_on_arbitrary_markup(pages):
    assert len(extract_main_texts(*map("".join, pages))) == len(pages)


def test_detects_template_in_every_panel_of_large_host_and_handles_edge_cases(spark):
    site_rows = [
        (number, f"http://Big.example/{number}", unmarked_page(number))
        for number in range(1, 300, 3)
    ]
    long_text = generate_text(1, 100_000)
    edge_cases = {
        (None, None, None): "",
        (0, "x", ""): "",
        (-1, "http://a.example", f"<p>{long_text}"): long_text,
    }
    expected_texts = {
        row: "\n\n".join(generate_paragraphs(row[0])) for row in site_rows
    } | edge_cases
    rows = [*expected_texts, *edge_cases, site_rows[0]]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGES, rows))
    )
    assert_rows_equal(
        extracted_df,
        [(*row[:2], expected_texts[row], len(expected_texts[row])) for row in rows],
    )
    assert_rows_equal(extract_main_text(create_df(spark, PAGES, [])), [])


@pytest.mark.parametrize("panel_pages", [8, 32])
def test_rare_blocks_are_classified_using_all_pages_of_host(spark, panel_pages):
    def make_page(number):
        """Return a page row and its expected text. Two rare blocks are constant; a third varies, each value occurring twice."""
        author = f"Author {number // 100}"
        rare_blocks = {
            0: '<div class="x">Print this</div>',
            1: '<div class="y">Mail this</div>',
            2: f"<div>{author}</div>",
        }
        markup = f"<article><h1>Title {number}</h1>{rare_blocks.get(number % 50, '')}<p>{generate_text(number, 9)}</p></article>"
        expected_blocks = [
            f"Title {number}",
            *[author] * (number % 50 == 2),
            generate_text(number, 9),
        ]
        return (number, f"http://big.example/{number}", markup), "\n\n".join(
            expected_blocks
        )

    expected_texts = dict(map(make_page, range(400)))
    expected_texts[0, "http://alone.example", make_page(0)[0][2]] = (
        f"Title 0\n\nPrint this\n\n{generate_text(0, 9)}"
    )
    expected_texts |= {
        (n, "http://copies.example", "<div>Only text</div>"): "Only text"
        for n in range(100)
    }
    unmarked_ids = [n for n in range(400) if n % 3 or n % 99 == 0]
    expected_texts |= {
        (n, "http://unmarked.example", unmarked_page(n)): "\n\n".join(
            generate_paragraphs(n)
        )
        for n in unmarked_ids
    }
    extracted_df = extract_main_text(
        create_df(spark, PAGES, expected_texts), panel_pages
    )
    assert_rows_equal(
        extracted_df.drop("n_chars"),
        [(*row[:2], text) for row, text in expected_texts.items()],
    )


def test_removes_prose_shared_by_all_pages_of_host(spark):
    def make_page(number):
        """Return markup and expected text. The notice follows a varying number of sections; only pages 0-2 share a quote."""
        blocks = [
            ("h1", f"Title {number}"),
            *[("blockquote", "A saying")] * (number < 3),
        ]
        for index, paragraph in enumerate(generate_paragraphs(number)):
            blocks += [("h2", f"Part {number}.{index}"), ("p", paragraph)]
        markup = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        return f"<article>{markup}<p>All rights reserved</p></article>", "\n\n".join(
            text for _, text in blocks
        )

    pages, expected_texts = zip(*map(make_page, range(40)))
    assert extract_main_texts(*pages) == list(expected_texts)
    rows = [
        (number, "http://news.example", markup) for number, markup in enumerate(pages)
    ]
    assert_rows_equal(
        extract_main_text(create_df(spark, PAGES, rows)).select("page_id", "text"),
        list(enumerate(expected_texts)),
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, url, get_article_text(page))
        for page_id, url, page in read_sample_rows(sample, PAGES)
    ]
    assert_rows_equal(extract_articles(spark, sample).drop("n_chars"), expected)
