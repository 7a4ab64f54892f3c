"""Tests for main-text extraction on synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm.extraction import extract_main_text
from monthwise.llm.markup import ParsedPage
from tests.llm.prose import generate_text
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <a <br> </br> <svg> < > = ' x &".split()


def extract_texts(frame, pages):
    pages_df = frame(
        PAGES_SCHEMA, *((page_id, *page) for page_id, page in enumerate(pages))
    )
    return [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]


def make_non_semantic_page(*paragraphs, visit=0):
    """Build a page whose markup does not distinguish boilerplate from content."""
    content = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f"<div data-visit={visit}><div>The Daily Example</div><div>Since last Tuesday</div></div>"
    return f"<body>{header}{content}<p>Printed on recycled pixels</p></body>"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;</p><p> </p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &am 1 < 2",
            ["<p> &amp; é😀 © &am 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>c -->a<?x?>b',
            ["ab"],
        ),
        (
            "<p title='a > b' class=x>one<P>two<ul><li>three<li>four</ul>five",
            ["one", "two", "three", "four", "five"],
        ),
        ("<b><p>a</b>b</p></i></div>c<a href=", ["ab", "c"]),
        (
            'a<svg/>b<svg><text>x</text></svg><p hidden>x<p style="display: none">x</p>c<script>x',
            ["ab", "c"],
        ),
        ("<svg><title/><style /></svg><p>story", ["story"]),
        pytest.param(
            f"&#{'9' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000};",
            ["\ufffd A \ufffd"],
            id="long numbers",
        ),
    ],
)
def test_parses_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in ParsedPage(html).blocks] == blocks


def test_parses_title_with_attributes():
    assert ParsedPage('<title data-managed="true">A &amp;\n B</title>').title == "A & B"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_subtrees_are_well_nested_for_arbitrary_markup(fragments):
    page = ParsedPage("".join(fragments))
    for tree in page.subtrees:
        assert 0 <= tree.first < tree.stop <= len(page.blocks)
        assert (
            not tree.parent
            or tree.parent.first <= tree.first
            and tree.stop <= tree.parent.stop
        )


def test_detects_unmarked_boilerplate_by_per_host_frequency(frame, either_join):
    same_host_pages = [
        (
            f"http://Daily.example/{n}",
            make_non_semantic_page(generate_text(n), generate_text(-n - 1), visit=n),
        )
        for n in range(70)
    ]
    other_host_page = (
        "http://other.example/",
        make_non_semantic_page(generate_text(99)),
    )
    assert extract_texts(frame, [*same_host_pages, other_host_page]) == [
        *(f"{generate_text(n)}\n{generate_text(-n - 1)}" for n in range(70)),
        f"The Daily Example\nSince last Tuesday\n{generate_text(99)}\nPrinted on recycled pixels",
    ]


def test_keeps_duplicate_articles_and_shared_paragraphs_but_removes_shared_container(
    frame,
):
    def make_page(visit, n):
        content = f"<h1>Title {n}</h1><div><p>{generate_text(n)}<p>A line in every story</div>"
        return (
            "http://a.example",
            f"<div class=ad>Offer {visit}</div><article>{content}<div>Tell a friend</div>",
        )

    article_ids = [0] * 12 + [1, 2, 3]
    expected = [
        f"Title {n}\n{generate_text(n)}\nA line in every story" for n in article_ids
    ]
    assert (
        extract_texts(frame, map(make_page, range(len(article_ids)), article_ids))
        == expected
    )


def test_removes_paragraph_only_if_in_nearly_all_host_articles(frame):
    articles = [
        [generate_text(n), *["A much-quoted line"] * (n % 3 > 0)] for n in range(15)
    ]
    pages = [
        (
            "http://a.example",
            f"<article><h2>News</h2><p>{'<p>'.join(paragraphs)}<p>Follow us",
        )
        for paragraphs in articles
    ]
    assert extract_texts(frame, pages) == [
        "\n".join(["News", *paragraphs]) for paragraphs in articles
    ]


def test_removes_boilerplate_longer_than_article(frame):
    notice = f"<div><p>{generate_text(0, 300)}</div>"
    pages = [
        ("http://a.example", f"<title>{n}</title>{notice}<div><p>Story {n}</div>")
        for n in range(5)
    ]
    assert extract_texts(frame, pages) == [f"Story {n}" for n in range(5)]


def test_detects_boilerplate_from_markup_when_nothing_repeats(frame):
    boilerplate = """<header>Site</header><nav>Home</nav><div id="cookieNotice">Cookies</div><aside>More</aside>
        <form>Search<button>Go</button></form><ul><li><a href=/>Start</a><li><a href=/n>News</a></ul>"""
    footer = '<section class="user-comments"><article>First!</article></section><footer>Bye</footer>'
    content = '<p>One<span class="ad">Buy</span> line</p><div class="share-bar">Share</div><ul><li>Item</ul>'
    pages = [
        f"{boilerplate}<article><header><h1>Head</h1></header>{content}</article><div>Stray</div>{footer}",
        f"<body class=has-sidebar>{boilerplate}<h1>Head</h1><div>{content}</div>{footer}",
        f"<form><div class=with-sidebar>{boilerplate}<main><h1>Head</h1>{content}</main>{footer}</div></form>",
        f"<title>Head, Site</title>{boilerplate}<div class=post-header><h1>Head</h1></div><div class=x3ad9>{content}</div>",
    ]
    assert (
        extract_texts(
            frame, [(f"http://site{n}", page) for n, page in enumerate(pages)]
        )
        == ["Head\nOne line\nItem"] * 4
    )


@pytest.mark.parametrize(
    "layout",
    [
        "{menu}<div class=k1><h1>{0}</h1><p>{1}<ul><li>{2}</ul><blockquote><p>{3}</blockquote></div>{advert}{comments}",
        "{menu}<div><h1>{0}</h1><div class=k1><p>{1}<p>{2}</div>{advert}<div class=k1>{3}</div></div>{comments}",
        "<table><tr><td>{menu}<td><h1>{0}</h1>{1}<br><br>{2}<br><br>{3}<td>{advert}<tr><td>{comments}</table>",
        "{menu}<main><h1>{0}</h1><section><p>{1}</section><section><h2>{2}</h2><p>{3}</section>{comments}</main>",
        "<h1>{0}</h1><article><p>{1}<p>{2}<p>{3}<article>{comments}</article></article><article>{advert}</article>",
    ],
    ids=["one box", "split by an advert", "table", "sections", "nested articles"],
)
def test_removes_page_specific_content_outside_article(frame, layout):
    def make_page(n):
        menu = f"<div><a href=/>Home</a> | <a href=/{n}>{generate_text(n, 4)}</a></div>"
        advert = f"<div class=k7>{generate_text(n + 100, 12)}</div>"
        comments = "".join(
            f"<div class=k3><b>reader</b><p>{generate_text(n + k, 50)}</div>"
            for k in range(200, 700, 100)
        )
        return "http://a.example", layout.format(
            *make_article(n),
            menu=menu,
            advert=advert,
            comments=f"<div>{comments}</div>",
        )

    def make_article(n):
        return [
            generate_text(10 * max(n, 5) + k, n_words)
            for k, n_words in enumerate([4, 40, 10, 30])
        ]

    assert extract_texts(frame, map(make_page, range(10))) == [
        "\n".join(make_article(n)) for n in range(10)
    ]


def test_edge_case_rows(frame):
    long_text = "\n".join(generate_text(n, 20) for n in range(8_000))
    edge_cases = [
        (1, None, None),
        (2, "u", ""),
        (None, None, "plain"),
        (4, "u", "<p>twice"),
        (4, "u", "<p>twice"),
    ]
    edge_cases += [
        (5, "v", "<article><p>" + long_text.replace("\n", "<p>")),
        (6, "w", "<div>" * 5_000 + "deep"),
    ]
    schema = f"{PAGES_SCHEMA}, text int, site int, shares int"
    result = extract_main_text(frame(schema, *((*row, 0, 0, 0) for row in edge_cases)))
    expected = [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (4, "twice"),
        (4, "twice"),
        (5, long_text),
        (6, "deep"),
    ]
    assert rows(result, "page_id", "text") == expected
    assert extract_main_text(frame(schema)).count() == 0
