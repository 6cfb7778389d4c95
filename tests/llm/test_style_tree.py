"""Tests for HTML parsing and main text extraction on synthetic sites with known articles."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.dom import parse_page
from starmart.llm.queries import main_texts, read_table
from starmart.llm.style_tree import PruningConfig, extract_main_text
from starmart.session import create_literal_df
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import collect_tuples

ENTROPY_ONLY_PRUNING = PruningConfig(markup_hints=False)


def collect_main_texts(
    spark, pages, pruning: PruningConfig = PruningConfig()
) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )
    return [
        text
        for *_, text in sorted(
            collect_tuples(extract_main_text(pages_df, pruning=pruning))
        )
    ]


def generate_article(seed: int) -> list[str]:
    return [generate_text(100 * seed + i, 25) for i in range(1 + seed % 4)]


def render_paragraphs(texts) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def render_non_semantic_page(texts, seed: int) -> str:
    """Render ``texts`` in a page template with no semantic tags or meaningful class names."""
    menu = "".join(f"<li>{word}" for word in generate_text(1, 8, "de").split())
    notice = f'<div class="x9">{generate_text(2, 40, "fr")}</div>' * (seed % 2)
    boxes = "".join(f"<div>{generate_text(box, 20, 'de')}</div>" for box in range(4))
    return (
        f'<body class="page-{seed}">{notice}<div><ul>{menu}</ul></div><div><div>{render_paragraphs(texts)}'
        f'<div class="x1">{generate_text(seed % 2, 9, "fr")}</div></div><div>{boxes}<div>visitor {seed}</div></div></div>'
        f"<div>{generate_text(4, 30, 'fr')}</div>"
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x41;&copy;<p>e<br>f",
            ["a bc d &lt; A©", "e", "f"],
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p><p>'</script ><!-- <p>c --><?x?>1 < 2",
            ["1 < 2"],
        ),
        ("<div title='a>b' x=\"<p>\">a</span></div></div>b", ["a", "b"]),
        (
            "a<span hidden><span>x</span>y</span>b<svg/>c<button>z</button><div style='display: none'>w</div>",
            ["abc"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<a href=", ["a", "b", "c", "d"]),
        ("a&#" + "9" * 5000 + ";<script>never closed", ["a�"]),
    ],
    ids=["text", "invisible", "attributes", "hidden", "unclosed", "endless"],
)
def test_parses_visible_text_into_blocks(html, texts):
    assert [block.text for block in parse_page(html)[1]] == texts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;!-a",
                "<p",
                "<div>",
                "</div>",
                "<li>",
                "<main>",
                "</a>",
                "hidden",
            ]
        )
    )
)
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    elements, blocks = parse_page("".join(fragments))
    assert all(element.parent < index for index, element in enumerate(elements))
    assert all(
        block.element < len(elements) and block.text == block.text.strip() != ""
        for block in blocks
    )


def test_entropy_only_pruning_removes_boilerplate(spark, either_join):
    articles = [
        generate_article(seed if seed % 3 else 0) + ["A line that every article has."]
        for seed in range(45)
    ]
    pages = [
        (f"https://a.example/{seed}", render_non_semantic_page(texts, seed))
        for seed, texts in enumerate(articles)
    ]
    assert collect_main_texts(spark, pages, ENTROPY_ONLY_PRUNING) == [
        "\n".join(texts) for texts in articles
    ]


def test_detects_boilerplate_per_host(spark):
    shared_text = generate_text(7, 20)
    pages = [
        (
            f"http://A.example:80/{n}",
            f"<div>{generate_text(n + 10, 30)}</div><div>{shared_text}</div>",
        )
        for n in range(4)
    ]
    other_host_pages = [
        ("http://b.example/", pages[0][1]),
        (None, pages[1][1]),
        (None, pages[2][1]),
    ]
    has_shared_text = [
        shared_text in text
        for text in collect_main_texts(
            spark, pages + other_host_pages, ENTROPY_ONLY_PRUNING
        )
    ]
    assert has_shared_text == [False] * 4 + [True] * 3


def test_markup_hints_remove_comments_and_boilerplate_from_single_page(spark):
    body = generate_article(3)
    html = (
        f'<form><header><h1>Site</h1></header><div class="wrap sidebar-left"><main><article class="tag-cookies">'
        f"<header><h1>Title</h1></header>{render_paragraphs(body)}<ul><li>point</ul><div class='ad-slot'>buy</div>"
        f'<footer>by someone</footer></article><section id="comments"><article>{render_paragraphs(generate_article(7) * 5)}</article>'
        f"</section></main><aside>{generate_text(1, 90)}</aside></div><div>{generate_text(2, 30)}</div></form>"
    )
    assert collect_main_texts(spark, [("https://a.example/", html)]) == [
        "\n".join(["Title", *body, "point"])
    ]


def test_removes_unlabeled_comments_and_keeps_article_text_after_ad(spark):
    def render_page(seed: int) -> str:
        comments = "".join(
            f"<div><b>name</b><p>{generate_text(seed * 9 + n, 12, 'de')}</div>"
            for n in range(seed % 3)
        )
        sections = (
            f'<div class="b">{render_paragraphs(generate_article(section_seed))}</div>'
            for section_seed in (seed, seed + 50)
        )
        return f"<div><h1>Title {seed}</h1>{'<div>Buy now</div>'.join(sections)}<div>{comments}</div></div>"

    expected = [
        "\n".join(
            [f"Title {seed}", *generate_article(seed), *generate_article(seed + 50)]
        )
        for seed in range(12)
    ]
    assert (
        collect_main_texts(
            spark, [("https://a.example/", render_page(seed)) for seed in range(12)]
        )
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "words"),
    [
        ("<section><div>{}</div></section><section><p>{}</p></section>", 400),
        ("<div class=body>{}</div><div class=conclusion>{}</div>", 60),
    ],
    ids=["uneven sections", "short conclusion"],
)
def test_article_element_keeps_last_section_and_drops_boilerplate(spark, markup, words):
    # The article texts, ads and reader comments are synthetic.
    def render_page(seed: int, boilerplate: str) -> str:
        body = f"{markup.format(*articles[seed])}{boilerplate}<div class=ad>{generate_text(seed + 20, 12, 'fr')}</div>"
        return f"<main><article>{body}</article><div><article>{generate_text(seed + 40, 12, 'de')}</article></div></main>"

    articles = [
        (generate_text(seed, 500), generate_text(seed + 100, words))
        for seed in range(7)
    ]
    site_pages = [
        ("https://a.example/", render_page(seed, "<div>Thanks for reading</div>"))
        for seed in range(6)
    ]
    assert collect_main_texts(
        spark, [*site_pages, ("https://b.example/", render_page(6, ""))]
    ) == ["\n".join(texts) for texts in articles]


def test_handles_edge_case_pages_and_host_with_only_duplicates(spark):
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain text": "plain text",
        f"<p>{LONG_TEXT}": LONG_TEXT,
        "<div>" * 5000 + "deep": "deep",
        "<div>tie</div><div>tie</div>": "tie\ntie",
    }
    pages = [(f"https://site{i}.example", html) for i, html in enumerate(expected)]
    duplicate_pages = [
        ("https://a.example/", "<nav>menu</nav><div><p>the same article</div>")
    ] * 30
    assert collect_main_texts(spark, pages + duplicate_pages) == [
        *expected.values(),
        *["the same article"] * 30,
    ]
    assert collect_main_texts(spark, []) == []


def test_job_extracts_article_from_each_page(spark, sample):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = sorted(collect_tuples(read_table(spark, sample, "pages")))
    expected = [
        (page_id, url, extract_article_text(html), len(extract_article_text(html)))
        for page_id, url, html in pages
    ]
    assert sorted(collect_tuples(main_texts(spark, sample))) == expected
