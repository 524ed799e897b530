"""Tests for main text extraction. The HTML pages are synthetic, and some are intentionally malformed."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventspans.llm import queries
from eventspans.llm.html_tree import parse_html, extract_visible_text
from eventspans.llm.main_text import extract_main_text, score_containers
from tests.llm.support import column, documents, get_physical_plan, read_sample_rows

FIRST_PARAGRAPH = (
    "The harbour froze early that year, and the ferries, old as they were, stayed in."
)
SECOND_PARAGRAPH = (
    "By March, with the ice gone, the town had almost forgotten how quiet it had been."
)
BOILERPLATE_TEXT = (
    "This is long, wordy, full of commas, and, for all that, no part of the article at all. "
    * 4
)
ARTICLE_HTML = f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Ice\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")
COMMENTS_HTML = f"<div id=comments>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long, long title</a>" * 12
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</aside>",
    "names": f"<div id=header>Site</div><div class=post>{ARTICLE_HTML}</div><div class='sideBar widget'><p>{BOILERPLATE_TEXT}</div>",
    "unnamed boxes": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
    "long comments": f"<main>{ARTICLE_HTML}<section id=comments>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 9}</section></main>",
    "advert inside": f"<article><h1>Ice</h1><p>{FIRST_PARAGRAPH}<div class=ad-slot>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}{LINKS_HTML}</article>",
    "form and notice": f"<div class=cookie-bar>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}<form><label>{BOILERPLATE_TEXT}</label></form></div>",
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}<p style='display: none'>{BOILERPLATE_TEXT}</div>",
    "split": f"<div><h1>Ice</h1><div><p>{FIRST_PARAGRAPH}</div><div class=promo>{BOILERPLATE_TEXT}</div><div><p>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"<article><header><h1>Ice</h1>By us</header><section><p>{FIRST_PARAGRAPH}</section><div><div>{SECOND_PARAGRAPH}</article>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><b>Ice</b><br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
    "page in a form": f"<body class=comments-open><form><nav>{LINKS_HTML}</nav><div class=has-sidebar>{ARTICLE_HTML}</div></form>",
    "scripts": f"<script>a='</p><p>{BOILERPLATE_TEXT}'</script><!-- <p>{BOILERPLATE_TEXT} --><div title='a>b'>{ARTICLE_HTML}<style>p{{}}</style>",
    "no container": ARTICLE_HTML,
    "suspect wrapper": f"<div class=content-sidebar-wrap><article>{H2_ARTICLE_HTML}</article></div><div>Imprint</div>",
    "form without a main heading": f"<form><div class=content>{H2_ARTICLE_HTML}</div><div class=sidebar><p>{BOILERPLATE_TEXT}</div></form>",
    "two suspect wrappers": f"<form><div class=sidebar-wrap><div class=content>{H2_ARTICLE_HTML}</div></div></form>",
    "suspect and longer comments": f"<div class='layout sidebar-right'><article>{ARTICLE_HTML}</article></div>{COMMENTS_HTML}",
    "suspect without landmarks": f"<div class='layout sidebar-right'><div>{H2_ARTICLE_HTML}</div></div>{COMMENTS_HTML}",
    "state in a class": f"<h1>Ice</h1><article class='post comments-open'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
    "subject ids": f"<article><h1>Ice</h1><section id=social-impact><p>{FIRST_PARAGRAPH}</section><p id=related-work>{SECOND_PARAGRAPH}",
    "side box in main": f"<main><div>{ARTICLE_HTML}</div><div><p>Open daily, from nine to five.</div></main>",
    "named boxes of prose": f"<div>{ARTICLE_HTML}<div class=newsletter-box><p>{BOILERPLATE_TEXT}</div><div id=user-comments><p>{BOILERPLATE_TEXT}",
}


@pytest.fixture(scope="module")
def extract(spark):
    return lambda pages: column(
        extract_main_text(documents(spark, pages), "text"), "article.text"
    )


def test_extracts_article_from_all_layouts(extract):
    assert dict(zip(LAYOUTS, extract(list(LAYOUTS.values())))) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


def test_decodes_entities_once_and_collapses_whitespace(extract):
    page = "<p> a&amp;lt;b \n\t&nbsp;c<i>d</i> &#233;&#x1F600; 1 < 2 </p><p> </p><ul><li>e<li><a name=f>f</a></ul>"
    assert extract([page]) == ["a&lt;b cd é😀 1 < 2\ne\nf"]


def test_excludes_form_control_options_within_paragraphs(extract):
    options_html = "<optgroup label=Order><option>Newest<option>Oldest"
    pages = [
        f"<article><p>{FIRST_PARAGRAPH}<{tag}>{options_html}</{tag}><p>{SECOND_PARAGRAPH}</article>"
        for tag in ("select", "datalist")
    ]
    assert extract(pages) == [f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"] * 2


def test_media_and_metadata_do_not_split_a_paragraph(extract):
    inline_elements = [
        "<picture><source srcset=a><img src=b></picture>",
        "<video><track>No video</video>",
        "<meta itemprop=a>",
    ]
    assert (
        extract(
            [
                f"<p>{FIRST_PARAGRAPH} {element} {SECOND_PARAGRAPH}</p>"
                for element in inline_elements
            ]
        )
        == [f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 3
    )


def test_pages_without_article_yield_empty_text(extract):
    pages = [
        None,
        "",
        "<",
        "<p",
        "<!--",
        "<script>x",
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        LINKS_HTML,
        f"<p class=ad>{FIRST_PARAGRAPH}",
    ]
    assert extract(pages) == ["", "", "<", "", "", "", "", "", ""]


def test_parses_large_deeply_nested_and_adversarial_pages_without_truncation(extract):
    pages = [
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        "<div>" * 50_000 + FIRST_PARAGRAPH + "</span>" * 50_000,
        "<p>" + "<b>" * 50_000 + FIRST_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}" + '<a b="' * 50_001,
        "<p>&#" + "9" * 5000 + ";",
    ]
    assert extract(pages) == [
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "�",
    ]


def test_score_tie_selects_first_container(extract):
    template = "<div>x<article><p>{}</article></div>"
    assert extract([template.format("a" * 90) + template.format("b" * 90)]) == [
        "a" * 90
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&#;",
                "<p>",
                "</p>",
                "<b>",
                "<li>",
                "<td>",
                "<svg>",
                "</svg>",
                "<!--",
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert "  " not in extract_visible_text(parse_html("".join(fragments)))


def test_container_scores_match_recursive_reference():
    rng, expected = Random(1), {}

    def build_container(
        container_id: str, depth: int
    ) -> tuple[str, list[tuple[float, int]], int, int]:
        """Return a random container's markup, (score, depth) per paragraph, text length and link text length."""
        markup, paragraphs, text_len, link_len = "", [], 0, 0
        for i in range(rng.randint(1, 3)):
            if depth and rng.random() < 0.8:
                child, child_paragraphs, child_len, child_link_len = build_container(
                    f"{container_id}{i}", depth - 1
                )
                paragraphs += [(score, level + 1) for score, level in child_paragraphs]
            else:
                text = "".join(rng.choices("abcdefghi,", k=rng.randint(1, 400)))
                link = "x" * rng.randrange(40)
                child = f"<p>{text}<a href=x>{link}</a></p>"
                child_len = len(text + link)
                child_link_len = len(link)
                paragraphs.append(
                    (
                        min(child_len / 25, 1) ** 2
                        + min(child_len / 100, 3)
                        + text.count(","),
                        0,
                    )
                )
            markup = markup + child
            text_len = text_len + child_len
            link_len = link_len + child_link_len
        total_score = sum(
            score / [1, 2, 6, 9, 12][level] for score, level in paragraphs if level < 5
        )
        expected[container_id] = total_score * (1 - link_len / text_len)
        return f"<div id={container_id}>{markup}</div>", paragraphs, text_len, link_len

    page = parse_html("".join(build_container(str(i), 7)[0] for i in range(9)))
    scores = score_containers(page)
    actual = {
        element.attributes["id"]: scores.get(element, 0)
        for element in page.elements
        if element.tag == "div"
    }
    assert actual == pytest.approx(expected)


def test_sample_page_extraction_does_not_require_article_tag(extract, sample_dir):
    pages = [page["html"] for page in read_sample_rows(sample_dir, "pages")]
    assert extract([page.replace("article>", "div>") for page in pages]) == extract(
        pages
    )


def test_page_texts_extracts_article_blocks_without_shuffle(spark, sample_dir):
    expected = {}
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    result = queries.page_texts(spark, sample_dir)
    assert {row.page_id: row[1:] for row in result.collect()} == expected
    assert "Exchange" not in get_physical_plan(result)
