"""Tests for main-text extraction, using synthetic pages in several layouts."""

import html
import random
import re
from itertools import accumulate, combinations

import pytest

from firmfold.llm import queries
from firmfold.llm.html_extraction import (
    PRIOR_WEIGHTS,
    find_best_region,
    extract_text,
    fit_weights,
    extract_token_features,
    score_tokens,
)
from firmfold.llm.html_tokens import Page
from tests.llm.corpus import make_pages, prose
from tests.support import get_data_dir, frame, collect_sorted_rows, read_table_rows

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(8)) + "</ul>"
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{first}"
        "<aside>{noise}</aside>{second}<footer>{noise}</footer></article>"
        "<section><article><p>{chat}</article></section></main>"
    ),
    "named": (
        '<div class="page has-sidebar"><div id="header">{noise}{menu}</div><div class="cookieBar"><p>{noise}</div>'
        '<div class="post"><h1>{title}</h1>{first}<div class="ad-slot">{noise}</div>{second}<form><p>{noise}</form>'
        '</div><div id="comments"><p>{chat}<p>{chat}<p>{chat}<p>{chat}</div></div>'
    ),
    "nameless": (
        '<div class="a">{menu}</div><div class="b">{noise}</div><div class="c"><h1>{title}</h1>'
        '<div class="d">{first}</div><div class="d">{second}</div></div>'
        '<div class="e"><div><b>Ann</b><p>{chat}</div></div><div>{noise}</div>'
    ),
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{second}<td>{menu}<tr><td>{noise}</table></form>",
}


def make_synthetic_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title, intro, heading, conclusion = (
        prose(seed * 10 + n, size) for n, size in enumerate([3, 60, 2, 45])
    )
    first_section = f'<p>{intro} <a href="/x">linked</a>, <em>too</em>.</p><h2>{heading}</h2><ul><li>One<li>Two</ul>'
    body = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        first=first_section,
        second=f"<p>{conclusion}<p>End.</p>",
        noise=prose(-seed, 12),
        chat=prose(seed + 7, 40),
    )
    main_text = (
        f"{title}\n{intro} linked, too.\n{heading}\nOne\nTwo\n{conclusion}\nEnd."
    )
    return f"<html><head><title>{title}</title></head><body>{body}", main_text


def extract_texts(spark, markups: list, weights=None) -> list[str]:
    pages_df = make_pages(
        spark, [(page_id, None, markup) for page_id, markup in enumerate(markups)]
    )
    rows = collect_sorted_rows(
        extract_text(pages_df, weights), "page_id", "text", "n_chars"
    )
    assert all(len(text) == n_chars for _, text, n_chars in rows)
    return [text for _, text, _ in rows]


def test_find_best_region_returns_maximum_sum_subarray():
    rng = random.Random(0)
    for size in [*range(25)] * 10:
        scores = [rng.randrange(-5, 5) for _ in range(size)]
        max_sum = max(
            sum(scores[start:end])
            for end in range(size + 1)
            for start in range(end + 1)
        )
        assert sum(scores[position] for position in find_best_region(scores)) == max_sum
    assert find_best_region([0, 2, 0, -2, 2]) == range(1, 2)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_words_score_positive_tags_score_negative_and_selected_region_is_optimal(
    layout,
):
    page = Page(make_synthetic_page(layout, 1)[0])
    scores = score_tokens(page, PRIOR_WEIGHTS)
    assert [(score < 0, score > 0) for score in scores] == [
        (token.tag > "", token.n_words > 0) for token in page.tokens
    ]
    max_sum = max(
        end_sum - start_sum
        for start_sum, end_sum in combinations(accumulate(scores, initial=0), 2)
    )
    assert sum(
        scores[position] for position in find_best_region(scores)
    ) == pytest.approx(max_sum)


def test_features_do_not_leak_article_tag():
    for markup in (
        row["html"] for row in read_table_rows(get_data_dir("sf0.001"), "pages")
    ):
        assert extract_token_features(Page(markup)) == extract_token_features(
            Page(markup.replace("article>", "div>"))
        )


def test_keeps_content_with_misleading_class_names_and_removes_unmarked_boilerplate(
    spark,
):
    title = "A title"
    a = prose(1, 90)
    b = prose(2, 70)
    c = prose(3, 12)
    comment_text = prose(4, 40)
    links = (
        "<ul>"
        + "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(12))
        + "</ul>"
    )
    paragraphs = f"<p>{a}</p><p>{b}</p>"
    comment = f"<div><b>Ann</b> wrote:<p>{comment_text}</p></div>"
    main_lines = [title, a, b]
    cases = {
        f'<article><h1>{title}</h1><p>{b}</p><section id="related-work"><h2>Related work</h2><p>{a}</p></section>'
        f'<section id="discussion"><p>{c}</p></section></article>': [
            title,
            b,
            "Related work",
            a,
            c,
        ],
        f'<h1>{title}</h1><article class="post comments-open">{paragraphs}</article>': main_lines,
        f'<h1>{title}</h1><div class="comments">{paragraphs}</div>': main_lines,
        f'<div class="layout sidebar-left"><article><h2>{title}</h2>{paragraphs}</article></div><div>{c}</div>': main_lines,
        f"<main><h1>{title}</h1>{paragraphs}{links}{comment}</main>": main_lines,
        f"<main><h1>{title}</h1>{paragraphs}{links}<div><p>{comment_text}</p></div></main>": main_lines,
        f"<main>{links}<h1>{title}</h1>{links}{paragraphs}{comment}</main>": main_lines,
        f'<article><h1>{title}</h1>{paragraphs}<div id="comments"><h3>Comments</h3><p>{comment_text}</div></article>': main_lines,
        f"<article><h1>{title}</h1>{paragraphs}<div><p>{comment_text}</p></div></article>": [
            *main_lines,
            comment_text,
        ],
        f"<article><h1>{title}</h1>{paragraphs}<table><tr><td>1<td>2</table></article>": [
            *main_lines,
            "1",
            "2",
        ],
        f"<main><h1>{title}</h1><div><p>{a}</div><div><p>End.</div>{comment}</main>": [
            title,
            a,
            "End.",
        ],
        f"<div><h1>Site</h1>{links}<article><h2>{title}</h2>{paragraphs}</article><p>{c}</p></div>": main_lines,
    }
    fitted_weights = fit_weights(queries.read_pages(spark, get_data_dir("sf0.01")))
    for weights in (PRIOR_WEIGHTS, fitted_weights):
        assert [
            text.split("\n") for text in extract_texts(spark, list(cases), weights)
        ] == list(cases.values())


def test_handles_malformed_and_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        "<p> \n</p><nav>only a menu</nav>": "",
        "no  markup, 1 < 2": "no markup, 1 < 2",
        "<p>caf&eacute;&nbsp; &lt;b&gt; &#x1D11E;\t&amp;amp; un<b>brok</b>en": "café <b> 𝄞 &amp; unbroken",
        '<P title="a>b">one<SCRIPT>"</p><p>no"</SCRIPT><!-- <p>no --> two': "one two",
        "one<style>p{}</style><br>two</b></div><script>never closed <p>no": "one\ntwo",
        f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \N{REPLACEMENT CHARACTER}",
        "<a name=top><article><p><a href=x>a</a> b<p>c <a href=y>d</a></article>e": "a b\nc d",
        f"<div>{MENU}</div><div><div>bare text</div><div>in</div><div>divs</div></div>": "bare text\nin\ndivs",
        '<p>seen<span hidden>no</span><span style="display: none">no</span> text': "seen text",
        "<p>cut off <a href='x": "cut off",
        "<div>" * 20_000 + "deep" + "</i>" * 20_000: "deep",
        "<article>"
        + "<p>word after word</p>" * 40_000: "\n".join(["word after word"] * 40_000),
    }
    assert extract_texts(spark, list(cases), PRIOR_WEIGHTS) == list(cases.values())


@pytest.mark.parametrize(
    "taught_by", ["nothing", "their own markup", "other sites", "labels"]
)
def test_extracts_articles_from_every_layout(spark, taught_by):
    labeled_pages = [
        make_synthetic_page(layout, seed)
        for layout in LAYOUTS
        for seed in range(20, 30)
    ]
    weights = {
        "nothing": lambda: PRIOR_WEIGHTS,
        "their own markup": lambda: None,
        "other sites": lambda: fit_weights(
            queries.read_pages(spark, get_data_dir("sf0.01"))
        ),
        "labels": lambda: fit_weights(
            frame(spark, "html string, main string", labeled_pages), "main"
        ),
    }[taught_by]()
    markups, texts = zip(
        *(
            make_synthetic_page(layout, seed)
            for layout in LAYOUTS
            for seed in range(1, 4)
        ),
        strict=True,
    )
    assert extract_texts(spark, markups, weights) == list(texts)


def test_training_on_labels_changes_extracted_text(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        first = prose(seed, 200)
        second = prose(-seed, 100)
        return (
            f"<div>{MENU}</div><div><p>{first}</p></div><div><p>{second}</p></div>",
            f"{first}\n{second}",
        )

    weights = fit_weights(
        frame(
            spark,
            "html string, main string",
            [make_labeled_page(seed) for seed in range(2, 30)],
        ),
        "main",
    )
    markup, text = make_labeled_page(1)
    assert (
        extract_texts(spark, [markup], weights)
        == [text]
        != extract_texts(spark, [markup], PRIOR_WEIGHTS)
    )


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark):
    markups = [row["html"] for row in read_table_rows(get_data_dir("sf0.01"), "pages")]
    articles = [
        re.split("<h1>|<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1])
        for markup in markups
    ]
    blocks = [
        [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in parts
        ]
        for parts in articles
    ]
    expected = ["\n".join(filter(None, lines)) for lines in blocks]
    weights = fit_weights(queries.read_pages(spark, get_data_dir("sf0.001")))
    assert extract_texts(spark, markups, weights) == expected

    non_semantic_markups = [
        re.sub('<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", markup)
        for markup in markups
    ]
    assert sum(
        map(str.__eq__, extract_texts(spark, non_semantic_markups, weights), expected)
    ) >= 0.97 * len(expected)
