"""Tests for HTML main text extraction. All pages are synthetic, and some are intentionally malformed."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import html_extraction
from clickloom.llm.html_examples import (
    SYNTHETIC_PAGE_COUNT,
    labelled_page,
    generate_synthetic_pages,
)
from clickloom.llm.html_extraction import (
    SKIP_COST,
    best_region,
    extract_main_text,
    learn_weights,
    main_text,
)
from clickloom.llm.html_tokens import parse
from tests.llm.html_layouts import LAYOUTS
from tests.llm.support import prose
from tests.support import frame, to_sorted_rows

MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "About us")
)


def paragraphs(seed: int, count: int = 4) -> list[str]:
    return [" ".join(prose((seed, i), 15 + 10 * i % 60).split()) for i in range(count)]


def page(seed: int, wrapper: str = "article", count: int = 4) -> str:
    return f"""<!DOCTYPE html><html><head><title>Title</title><script>var p = "<p>no</p>";</script></head><body>
        <header><h1>The site</h1></header><div><ul>{MENU}</ul></div><div class="ad">{prose(seed, 30)}</div>
        <{wrapper}>{"".join(f"<p>{text}</p>" for text in paragraphs(seed, count))}</{wrapper}>
        <div><ul>{MENU}</ul></div><section id="comments"><article><p>{prose(-seed, 300)}</p></article></section>
        <footer>&copy; The site</footer></body></html>"""


def make_pages_df(spark, rows):
    return frame(spark, "page_id bigint, url string, html string", rows).selectExpr(
        "*", "0 AS text", "0 AS name"
    )


def render_page(layout: str, count: int = 4) -> tuple[str, str]:
    """Render a layout and return its HTML and expected main text."""
    title = "A headline of some length"
    lines = paragraphs(3, count)
    first, rest = (
        "".join(f"<p>{line}</p>" for line in part) for part in (lines[:2], lines[2:])
    )
    boilerplate = {
        "menu": MENU,
        "essay": prose(4, 400),
        "reply": prose(5, 50),
        "remark": prose(6, 14),
    }
    html = layout.format(
        title=title, story=first + rest, first=first, rest=rest, **boilerplate
    )
    return html, "\n".join([title, *lines])


def region_by_brute_force(scores: list[float], openings: list[int]) -> list[int]:
    """Find the highest-scoring region by trying every start and end, including or skipping each element in between."""
    best = SKIP_COST, []
    for start in range(len(scores)):
        paths = {start: (0, [])}
        for pos in range(start, len(scores)):
            steps = [
                (pos, scores[pos]),
                *[(openings[pos], -SKIP_COST)] * (start <= openings[pos] < pos),
            ]
            paths[pos + 1] = max(
                (paths[origin][0] + gain, [*paths[origin][1], pos])
                for origin, gain in steps
            )
        best = max(best, *paths.values(), key=lambda path: path[0])
    return best[1]


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(generate_synthetic_pages(spark))


@settings(max_examples=200, deadline=None, database=None)
@given(scores=st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_finds_maximum_subarray(scores):
    region = best_region(scores, range(len(scores)), skip_cost=0)
    assert region == list(range(min(region, default=0), max(region, default=-1) + 1))
    max_sum = max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )
    assert sum(scores[pos] for pos in region) == max_sum


def test_extraction_matches_brute_force_region_search(spark, weights, monkeypatch):
    pages = [render_page(layout)[0] for layout in LAYOUTS] + [
        labelled_page(SYNTHETIC_PAGE_COUNT + n)[0] for n in range(20)
    ]
    extracted = to_sorted_rows(
        extract_main_text(
            make_pages_df(spark, [(n, None, html) for n, html in enumerate(pages)]),
            weights,
        )
    )
    monkeypatch.setattr(html_extraction, "best_region", region_by_brute_force)
    assert [row[2] for row in extracted] == [main_text(html, weights) for html in pages]


def test_learned_weights_reward_words_and_penalize_tags(weights):
    parsed, scores = parse(page(1)), defaultdict(list)
    for token, score in zip(
        parsed.tokens, html_extraction.score_tokens(parsed, weights)
    ):
        assert score < 0 if token.text is None else score > 0 or not token.words
        scores[token.element.tag, token.linked, token.text is None].append(
            score / max(token.words, 1)
        )
    prose_word_score, link_word_score = (
        scores["p", False, False][0],
        scores["#text", True, False][0],
    )
    p_tag_score = scores["p", False, True][0]
    li_tag_score = scores["li", False, True][0]
    assert (
        prose_word_score > 100 * link_word_score > 0 > 100 * p_tag_score > li_tag_score
    )


@pytest.mark.parametrize("weight", [-1, 0, 1])
def test_uniform_weights_do_not_separate_main_text_from_boilerplate(weights, weight):
    pages = [render_page(layout) for layout in LAYOUTS if "{essay}" in layout]
    assert not any(
        main_text(html, dict.fromkeys(weights, weight)) == text for html, text in pages
    )


def test_precision_and_recall_on_held_out_pages(weights):
    extracted_chars = 0
    expected_chars = 0
    matched_chars = 0
    for html, text in map(
        labelled_page, range(SYNTHETIC_PAGE_COUNT, SYNTHETIC_PAGE_COUNT + 400)
    ):
        extracted = set(main_text(html, weights).split("\n"))
        expected = set(text.split("\n"))
        extracted_chars = extracted_chars + sum(map(len, extracted))
        expected_chars = expected_chars + sum(map(len, expected))
        matched_chars += sum(map(len, extracted & expected))
    assert (
        matched_chars / extracted_chars > 0.95 and matched_chars / expected_chars > 0.97
    )


def test_learns_class_names_from_custom_training_pages(spark):
    def make_custom_page(seed: int) -> tuple[str, str]:
        content, boilerplate = (
            " ".join(prose((seed, part), 40).split()) for part in range(2)
        )
        divs = [
            f"<div class=sidebar>{content}</div>",
            f"<div class=story>{boilerplate}</div>",
        ]
        return "".join(divs[:: 1 if seed % 2 else -1]), content

    schema = "html string, text string"
    custom_weights = learn_weights(
        frame(
            spark,
            schema,
            [*map(make_custom_page, range(30)), (None, ""), ("unlabelled", None)],
        )
    )
    assert all(
        main_text(html, custom_weights) == text
        for html, text in map(make_custom_page, range(30, 40))
    )
    with pytest.raises(ValueError, match="no labelled pages"):
        learn_weights(frame(spark, schema, []))


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_extracts_paragraphs_from_unseen_pages_with_or_without_semantic_tags(
    weights, wrapper
):
    for seed in range(100, 120):
        assert main_text(page(seed, wrapper), weights) == "\n".join(paragraphs(seed))


def test_excludes_short_lines_in_plain_divs(weights):
    content = "".join(f"<p>{text}</p>" for text in paragraphs(7))
    html = f"<div><div>Welcome back, please sign in</div></div><div>{content}</div><div>All rights reserved</div>"
    assert main_text(html, weights) == "\n".join(paragraphs(7))


@pytest.mark.parametrize(
    ("content", "text"),
    [
        (
            "<h1> A\n\ttitle </h1><p><b>Open<br><P>Fish &amp; chips &#233;&lt;p&gt;",
            "A title\nOpen\nFish & chips é<p>",
        ),
        (
            "<p><a href='a>b'>Linked</a> in<i>si</i>de, 1 < 2</p></b></div>",
            "Linked inside, 1 < 2",
        ),
        (
            "<p>Be<!-- <p>no</p> -->fore<style>p {}</style><p>After<script>'</p>'</SCRIPT>",
            "Before\nAfter",
        ),
        (
            f"<p>One</p><aside><ul>{MENU}</ul></aside><div class='inline-ad'>Buy</div><p>Two</p>",
            "One\nTwo",
        ),
        (
            "<header><h1>Own title</h1></header><p class=notice>Cookies<p>Text<form>Sign up</form>",
            "Own title\nText",
        ),
        (
            "<ul><li>First<li hidden>Unseen<li>Second</ul><table><tr><td>Cell</table>",
            "First\nSecond\nCell",
        ),
    ],
)
def test_blocks_are_decoded_and_cleaned(weights, content, text):
    html = f"<nav><ul>{MENU}</ul></nav><article>{content}</article><div>{prose(0, 200)}</div>"
    assert main_text(html, weights) == text


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_every_layout(weights, layout):
    for html, text in (render_page(layout, count) for count in (4, 8)):
        assert main_text(html, weights) == text


def test_excludes_masthead_even_when_it_has_the_only_heading(weights):
    masthead, [text] = "<div class=masthead><h1>The site</h1>{}</div>", paragraphs(5, 1)
    assert (
        main_text(masthead.format("<p>All the news") + f"<div><p>{text}</div>", weights)
        == text
    )
    assert main_text(masthead.format(MENU), weights) == ""


def test_handles_malformed_markup_in_linear_time(weights):
    for fragment in (
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "</div>",
        "&",
        "<form><h1>",
    ):
        assert (
            main_text(f"<article><p>Text</p></article>{fragment * 30_000}", weights)
            == "Text"
        )


def test_handles_edge_case_rows_and_very_long_pages(spark, weights):
    rows = [
        (None, "a", "Just text"),
        (1, None, None),
        (2, "b", ""),
        (3, "c", f"<nav>{MENU}</nav>"),
    ]
    rows += [(4, "d", page(1, count=5000))] * 2
    texts = ["Just text", "", "", "", *["\n".join(paragraphs(1, 5000))] * 2]
    extracted_df = extract_main_text(make_pages_df(spark, rows), weights)
    assert to_sorted_rows(extracted_df) == [
        (*row[:2], text) for row, text in zip(rows, texts)
    ]
