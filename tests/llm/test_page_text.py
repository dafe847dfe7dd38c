import html
import random
import re
import time
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydock.llm.alignment import find_lcs_indices
from tallydock.llm.article_lines import select_main_lines
from tallydock.llm.html_lines import read_lines
from tallydock.llm.queries import page_texts

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_unmarked_page(template: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    lines = [
        f"Menu of {template}",
        "Read more",
        *paragraphs,
        f"Read more about {template}",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_single_page_lines(page: str) -> list[str]:
    return [line.text for line in select_main_lines(read_lines(page), (), True)[0]]


@given(*2 * [st.lists(st.integers(0, 4), max_size=14).map(tuple)])
def test_alignment_is_a_longest_common_subsequence(first, second):
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    indices = find_lcs_indices(first, second)
    remaining = iter(second)
    assert indices == sorted(set(indices)) and all(
        first[i] in remaining for i in indices
    )
    assert len(indices) == lcs_length(first, second)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<title>No</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><P>Y<b>e</b>s",
            ["Yes"],
        ),
        (
            "<p> a &amp;amp;\n\t b&nbsp;&#x1F600; <p>1 < 2 &lt;i&gt;<br>c",
            ["a &amp; b 😀", "1 < 2 <i>", "c"],
        ),
        (
            '<p title="a>b">text<span class="ad-slot">buy</span> on</p><p hidden>no<p>last',
            ["text on", "last"],
        ),
        (
            "<header>Site</header><article><header>Top</header><p>Body<footer>Tags</footer></article>",
            ["Top", "Body"],
        ),
        (
            "<main><article>Body text</article><div id=comments><article>First!</article></div></main>",
            ["Body text"],
        ),
        (
            '<div class="has-sidebar"><p>Body</div><div class="sidebar">More</div><form>Mail</form>',
            ["Body"],
        ),
        (
            "<p><a href=/>Home</a> | <a href=/a>News</a><p>See <a href=/b>this</a>.",
            ["See this."],
        ),
        (
            "<div id=header>Site</div><ul><li class=ad>Buy<li class=x1ad4>Item</ul>",
            ["Item"],
        ),
        (
            "<p>A long text that is not declared at all</p><article>Next</article>",
            ["A long text that is not declared at all", "Next"],
        ),
        ("&#" + "9" * 5000 + "; &#0000000065; <div", ["� A"]),
    ],
)
def test_extracts_main_text_from_html(page, lines):
    assert extract_single_page_lines(page) == lines


def test_falls_back_to_template_diff_when_markup_rules_drop_entire_article():
    lines = read_lines("<form><div>Menu</div><h1>Title</h1><p>Body</form>")
    assert [line.text for line in select_main_lines(lines, {0}, True)[0]] == [
        "Title",
        "Body",
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "nav",
                "script",
                "<!--",
                "-->",
                '="',
                '"',
                "&#",
                "9",
                " ",
                "/",
            ]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(
        line.text == line.text.strip() != "" for line in read_lines("".join(fragments))
    )


# Placeholders: {0} is the title, {1} and {2} are paragraphs, and {3} is non-article text that varies by page.
TEMPLATES = {
    "advert in the middle": "<div><h1>{0}</h1><p>{1}</div><div>Advertisement</div><div><p>{2}</div>",
    "long comments": "<article><h1>{0}</h1><p>{1}<p>{2}</article><div>"
    + 20 * "<p>{3} {3} {3} {3}"
    + "</div>",
    "named sections": '<article><h1>{0}</h1><section id="related-work"><p>{1}</section>'
    '<section id="social-impact"><p>{2}</section><div class="user-comments"><p>{3}</div></article>',
    "named wrapper": '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article><p>{3}</div>',
    "form": "<form><div><h1>{0}</h1><p>{1}<p>{2}</div></form><div>Rendered in {3} ms</div>",
    "notice in the article": "<article><h1>{0}</h1><p>{1}<p>Sign up for our daily letter<p>{2}</article>",
    "unmarked comments": "<h1>{0}</h1><p>{1}<p>{2}<h3>Reader comments</h3><p>{3} {3} {3} {3}",
}


def test_aligns_long_low_cardinality_sequences_within_time_limit():
    first, second = (
        random.Random(seed).choices(range(10), k=40_000) for seed in (1, 2)
    )
    start_time = time.process_time()
    assert (
        len(find_lcs_indices(first, second)) > 18_000
        and time.process_time() - start_time < 8
    )
