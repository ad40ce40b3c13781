"""All pages in these tests are synthetic."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import prose, table
from tickmood.llm.alignment import lcs_mask
from tickmood.llm.extraction import extract_main_text
from tickmood.llm.html_lines import extract_text_lines


def make_non_semantic_html(site: str, body: str) -> str:
    return f"<div>Welcome to {site}</div><div>We use cookies</div><p>{body}</p><div>Write to {site}</div>"


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(table(spark, "pages", rows)), "page_id", "text"
        )
    ]


def test_page_diffing_removes_templates_without_semantic_markup(spark, nothing_fits):
    sections = ["one.test/news", "one.test/news", "two.test"]
    pages = [
        (
            f"https://{sections[n % 3]}/{n}",
            make_non_semantic_html(sections[n % 3], prose(n, 30)),
        )
        for n in range(90)
    ]
    pages += [(f"{pages[0][0]}?copy={n}#top", pages[0][1]) for n in range(40)]
    assert (
        extract_texts(spark, pages)
        == [prose(n, 30) for n in range(90)] + [prose(0, 30)] * 40
    )


def test_preserves_text_shared_by_duplicate_pages_other_hosts_or_article_paragraphs(
    spark,
):
    def make_article_html(body: str) -> str:
        return f"<article><p>Said twice.</p><p>{body}</p><div class=x1>Follow us</div></article>"

    pages = [
        ("http://a.test/1", make_non_semantic_html("a", prose(1, 30))),
        ("http://a.test/2", make_non_semantic_html("a", prose(2, 30))),
        ("http://a.test/3", make_non_semantic_html("a", prose(2, 30))),
        ("http://a.test/4", make_non_semantic_html("a", prose(3, 30))),
        ("http://b.test/5", make_non_semantic_html("a", "alone")),
        ("http://c.test/1", make_article_html("First story")),
        ("http://c.test/2", make_article_html("Second story")),
    ]
    single_page_host_text = "Welcome to a\n\nWe use cookies\n\nalone\n\nWrite to a"
    article_texts = ["Said twice.\n\nFirst story", "Said twice.\n\nSecond story"]
    assert extract_texts(spark, pages) == [
        prose(1, 30),
        prose(2, 30),
        prose(2, 30),
        prose(3, 30),
        single_page_host_text,
        *article_texts,
    ]


def test_returns_one_row_per_input_row(spark):
    first, second = (
        (1, f"http://a.test/{letter}", make_non_semantic_html("a", letter * 50))
        for letter in "xy"
    )
    rows = [(None, None, None), first, first, second]
    extracted_df = extract_main_text(table(spark, "pages", rows))
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, "x" * 50),
        (1, "x" * 50),
        (1, "y" * 50),
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "a < b &lt;p&gt; &#x1F680; caf&eacute;&nbsp; <b>bo</b>ld",
            ["a < b <p> 🚀 café bold"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p title='a>b'>one",
            ["one"],
        ),
        ("<p>one<br>two<BR/> <br>three<br><p>four", ["one two", "three", "four"]),
        (
            "<header>h</header><p>text <span class=ad>buy</span>more</p><aside>s</aside><footer>f",
            ["text more"],
        ),
        (
            "<div id=cookie-notice>n</div><div class='post'>text<div class=comments><p>first!</div></div>",
            ["text"],
        ),
        (
            "<p>outside<article><header><h1>Title</h1></header><form>Sign up</form><p>text</article>",
            ["Title", "text"],
        ),
        (
            "<body class='sidebar'><form><div class=has-sidebar><p>text</p><p hidden>no</p></div></form>",
            ["text"],
        ),
        (
            "<li><a href=/x>Home</a><li>See <a href=/y>this</a><svg/> too</p></div>",
            ["See this too"],
        ),
        ("<p class=ad>buy<p>end<a href='", ["end"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_lines_from_html(html, expected):
    assert [
        line.text for line in extract_text_lines(html) if not line.is_furniture
    ] == expected


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    mask = lcs_mask(*(np.frombuffer(text.encode(), np.uint8) for text in (left, right)))
    subsequence = "".join(letter for letter, is_shared in zip(left, mask) if is_shared)
    assert len(subsequence) == lcs_length(subsequence, right) == lcs_length(left, right)
