"""Tests for main-text extraction on synthetic pages with known article text."""

import random

import pytest

from tenderlake.llm.style_tree import (
    compute_branch_importance,
    extract_main_text,
    parse_pages,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_lines

STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- c --><p>A&amp;B &#233;&nbsp;\n x": "A&B é x",
    "<p>one<p><b>t</b>wo<br>three<li>four<li>five<hr>six": "one\ntwo three\nfour\nfive\nsix",
    "<nav>menu</nav><header>head</header><p>body<aside>side</aside><form><p>form</form><footer>foot": "body",
    "<div class='top-ad'>buy</div><div id=cookie_notice>ok?</div><div class=read>body</div>": "body",
    "<p>out<article><header><h1>Title</h1></header><p><a href=x>link</a><div id=comments><p>hi</div>": "Title\nlink",
    "<div><a href=a>Home</a> | <a href=b>News</a></div><div>body <a href=c>with</a> a link</div>": "body with a link",
    "<p>a <script>x</script>b<svg><text>y</text></svg> c</p><p hidden>no</p><p style='display: none'>no": "a b c",
    "<form><main><p>wrapped</p></main></form>": "wrapped",
    "<div class='has-sidebar'><article class='post with-comments'><p>flagged</p></article></div>": "flagged",
    "<main><p>post</p><section class=comments><article>reply</article></section></main>": "post",
    "</div></p><table><tr><td>a<td>b<tr><td>c</table><![odd]><p>1 < 2": "a\nb\nc\n1 < 2",
    "<div>" * 5_000 + "deep": "deep",
    "<p>long " * 30_000: "\n".join(["long"] * 30_000),
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "page_id long, url string, html string, text string",
    )


def make_unmarked_page(article, visitor_number):
    """Build a page with no semantic markup identifying the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return f"<div>Welcome to the site</div><div>{body}</div><div><p>Visitor {visitor_number}</p><p>All rights kept</p></div>"


def test_standalone_pages_are_extracted_using_markup_only(spark):
    rows = [
        (n, f"http://host{n}.example/" if n % 2 else None, html)
        for n, html in enumerate(STANDALONE_PAGE_CASES)
    ]
    rows.append(rows[3])
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)),
        [(page_id, url, STANDALONE_PAGE_CASES[html]) for page_id, url, html in rows],
    )


def test_boilerplate_removal_is_scoped_to_host(spark):
    rng, rows, expected = random.Random(0), [], []
    duplicate_article = make_lines(rng, 3)
    for page_id in range(90):
        article = (
            duplicate_article
            if page_id % 3 == 0
            else [*make_lines(rng, rng.randint(1, 5)), "A line that articles share"]
        )
        rows.append(
            (
                page_id,
                f"https://{'WWW.' * (page_id % 2)}big.example:80/{page_id}",
                make_unmarked_page(article, page_id),
            )
        )
        expected.append("\n".join(article))
    rows.append((90, "https://small.example/", make_unmarked_page(["Story"], 1)))
    expected.append("Welcome to the site\nStory\nVisitor 1\nAll rights kept")
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)),
        [(*row[:2], text) for row, text in zip(rows, expected)],
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    rng, rows, expected = random.Random(1), [], []
    for i, section in enumerate(
        ["sport"] * 8 + ["arts"] * 3 + ["pair"] * 2 + [None] * 1_200
    ):
        article = make_lines(rng, 2)
        boilerplate = (
            f"<div class={section}>About this section</div>" if section else ""
        )
        rows.append(
            (
                i % 5 or None,
                "https://big.example/",
                make_unmarked_page(article, i) + boilerplate,
            )
        )
        expected.append(
            (
                *rows[-1][:2],
                "\n".join(article + ["About this section"] * (section == "pair")),
            )
        )
    assert_same_rows(
        extract_main_text(make_pages_df(spark, [*rows, rows[0]])),
        [*expected, expected[0]],
    )


@pytest.mark.parametrize(
    "html",
    ["<article><p>Same</p></article><div>Foot</div>", "<nav>Menu</nav><p>Same</p>"],
)
def test_preserves_article_when_all_host_pages_are_identical(spark, html):
    rows = [(page_id, "http://copies.example/", html) for page_id in range(9)]
    assert {
        row.text for row in extract_main_text(make_pages_df(spark, rows)).collect()
    } == {"Same"}


def test_branch_importance_increases_with_content_diversity(spark):
    rows = [
        (0, "http://a.example", f"<div>same</div><div>{letter * 4}</div>")
        for letter in "abc"
    ]
    importances = sorted(
        row.importance
        for row in compute_branch_importance(
            parse_pages(make_pages_df(spark, rows))
        ).collect()
    )
    assert importances == pytest.approx([0.0, 0.45, 0.9])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0
