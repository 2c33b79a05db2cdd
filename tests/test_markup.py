"""Tests that element selection matches a full HTML parser. All markup is synthetic test data."""

import random

import pytest

from chalkline.functions.markup import ElementSelector, find_all
from tests.support.dom import parse_page

SELECTORS = [
    "div",
    ".x",
    "a.x",
    ".x .y",
    "div.x > a",
    ".x > .x > span",
    "div .x > .y a",
    "img.x",
    ".absent a",
]
LEAF_NODES = [
    "word",
    " two\n\twords ",
    "a &amp;lt; b &#x27;&#8226;&nbsp;&eacute; &lt;div&gt; >",
    '<br><img class="x">',
    '<!-- <div class="x"> " -->',
    "<script>if (a<b) write('<div class=\"x\"></div></div>')</script>",
    "<style>div>a{}</style>",
]


def generate_random_markup(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(LEAF_NODES)
    tag = rng.choice(["div", "a", "span", "abbr", "DIV"])
    class_attr = rng.choice(
        [
            "",
            ' class="x"',
            ' class="y  x"',
            '\nclass="y"',
            ' class="xx x-y"',
            ' data-class="x"',
        ]
    )
    link_attrs = rng.choice(
        ["", ' href="/a?b=1&amp;c=2"', ' href=""', ' title="a > b <a <!--" href=" é "']
    )
    inner_html = "".join(
        generate_random_markup(rng, depth - 1) for _ in range(rng.randrange(4))
    )
    return (
        f"<{tag}{''.join(rng.sample([class_attr, link_attrs], 2))}>{inner_html}</{tag}>"
    )


def collect_matches(spark, pages: list[str | None], selector: ElementSelector) -> list:
    pages_df = spark.createDataFrame(
        [(page,) for page in pages], "html string"
    ).coalesce(1)
    return pages_df.select(find_all("html", selector)).toArrow().column(0).to_pylist()


def test_matches_reference_parser_on_random_pages(spark):
    rng = random.Random(1)
    pages = [
        f"<!DOCTYPE html><main>{generate_random_markup(rng, 7)}</main>"
        for _ in range(300)
    ]
    fields = {
        str(i): ElementSelector(css, {"text": "text", "link": "@href"})
        for i, css in enumerate(SELECTORS)
    }

    for page, (matches,) in zip(
        pages,
        collect_matches(spark, pages, ElementSelector("main", fields)),
        strict=True,
    ):
        for css, elements in zip(SELECTORS, matches.values(), strict=True):
            expected = [
                {"text": node.text, "link": node.attributes.get("href")}
                for node in parse_page(page).select(css)
            ]
            assert elements == expected, (css, page)


def test_handles_deeply_nested_elements(spark):
    page = (
        '<div class="x">'
        + "<div>" * 20_000
        + "deep"
        + "</div>" * 20_000
        + " end</div> outside"
    )
    assert collect_matches(spark, [page], ElementSelector(".x")) == [["deep end"]]


def test_malformed_page_does_not_affect_adjacent_rows(spark):
    pages = [
        '<p class="x"><a>cut off',
        "<a>free</a></p></p>",
        None,
        "",
        "plain",
        '<p class="x"><a>whole</a></p><a',
    ]
    assert collect_matches(spark, pages, ElementSelector(".x > a")) == [
        ["cut off"],
        [],
        [],
        [],
        [],
        ["whole"],
    ]


def test_query_parameter_is_not_decoded_as_html_entity(spark):
    assert collect_matches(
        spark, ['<a href="?a=1&copy=2&amp;b&#61;3"></a>'], ElementSelector("a", "@href")
    ) == [["?a=1&copy=2&b=3"]]


def test_inner_html_excludes_enclosing_tag(spark):
    page = '<a class="icon">x<i class="arrow"></i></a>'
    assert collect_matches(spark, [page], ElementSelector("a", "html")) == [
        ['x<i class="arrow"></i>']
    ]


@pytest.mark.parametrize("css", ["a.x.y", "a[href]", "a:not(.x)", "a>b", ""])
def test_rejects_unsupported_selector(css):
    with pytest.raises(ValueError, match="Unsupported selector"):
        ElementSelector(css)
