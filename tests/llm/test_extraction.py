"""Tests that page templates are inferred per host and that article text is extracted in full."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skirmish.llm import extraction
from skirmish.llm.extraction import extract_main_text
from tests.llm.made_up import collect_by_id, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic sites. The first four have no semantic markup that identifies the article.
PAGE_TEMPLATES = {
    "bare.test": "<body><div><a href=/>Home</a> <a href=/x>{noise}</a></div><div>{noise}</div>"
    "<div>{article}<p>Thanks for reading, and see you soon</p></div><div>{fixed}</div>",
    "coded.test": "<div class=x1><p>{fixed}</div><div class=k><div class=q>Posted in News</div>{article}"
    "<ul><li><a href=/a>{noise}</a><li><a href=/b>More</a></ul></div><div class=z><p>{noise}<p>{noise}</div>",
    "table.test": "<table><tr><td>{fixed}<td>{article}<td>{noise}</table>",
    "busy.test": "<div class=w>{article}<div class=g7>{noise}</div><section><h3>Have your say</h3><p>{noise}</section>"
    "<div class=t><div class=r><b>{noise}</b><p>{noise}</div><div class=r><p>{noise}</div></div></div>",
    "modern.test": '<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-bar">{noise}</div>'
    '<main><article class="post tag-social">{article}<aside>{noise}</aside><form><label>Mail</label></form>'
    '<section id="comments"><p>{noise} {fixed}</p></section></article></main><footer>{noise}</footer>',
}
HTML_FRAGMENTS = '< > </ <p> </p> <div> </div> <li> <td> <nav> <a <b x=" & &#1 <!-- <script> <h1> <article> word'.split()


def alone(markup: str) -> str:
    return extraction._extract_page_text(extraction.parse_page(markup), [])


def test_extracts_articles_using_per_host_templates(spark):
    rng = random.Random(0)
    boilerplate = prose(rng, 250)
    shared_paragraph = prose(rng, 12)
    rows = []
    expected = []
    for host, template in PAGE_TEMPLATES.items():
        for i in range(12):
            blocks = [shared_paragraph] * (i % 2) + [
                prose(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 5))
            ]
            markup = template.format(
                article="".join(f"<p>{block}</p>" for block in blocks),
                noise=prose(rng, 5),
                fixed=boilerplate,
            )
            rows.append(
                (len(rows), f"https://{host.upper() if i % 3 else host}/{i}", markup)
            )
            expected.append("\n".join(blocks))
    rows.append(
        (
            len(rows),
            "https://table.test/index",
            PAGE_TEMPLATES["table.test"].format(
                article="", noise="Hi", fixed=boilerplate
            ),
        )
    )
    expected.append("")
    extracted = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "page_id"
    )
    assert [extracted[page_id].text for page_id in range(len(rows))] == expected


@pytest.mark.parametrize(
    "wrapper", ["<form id=page>", '<div class="content-sidebar-wrap">']
)
def test_full_page_wrapper_is_not_treated_as_boilerplate(spark, wrapper):
    rng = random.Random(2)
    template = (
        "{0}<nav><a href=/>Home</a></nav><div class=post><h1>{1}</h1><p><span class=lead>{2}</span><p>{3}</div>"
        "<div class=sidebar><p>{noise}</div><div class=box><form><p>Search</form></div>"
    )
    articles = [[prose(rng, count) for count in (4, 30, 20)] for _ in range(6)]
    markup = [
        template.format(wrapper, *blocks, noise=prose(rng, 80)) for blocks in articles
    ]
    pages = spark.createDataFrame(
        [(page_id, "http://a.test", page) for page_id, page in enumerate(markup)],
        PAGES_SCHEMA,
    )
    assert [
        row.text.split("\n")
        for row in extract_main_text(pages).orderBy("page_id").collect()
    ] == articles


@pytest.mark.parametrize(
    "markup",
    [
        "<form><h1>Sign in</h1><p>Members only.</p><label>Name</label></form>",
        "<div class=header><h1>Site</h1><nav>Home</nav><p>All the news.</p></div>",
        "<div id=comments><h1>Comments</h1><div class=reply><p>First!</div></div>",
    ],
)
def test_boilerplate_with_heading_is_not_extracted(markup):
    assert alone(markup) == ""


def test_article_of_plain_divs_is_extracted_in_full(spark):
    rng = random.Random(1)
    articles = [
        [prose(rng, 20) for _ in range(count)] for count in (3, 4, 5, 4, 20_000)
    ]
    markup = [
        "<article><div>" + "</div><div>".join(blocks) + "</div></article>"
        for blocks in articles
    ]
    pages = spark.createDataFrame(
        [(page_id, "http://a.test", page) for page_id, page in enumerate(markup)],
        PAGES_SCHEMA,
    )
    assert [
        row.text.split("\n")
        for row in extract_main_text(pages).orderBy("page_id").collect()
    ] == articles


def test_handles_edge_case_rows_and_duplicate_pages(spark):
    long_page_lines = [f"Line {i}." for i in range(30_000)]
    rows = [(1, "http://copies.test/", "<div><p>The one article.</p></div>")] * 6
    rows += [
        (2, None, "<p>No address"),
        (3, "not a url", None),
        (None, "http://a.test", ""),
    ]
    rows += [(4, "//a.test", "<p>".join(long_page_lines))]
    extracted = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "host", "text", "template"
        )
    ).collect()
    assert len(extracted) == len(rows)
    assert {row.page_id: row.text for row in extracted} == {
        1: "The one article.",
        2: "No address",
        3: "",
        None: "",
        4: "\n".join(long_page_lines),
    }
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a &amp;amp; &lt;b&gt;\n\t &#233;&#x41; <B>bo</B>ld<br>next",
            "a &amp; <b> éA bold\nnext",
        ),
        (
            '<title>T</title><script>var t="</p>";</script><!-- <p>no --><p title="a>b">1 < 2</p><style>p{}',
            "1 < 2",
        ),
        (
            '<p>one <span class="ad">buy <span>this</span> now</span>two <a href=/>link</a><p hidden>no',
            "one two link",
        ),
        (
            "<div><h1>Title</h1><div class=body><p>A long enough body of text to win the day</p></div></div>",
            "Title\nA long enough body of text to win the day",
        ),
        (
            "<article><div class=part>One</div><div class=part>Two</div></article><div>Elsewhere</div>",
            "One\nTwo",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";<a href=", "deep �"),
    ],
    ids=["references", "raw text", "inline furniture", "title", "parts", "extremes"],
)
def test_extracts_single_page_without_template(markup, text):
    assert alone(markup) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_is_extracted_without_blank_lines(fragments):
    assert "\n\n" not in alone("".join(fragments))


def test_template_excludes_text_of_out_of_order_or_improperly_nested_classes():
    def make_class(*tokens):
        return {
            "members": [
                {"token": token, "is_text": token != tokens[0]} for token in tokens
            ]
        }

    classes = [
        make_class(1, 2, 3),
        make_class(4, 5),
        make_class(7, 6),
        make_class(8, 9),
    ]
    assert set(
        extraction._match_nested_classes([1, 4, 5, 4, 5, 8, 2, 9, 6, 7, 3], classes)
    ) == {1, 2, 3, 4, 5, 7, 8}
