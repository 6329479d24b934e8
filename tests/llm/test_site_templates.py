"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import pages, generate_text, with_conflicting_columns
from tickerlake.llm.markup import parse_page
from tickerlake.llm.site_templates import extract_main_text
from tickerlake.operators import lookup

SINGLE_PAGE_CASES = {
    "<title>T</title><style>p{}</style><script>a='</p><p>x'</script><!-- <p>y --><p>Text": "Text",
    "<p>a &amp;amp; b&nbsp;\n c&#233;&#x1F600; &lt;i&gt; 1 < 2": "a &amp; b cé\U0001f600 <i> 1 < 2",
    "<H1>Ti<b>tle</b></H1><p><b>1<br>2<p title='a>b'>3<ul><li>x<li>y</ul>": "Title\n\n1 2\n\n3\n\nx\n\ny",
    "<header>H</header><nav>N</nav>loose<article><p>A</article><aside>S</aside><footer>F": "A",
    "<article><header><h1>Title</h1>Me</header><p>A<div class='x ad-slot'>Buy</div><p>B</article>": "Title\n\nA\n\nB",
    "<article><p>A <button><b>Like</b></button>b<span hidden>c</span><form><p>Mail</form></article>": "A b",
    "<main><p>A</p><section id=comments><article>First!</article></section></main>": "A",
    "<div class='has-sidebar'><div class=sidebar>S</div><div class=reader><p>A</div></div>": "A",
    "<form><div role=navigation>N</div><article>A</article></form>": "A",
    "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><div><p>The main text</div><div>(c)</div>": "The main text",
    "<article><div class=entry-header><h1>Title</h1>May 1</div><p>A</article>": "Title\n\nA",
    "<nav>only furniture</nav>": "",
    "</div></p><p>cut <a href='": "cut",
    "<p>&#" + "9" * 5000 + ";": "�",
    "<div>" * 5000 + "deep": "deep",
}


def texts(spark, rows) -> list[str]:
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return [
        row.text
        for row in sorted(extract_main_text(pages(spark, rows_with_ids)).collect())
    ]


def test_extracts_main_text_from_single_pages(spark):
    assert texts(spark, [(None, html) for html in SINGLE_PAGE_CASES]) == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_removes_unmarked_boilerplate_repeated_within_a_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)

    def make_page(i: int) -> str:
        return f"<div id=x{i}><div>Welcome</div>to us</div><p>{generate_text(i, 9)}<div>Offer {i % 4}</div><p>Follow us"

    rows = [
        (f"http{'s' * (i % 2)}://Big.example:80/{i}", make_page(i)) for i in range(12)
    ]
    *big_host_texts, small_host_text = texts(
        spark, [*rows, ("http://small.example/", make_page(0))]
    )
    assert big_host_texts == [generate_text(i, 9) for i in range(12)]
    assert (
        small_host_text
        == f"Welcome\n\nto us\n\n{generate_text(0, 9)}\n\nOffer 0\n\nFollow us"
    )


def test_duplicate_articles_and_shared_sentences_are_not_boilerplate(spark):
    articles = [generate_text(0, 9)] * 40 + [
        generate_text(i, 9) + "<p>A common saying." * (i % 3 == 0) for i in range(1, 20)
    ]
    markup = "<div>Advert {}</div><article><p>{}<div>Tell a friend</div></article>"
    rows = [
        (f"http://a.example/{i}", markup.format(i, text))
        for i, text in enumerate(articles)
    ]
    assert texts(spark, rows) == [text.replace("<p>", "\n\n") for text in articles]


def test_handles_edge_case_rows(spark):
    long_page = "<p>\U0001f600 b" * 50_000
    rows = [
        (1, "http://a.example", None),
        (2, "no url", ""),
        *[(3, None, "x")] * 2,
        (None, "//", long_page),
    ]
    expected = ["", "", "x", "x", "\n\n".join(["\U0001f600 b"] * 50_000)]
    actual = extract_main_text(with_conflicting_columns(pages(spark, rows))).collect()
    assert_same_rows(
        actual, [(*row[:2], text, len(text), 0) for row, text in zip(rows, expected)]
    )
    assert extract_main_text(pages(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&#! -x",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "</div>",
                "<script>",
                "<button>",
            ]
        )
    )
)
def test_parses_arbitrary_markup_into_normalized_non_empty_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_page("".join(parts)).blocks
    )
