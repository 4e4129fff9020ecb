"""Test main text extraction and boilerplate removal on synthetic HTML pages."""

import html
import re

import pytest

from cartage.llm.html_text import extract_main_text, page_texts
from tests.llm.support import (
    assert_colliding_columns_preserved,
    get_physical_plan,
    generate_words,
    with_colliding_columns,
)
from tests.support import collect_dicts, create_df, read_raw_table


def make_paragraph(seed: int, length: int = 30) -> str:
    return " the ".join(generate_words(length, seed)) + "."


ONE = make_paragraph(1)
TWO = make_paragraph(2)
THREE = make_paragraph(3)
BRIEF = make_paragraph(4, 9)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(6, 5))
    + "</ul>"
)
CASES = {
    "null": (None, []),
    "empty": ("", []),
    "no markup": (ONE, [ONE]),
    "only surroundings": (
        f'<nav>{MENU}</nav><div class="ad">{ONE}</div><footer>{TWO}</footer>',
        [],
    ),
    "marked article": (
        f"<title>Tab</title><style>p {{}}</style><script>let end = '</p>';</script><header><h1>Site</h1></header>"
        f'<div id="cookieNotice">{THREE}</div>'
        '<article><header><h1><a href="/">Headline</a></h1><p>By someone</p></header>'
        f'<p>{ONE}<p class="ad">{THREE}<p>Short.<aside>{THREE}</aside><form><p>{THREE}</p></form>'
        f"<h2>Part</h2><p>{TWO}</p>"
        f'<p>Bye.</p><section class="comments"><article>{THREE}</article></section></article><div>{THREE}</div>',
        ["Headline", ONE, "Short.", "Part", TWO, "Bye."],
    ),
    "unmarked article": (
        f"<div>Site name</div><div>{MENU}</div><div>{BRIEF}</div><h1>Headline</h1>"
        f"<div><p>Lead.</p><p>{ONE}</p><div>Quote</div>"
        f"<p>{TWO}</p><p>Bye.</p><h3>Read on</h3>{MENU}</div><div>{' '.join(generate_words(40, 6))}</div><div>© {THREE}</div>",
        ["Headline", "Lead.", ONE, "Quote", TWO, "Bye."],
    ),
    "article implied by its headline": (
        f"<div>{THREE}</div><table><tr><td>{MENU}<td>Today<h1>Headline</h1><p>{ONE}<p>{TWO}<p>Bye.<td>{THREE}</table>",
        ["Headline", ONE, TWO, "Bye."],
    ),
    "short block between bad ones": (f"<p>{ONE}</p>{MENU}<p>Sign in</p>{MENU}", [ONE]),
    "link-heavy prose": (
        f'<p>{ONE}</p><p><a href="/">{TWO}</a> more</p><p>{THREE} <a href="/">see</a></p>',
        [ONE, f"{THREE} see"],
    ),
    "comments under a heading": (
        f"<div><p>{ONE}</p></div><div><h3>2 Comments</h3><div><p>{TWO}</p></div></div>",
        [ONE],
    ),
    "page-wide form and classes": (
        f'<body class="sidebar"><form><main><div class="has-sidebar">{ONE}</div></main></form>',
        [ONE],
    ),
    "article without prose": (
        "<div>Buy it</div><article><h1>Zz</h1><p>qq ww</p></article>",
        ["Zz", "qq ww"],
    ),
    "references and spaces": (
        "<article><p>\n a &amp;lt; b&nbsp;&#233;&#x1F600;\t<b>bo</b>ld<br>next "
        "<!-- <p>no</p> --> 1 < 2 </p>x<br> <br>y</article>",
        ["a &lt; b é😀 bold next 1 < 2", "x", "y"],
    ),
    "broken markup": (
        f'</div></b><![x[ y ]><p>{ONE}<span hidden>no</span><p>{TWO}<a href="/cut',
        [ONE, TWO],
    ),
    "blocks that tie for longest": (
        f"<div>{BRIEF}</div>{MENU}<div>{BRIEF}</div>",
        [BRIEF, BRIEF],
    ),
    "very long and deep": (
        "<div>" * 5000 + f"<p>{ONE}</p><p>Yes.</p>" * 5000,
        [ONE, "Yes."] * 5000,
    ),
}


def make_pages(spark, rows):
    return with_colliding_columns(
        create_df(spark, "page_id bigint, url string, html string", rows),
        "text",
        "blocks",
    )


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, name, page) for page_id, (name, (page, _)) in enumerate(CASES.items())
    ]
    return collect_dicts(
        extract_main_text(make_pages(spark, [*rows, *[(None, None, ONE)] * 2]))
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_article_text(extracted, case):
    assert [row["text"] for row in extracted if row["url"] == case] == [
        "\n\n".join(CASES[case][1])
    ]


def test_preserves_edge_case_rows_and_colliding_columns(spark, extracted):
    assert [row["text"] for row in extracted if row["page_id"] is None] == [ONE, ONE]
    assert_colliding_columns_preserved(extracted)
    assert collect_dicts(extract_main_text(make_pages(spark, []))) == []


def test_extracts_full_articles_from_sample_pages_without_shuffle(spark, sample):
    def extract_expected_text(page: str) -> str:
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
                    for part in parts
                ),
            )
        )

    result_df = page_texts(spark, sample)
    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_raw_table(sample, "pages").to_pylist()
    }
    assert {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in collect_dicts(result_df)
    } == {page_id: (article, len(article)) for page_id, article in expected.items()}
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
