"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm.html_text import extract_main_text, extract_article_text
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_prose,
    with_conflicting_columns,
)

FIRST, SECOND, THIRD, OTHER = (
    generate_prose(n, 60).replace(" ", ", ", 4) for n in range(4)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "<ul>" + f"<li><a href='/'>{OTHER}</a>" * 9 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>Tags</footer></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <aside><p>{OTHER * 9}</p></aside><footer>{OTHER}</footer>""",
    "named boxes": f"""<body class="sidebar"><div class="cookieNotice">{OTHER}</div>
        <div class="has-sidebar"><div class="post tag-social"><h1>Title</h1><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>{SECOND}<span class="ad">Buy</span></p>
        <form><p>{OTHER}</p></form>{LINKS}<p hidden>{OTHER}</p><p>{THIRD}</p></div>
        <div class="comment-content">{OTHER * 9}</div></div>""",
    "no hints": f"""<div>{LINKS}</div><div><div><h1>Title</h1>{BODY}</div></div>
        <div><p>Imprint</p><p>All rights reserved.</p></div>""",
    "split over siblings": f"""<div>{LINKS}<h1>Title</h1><div><p>{FIRST}</p><p>{SECOND}</p></div>
        <p>{THIRD}</p><p><a href="/">{OTHER}</a></p><div>Next page</div></div>""",
    "table with breaks": f"""<table><tr><td>{LINKS}<td>Title<br><br>{FIRST}<br> <br>{SECOND}
        <p>{THIRD}<tr><td>Imprint</table>""",
    "inside a form": f"<form><nav>{OTHER}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "sections": f"<article><h1>Title</h1><section><div>{BODY}</div></section></article>",
    "misleading names": f"""<div class="main-header">{OTHER}</div><div class="post">
        <div class="post-header"><h1 id="social-life">Title</h1></div><p>{FIRST}</p>
        <pre><span class="comment">{SECOND}</span></pre><p>{THIRD}</p></div>""",
    "wrapper named after its layout": f"""<div class="content-sidebar-wrap"><p>{OTHER}</p>
        <main><h1>Title</h1>{BODY}<div class="comments">{OTHER}</div></main>
        <div><p>{OTHER * 9}</p></div></div>""",
    "main by its role": f"""<div class="header-fixed"><div class="sidebar-right" role="main">
        <h1>Title</h1>{BODY}</div><p>{OTHER}</p></div>""",
    "names of states": f"""<div class="menu-open"><article class="comments-open ads-enabled">
        <h1>Title</h1>{BODY}<div class="menu menu-open">{OTHER}</div></article></div>""",
    "unclosed tags": f"""<head><title>Tab</title><style>p {{}}</style><script>"</p>{OTHER}"</script>
        <body><!-- <p>{OTHER} --><article><h1>Title</h1><p><b>{FIRST}<br><p>{SECOND}</i></div>
        <p>{THIRD}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == [
        "Title",
        FIRST,
        SECOND,
        THIRD,
    ]


def test_decodes_entities_once_and_does_not_split_words_at_inline_tags():
    html = "<p> A&amp;amp;B &lt;i&gt;\n caf&eacute;&#x21;<br>un<b>ti</b>l <a>now</a> </p><p>Ok.</p>"
    assert extract_article_text(html) == "A&amp;B <i> café! until now\n\nOk."


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_article_text("<div>" * 20_000 + FIRST) == FIRST
    assert extract_article_text(f"<p><b>{FIRST}" * 10_000) == "\n\n".join(
        [FIRST] * 10_000
    )


tags = st.sampled_from(
    "p div li td tr a br form article nav script svg title h1".split()
)
markup_fragments = st.sampled_from(
    ["<", ">", "<!", "<![", "<?", "<!--", "&#", "&#" + "9" * 5000, "x,", " "]
)


@settings(max_examples=300)
@given(
    parts=st.lists(
        tags.map("<{}>".format) | tags.map("</{}>".format) | markup_fragments
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(parts):
    blocks = extract_article_text("".join(parts)).split("\n\n")
    assert blocks == [""] or all(
        block and block == " ".join(block.split()) for block in blocks
    )


@pytest.mark.parametrize(
    "expected",
    [[], [(None, ""), ("", ""), (LINKS, ""), ("plain", "plain"), ("plain", "plain")]],
)
def test_preserves_columns_for_edge_case_rows(spark, expected):
    pages_df = create_literal_df(spark, [row[:1] for row in expected], "html string")
    extracted_df = extract_main_text(with_conflicting_columns(pages_df, "text"))
    assert_rows(
        extracted_df, [(html, *CONFLICTING_COLUMNS, text) for html, text in expected]
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


@pytest.mark.parametrize(
    "around",
    [
        "<template><main>",
        "<div hidden><div class='sidebar'><main>",
        "<div class='modal'><main>",
        "<div role='dialog'><div class='sidebar'><main>",
        "<main hidden>",
        "<div class='sidebar'><article>",
    ],
)
def test_only_visible_main_elements_are_extracted_from_boilerplate(around):
    assert extract_article_text(around + BODY) == ""
