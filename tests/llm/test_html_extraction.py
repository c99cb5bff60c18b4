import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text
from tonewatch.llm.html_extraction import extract_main_text
from tonewatch.llm.html_scoring import Page

PAGE_SCHEMA = "page_id long, url string, html string"
ONE = generate_text(1, 40)
TWO = generate_text(2, 40)
NOISE = generate_text(3, 25)
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 60).split()
)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <main><article>{ARTICLE}</article><aside>{NOISE}</aside></main><footer>{NOISE}</footer>""",
    "named parts": f"""<div class="cookieBanner">{NOISE}</div><div class="wrap has-sidebar">
        <div id=content>{ARTICLE}</div><div id="sidebar">{NOISE * 9}</div></div>""",
    "unnamed parts": f"<div><ul>{MENU}</ul></div><div>{ARTICLE}</div><div>{NOISE}</div>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>Monday</p></header><p>{ONE}
        <div class="adSlot2">{NOISE}</div><form><p>{NOISE}<button>Go</button></form>
        <script>x = "</p><p>"</script><style>p {{}}</style><!-- <p>{NOISE} -->
        <p hidden>{NOISE}<p style="display: none">{NOISE}</p><p>{TWO}</p>
        <div><ul>{MENU}</ul></div>
        <section id="comments"><article><p>{NOISE * 20}</p></article></section></article>""",
    "headline apart": f"<div class=x><h1>Title</h1><div class=y>{BODY}</div></div><div>{NOISE}",
    "sections": f"<article><h1>Title</h1><section>{ONE}</section><section>{TWO}</section>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td>{NOISE}</table>",
    "form around all": f"<form><div class=menu>{MENU}</div><div>{ARTICLE}</div></form>",
    "misleading wrapper": f'<div class="content-sidebar"><main>{ARTICLE}</main></div>',
    "no container": f"<TITLE>Tab</TITLE><NAV>{MENU}</NAV><H1>Title</H2><P><B>{ONE}<BR><P>{TWO}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert Page(LAYOUTS[layout]).text() == f"Title\n{ONE}\n{TWO}"


def test_decodes_trims_and_preserves_all_blocks():
    html = """<article><h2 id="related-work">  a \n b </h2><p title="x>y">un<em>broken</em> 1 < 2
        &amp;lt; &eacute;&#x1F600;&#65;</p><p> </p><ul><li>x<li>x</ul>
        <p><a href="/">A link</a></p><pre><span class="comment"># note</span></pre>tail"""
    assert (
        Page(html).text() == "a b\nunbroken 1 < 2 &lt; é😀A\nx\nx\nA link\n# note\ntail"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div li td a h1 svg script ' \" = !-- & # 9 x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    page = Page("".join(fragments))
    assert all(line and line == line.strip() for line in page.text().splitlines())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<span></p>", '<a b="', "<!--", "<", "<li><ul>", "9"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.thread_time()
    Page("&#" + unit * 30_000).text()
    assert time.thread_time() - start_time < 10


def test_per_host_voting_corrects_misleading_page_and_removes_boilerplate():
    def make_page(n, article_word_count, comment_word_count):
        article_html = (
            f"<p>{generate_text(n, article_word_count)}</p><div class=q7>Join us!</div>"
        )
        return f'<div class="s s-{n}">{article_html}</div><div class="t"><p>{generate_text(-n, comment_word_count)}</p></div>'

    misleading_page = make_page(9, 10, 200)
    other_template = f"<div class=v><p>{ONE}</p></div>"
    cases = [
        (f"https://A.test/{n}", make_page(n, 60, 5), generate_text(n, 60))
        for n in range(1, 8)
    ]
    cases += [
        ("https://a.test/9", misleading_page, generate_text(9, 10)),
        ("https://alone.test/9", misleading_page, generate_text(-9, 200)),
        ("https://a.test/other", other_template, ONE),
    ]
    pages = documents(
        ((n, url, html) for n, (url, html, _) in enumerate(cases)), PAGE_SCHEMA
    )
    extracted_df = extract_main_text(pages).select("url", "text")
    assert_same_rows(extracted_df, [(url, text) for url, _, text in cases])


def test_handles_edge_case_rows_and_tied_votes():
    long_text = generate_text("long", 30_000)
    cases = [
        (1, "x://a/", None, ""),
        (2, "x://a/", "", ""),
        (3, "x://a/", f"<nav>{MENU}</nav>", ""),
        (None, None, "<p>😀 é</p>", "😀 é"),
        (4, "no host", f"<article>{long_text}", long_text),
        *[(5, "x://a/", f"<div class=x>{ONE}</div>", ONE)] * 2,
        *[(6, "x://a/", f"<div class=y>{TWO}</div>", TWO)] * 2,
    ]
    assert_same_rows(
        extract_main_text(documents([case[:3] for case in cases], PAGE_SCHEMA)),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_empty_input_returns_no_rows():
    assert extract_main_text(documents([], PAGE_SCHEMA)).isEmpty()
