"""Test main text extraction on synthetic pages, both per page and by host-level consensus."""

from collections import Counter
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from countwise.llm.html_extraction import extract_main_text, select_content_paths
from countwise.llm.page_outline import PageOutline
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id long, url string, html string"
PIECES = "<div> </div> <p> </p> <li> <ul> </ul> <a> <td> <table> <nav> <main> <![ <!-- --> < & x"


def own_text(html: str) -> str:
    outline = PageOutline(html)
    return outline.text(outline.best_path())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><h1> A\n title</h1><p><b>1<br>2<p>th<i>re</i>e",
            "A title\n\n1 2\n\nthree",
        ),
        ("<p>caf&eacute; &amp;amp; &#x1F642; &lt;b&gt;", "café &amp; 🙂 <b>"),
        (
            "<title>t</title><style>p{}</style><script>a='</p>b'</script><!-- c -->text",
            "text",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>a<footer>f</footer>",
            "T\n\na",
        ),
        (
            "<main>a<div class='ad-slot'>buy</div>b<form>m<input></form><aside>c</aside>",
            "a\n\nb",
        ),
        (
            "<article>a</article><div id=comments><article>a much longer reply</article></div>",
            "a",
        ),
        (
            "<div class='has-sidebar'><article class='tag-cookies'>a<p hidden>b</p></article>",
            "a",
        ),
        (
            "<form><div class=menu>m</div><article><p>in a form</article></form>",
            "in a form",
        ),
        (
            "<article><ul><li class=share>x<li>a<li>b</ul><p><a>c</a></article>",
            "a\n\nb\n\nc",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>no container at all",
            "no container at all",
        ),
        (
            "<div class=cookieNotice>a long notice about cookies</div><div>short</div>",
            "short",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(13),
)
def test_extracts_main_text_from_single_page(html, text):
    assert own_text(html) == text


@given(st.lists(st.sampled_from(PIECES.split())).map("".join))
def test_handles_malformed_html(html):
    assert "\n\n\n" not in own_text(html)


def make_templated_page(page_id: int, n_boilerplate_words: int) -> tuple:
    html = f"""<div class=w><div class='x{page_id} q'><p>{generate_text(page_id, 40)}</div>
    <div class=z><p>{generate_text(-1, n_boilerplate_words)}</div></div>"""
    return page_id, f"https://{'WWW.' * (page_id % 2)}blog.example/{page_id}", html


def test_host_consensus_overrides_outlier_page(spark, limit_broadcasts):
    rows = [make_templated_page(page_id, 5) for page_id in range(1, 9)] + [
        make_templated_page(9, 200)
    ]
    other_template = (
        10,
        "http://blog.example/about",
        "<section class=k>about us</section>",
    )
    pages = table(spark, [*rows, other_template], SCHEMA)
    expected = {page_id: generate_text(page_id, 40) for page_id in range(1, 10)} | {
        10: "about us"
    }
    assert own_text(rows[-1][2]) != expected[9]
    assert {
        (r.host, r.path, r.votes) for r in select_content_paths(pages).collect()
    } == {
        ("blog.example", "body > div.w > div.q.x*", 8),
        ("blog.example", "body > section.k", 1),
    }
    assert {
        row.page_id: row.text for row in extract_main_text(pages).collect()
    } == expected
    limit_broadcasts(10)
    assert {
        row.page_id: row.text for row in extract_main_text(pages).collect()
    } == expected


def test_minority_template_keeps_its_consensus_path(spark, limit_broadcasts):
    rows = [make_templated_page(page_id, 5) for page_id in range(1, 9)] + [
        make_templated_page(9, 200)
    ]
    other_templates = [
        (0, "http://blog.example/", f"<div class=t{c}>other</div>")
        for c in ascii_lowercase
    ]
    other_host_page = (10, "http://elsewhere.example/", rows[-1][2])
    pages = table(spark, [*rows, *other_templates * 10, other_host_page], SCHEMA)
    expected = {n: generate_text(n, 40) for n in range(1, 10)} | {
        0: "other",
        10: generate_text(-1, 200),
    }
    assert {
        row.page_id: row.text for row in extract_main_text(pages).collect()
    } == expected
    content_paths = select_content_paths(pages)
    assert content_paths.filter("host = 'blog.example'").count() == 27
    limit_broadcasts(10)
    actual = extract_main_text(pages, content_paths).collect()
    assert len(actual) == 270 and {row.page_id: row.text for row in actual} == expected


def test_returns_one_result_per_edge_case_row(spark):
    long_text = generate_text(1, 30_000)
    rows = [(1, None, None), (None, "no url", ""), (2, "http://[", f"<p>{long_text}")]
    rows += [(3, "", "a")] * 2
    actual = (
        extract_main_text(table(spark, rows, SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, long_text): 1,
        (3, "a"): 2,
    }
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []
