"""Tests for parsing, inference and extraction on synthetic page layouts unseen in training."""

import html
import re
from itertools import product

import numpy as np
import pytest

from filinghouse.llm import html_extraction, queries
from filinghouse.llm.html_tree import parse_html
from filinghouse.llm.tree_crf import Forest, sum_product
from tests.llm.texts import prose, read_pandas, table, add_conflicting_columns
from tests.support import collect_sorted

A, B, C, OTHER = (
    f"{prose(seed, n_words)}." for seed, n_words in enumerate((70, 45, 6, 18))
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All our other stories</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        <h1>Title</h1></header><p>{A}</p><aside><p>{OTHER}</p></aside><p>{B}<p>{C}</p>
        <footer>{OTHER}</footer></article><section id=comments><article><p>{OTHER * 20}</p>
        </article></section></main><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<div id=cookieBar>{OTHER}<button>OK</button></div><div class="page has-sidebar">
        <div class=story><h1>Title</h1><div class=story-text><p>{A}</p><div class=ad-slot>{OTHER}
        </div><p>{B}</p><p>{C}</p></div><form><p>{OTHER}</p></form></div>
        <div class=sidebar><p>{OTHER}</p></div></div>""",
    "unnamed": f"""<div class=x1>{LINKS}</div><div class=x2>{OTHER}</div><div class=x3><div>
        <h1>Title</h1><p>{A}</p><p>{B}</p>{LINKS}<p>{C}</p></div><div><h3>More</h3><p>{OTHER}</p>
        {LINKS}</div></div><div>&copy; {OTHER}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{A}<br><br>{B}<br>{C}<td>{OTHER}{LINKS}
        <tr><td>&copy; Site</table>""",
    "long thread": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div>
        <div><h3>Readers</h3>{f"<div><div>Someone wrote:</div><p>{OTHER * 3}</div>" * 8}</div>""",
    "teasers": f"""<div id=content><article><h1>Title</h1><p>{A}<p>{B}<p>{C}</article>
        <div>{f"<article><h2><a href=/>Next</a></h2><p>{OTHER}</article>" * 3}</div></div>""",
    "bare": f"<h1>Title</h1><p>{A}<p>{B}<p>{C}",
    "sections": f"""<form><nav>{LINKS}</nav><article><h1>Title</h1><section><p>{A}</section>
        <section><div><blockquote>{B}</blockquote></div></section><ul><li>{C}</ul></article>
        <div><p>{OTHER}</p></div></form>""",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return html_extraction.fit_to_markup(queries.read_table(spark, small_data, "pages"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#x41;&copy;",
            ["a bc d", "<e> &amp; A©"],
        ),
        (
            '<script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<br>d',
            ["ac", "d"],
        ),
        (
            '<p title="a>b">1 < 2</i></div><p hidden>x<p>y<svg><text>z</svg>',
            ["1 < 2", "y"],
        ),
        (
            '<div style="display: none"><p>x</p></div><title>t</title>a<p class="cut',
            ["a"],
        ),
        (
            "<div>" * 5000 + "deep" + "<b>" * 5000 + "</i>" * 5000 + "<!-- open",
            ["deep"],
        ),
        (f"&#{'9' * 5000};&#xD800;", ["\ufffd\ufffd"]),
    ],
    ids=["references", "scripts", "stray", "cut", "deep", "no character"],
)
def test_parses_visible_blocks_from_malformed_html(markup, blocks):
    assert [text for text in parse_html(markup).texts if text] == blocks


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    forest = Forest(
        parents, np.array([0, 1, 1, 2, 2, 3, 0, 1]), rng.integers(0, 2, 8), None
    )
    scores = rng.normal(size=8)
    potentials = rng.normal(size=(2, 2, 2))
    states = np.array(list(product([0, 1], repeat=8)))
    counts = np.zeros((len(states), 2, 2, 2))
    for node in np.flatnonzero(forest.depths):
        counts[
            range(len(states)),
            forest.links[node],
            states[:, parents[node]],
            states[:, node],
        ] += 1
    weights = np.exp(states @ scores + np.tensordot(counts, potentials, 3))
    marginals, expected_counts = sum_product(forest, scores, potentials)
    assert marginals == pytest.approx(np.average(states, axis=0, weights=weights))
    assert expected_counts == pytest.approx(np.average(counts, axis=0, weights=weights))


def test_extracts_same_article_from_unseen_layouts(spark, model):
    pages = table(spark, "name string, html string", LAYOUTS.items())
    text_by_layout = dict(
        collect_sorted(html_extraction.extract(pages, model), "name", "text")
    )
    assert text_by_layout == dict.fromkeys(LAYOUTS, f"Title\n{A}\n{B}\n{C}")


@pytest.mark.parametrize("unclosed", ["<div>", "<span>", "<font>"])
def test_removes_boilerplate_under_deeply_nested_unclosed_tags(spark, model, unclosed):
    page = f"""{unclosed * 300}<nav>{LINKS}</nav><article><h1>Title</h1><p>{A}</p>
        <p hidden>{OTHER}</p><p>{B}</p></article><footer><p>{OTHER}</p></footer>"""
    extracted = html_extraction.extract(table(spark, "html string", [(page,)]), model)
    assert collect_sorted(extracted, "text") == [(f"Title\n{A}\n{B}",)]


def test_extracts_article_from_every_page(spark, medium_data):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in blocks))
        )

    assert collect_sorted(queries.page_texts(spark, medium_data)) == sorted(
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in read_pandas(medium_data, "pages").itertuples()
    )


def test_handles_edge_case_rows_with_empty_training_set(spark):
    empty_df = table(spark, "html string", [])
    model = html_extraction.fit_to_markup(empty_df)
    long_page = f"<article>{f'<p>{A}' * 3000}</article>"
    htmls = [None, "", f"<nav>{LINKS}</nav>", long_page, *["<article>😀</article>"] * 2]
    pages = add_conflicting_columns(
        table(spark, "html string", zip(htmls)), "text", "n_chars"
    )
    sizes = [
        size
        for (size,) in collect_sorted(html_extraction.extract(pages, model), "n_chars")
    ]
    assert sizes == [0, 0, 0, 1, 1, 3000 * (len(A) + 1) - 1]
    assert html_extraction.extract(empty_df, model).isEmpty()
