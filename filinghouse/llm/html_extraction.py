"""Extract the main text of web pages using a conditional random field (CRF) over the DOM tree."""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filinghouse.llm.arrays import lengths_to_bounds
from filinghouse.llm.html_features import LINK_KINDS, extract_features
from filinghouse.llm.html_restyling import generate_page
from filinghouse.llm.html_tree import FURNITURE, Tree, parse_html
from filinghouse.llm.sampling import sample_texts
from filinghouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from filinghouse.llm.tree_crf import UNLABELLED, TreeCrf, train_crf
from filinghouse.scratch import cut_lineage

# Words reused in synthetic pages are truncated to this length to keep those pages small.
_WORD_CHARS = 12


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` from a page's ``article`` element, or null unless it has exactly one.

    This provides weak labels when no hand-labelled pages are available.
    """

    def label_batch(htmls: pa.Array) -> Columns:
        return [[_extract_article_text(parse_html(html)) for html in htmls.to_pylist()]]

    return with_computed_columns(
        pages, sanitize_text("html"), label_batch, "main_text string"
    )


def fit(
    labelled: DataFrame, sample_bytes: int = 1 << 20, n_synthetic: int = 600
) -> TreeCrf:
    """Train on at most ``sample_bytes`` of pages with ``html`` and ``main_text`` columns.

    A text node is labelled as content if it is a line of ``main_text``; element states are
    marginalised out. Pages with a null label only supply words for the ``n_synthetic`` generated
    pages, which add layout variety and are the only training data if there are no labels.
    """
    sample = _sample_pages(labelled, sample_bytes, keep=["main_text"])
    pages = sorted(sample.select(sanitize_text("html"), "main_text").collect(), key=str)

    trees, labels = [], []
    for html, main_text in chain(
        pages, _generate_synthetic_pages([html for html, _ in pages], n_synthetic)
    ):
        if main_text is not None:
            trees.append(tree := parse_html(html))
            lines = set(main_text.split("\n"))
            labels += [
                int(text in lines) if text else UNLABELLED for text in tree.texts
            ]
    return train_crf(extract_features(trees), np.array(labels), LINK_KINDS)


def fit_to_markup(pages: DataFrame, sample_bytes: int = 1 << 19) -> TreeCrf:
    """Train on at most ``sample_bytes`` of ``html``, using labels derived from its markup."""
    labelled = cut_lineage(
        label_by_markup(_sample_pages(pages, sample_bytes)).coalesce(1)
    )
    return fit(labelled, 2 * sample_bytes)


def extract(pages: DataFrame, model: TreeCrf, threshold: float = 0.5) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, and its code point count as ``n_chars``.

    Blocks whose marginal probability of being content exceeds ``threshold`` are joined with
    newlines in document order. Pages that are null, empty or have no content yield an empty
    string. Rows are processed independently without a shuffle, so duplicates get the same result.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        trees = [parse_html(html) for html in htmls.to_pylist()]
        is_content = model.marginals(extract_features(trees)) > threshold
        masks = np.split(
            is_content, lengths_to_bounds([len(tree.texts) for tree in trees])[1:-1]
        )
        texts = [
            "\n".join(filter(None, compress(tree.texts, mask.tolist())))
            for tree, mask in zip(trees, masks)
        ]
        return texts, [len(text) for text in texts]

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string, n_chars long"
    )


def _sample_pages(
    pages: DataFrame, max_bytes: int, keep: Sequence[str] = ()
) -> DataFrame:
    eligible_pages = pages.filter(F.octet_length("html") <= max_bytes)
    return sample_texts(eligible_pages, max_bytes, "html", keep=keep)


def _extract_article_text(tree: Tree) -> str | None:
    if tree.tags.count("article") != 1:
        return None
    in_article = [False]
    for parent, tag, hint in zip(tree.parents[1:], tree.tags[1:], tree.hints[1:]):
        in_article.append(
            hint != FURNITURE and (tag == "article" or in_article[parent])
        )
    return "\n".join(filter(None, compress(tree.texts, in_article)))


def _generate_synthetic_pages(
    htmls: list[str], count: int
) -> Iterator[tuple[str, str]]:
    htmls = htmls[:count] or [""]
    for html in htmls:
        words = [
            word[:_WORD_CHARS]
            for text in parse_html(html).texts
            for word in text.split()
        ]
        for seed in range(math.ceil(count / len(htmls))):
            yield generate_page(words, xxh64_intdigest(html.encode(), seed))
