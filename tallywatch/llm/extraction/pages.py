"""Label pages, train the content model, and extract main text from HTML.

A labelled page has ``html`` and ``main_text`` columns, with one block per line in ``main_text``.
"""

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.extraction.dom import CONTENT_CUES, Node, parse
from tallywatch.llm.extraction.tree_model import ContentModel, Forest
from tallywatch.llm.rows import empty_if_null, sample_training_rows
from tallywatch.llm.tasks import apply_batch_udf

MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_PAGE_BYTES = 200_000


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    html_column: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """Set ``text`` to the blocks whose content probability exceeds ``threshold``.

    Character references are decoded, whitespace within each block is collapsed, and blocks are
    trimmed and joined with newlines in document order; ``<br>`` ends a block. Each page is
    processed independently and in full, regardless of length or depth, without a shuffle. Null or
    empty pages and pages without an article produce empty text. Other columns are preserved, and
    empty input produces empty output.
    """

    def extract_batch(html_batch: list[str]) -> list[str]:
        trees = list(map(parse, html_batch))
        is_content = iter((model.marginals(Forest(trees)) > threshold).tolist())
        return [
            "\n".join(node.text for node in nodes if next(is_content) and node.text)
            for nodes in trees
        ]

    return pages.withColumn(
        "text",
        apply_batch_udf(empty_if_null(html_column), "string", lambda: extract_batch),
    )


def train_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> ContentModel:
    """Fit a content model on a hash-based sample of up to ``max_pages`` labelled pages.

    Pages larger than ``max_page_bytes`` or with a null ``html`` or ``main_text`` are excluded. If
    no pages remain, the resulting model extracts nothing.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = sorted(
        _sample_training_pages(valid_pages, max_pages, max_page_bytes).collect()
    )
    trees = [parse(page.html) for page in sample]
    labels = [
        label
        for nodes, page in zip(trees, sample)
        for label in _label_nodes(nodes, page.main_text)
    ]
    return ContentModel.fit(Forest(trees), labels)


def label_by_markup(
    pages: DataFrame, max_pages: int, max_page_bytes: int = MAX_TRAINING_PAGE_BYTES
) -> DataFrame:
    """Label up to ``max_pages`` pages that have exactly one ``<article>``, using its text."""

    def make_labeller() -> Callable[[list], list]:
        return lambda html_batch: [
            _extract_marked_article(parse(html)) for html in html_batch
        ]

    article_pages = pages.select("html").where(F.col("html").contains("<article"))
    sample = _sample_training_pages(article_pages, max_pages, max_page_bytes)
    return sample.withColumn(
        "main_text", apply_batch_udf(F.col("html"), "string", make_labeller)
    )


def _sample_training_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int
) -> DataFrame:
    return sample_training_rows(
        pages.where(F.octet_length("html") <= max_page_bytes), "html", max_pages
    )


def _extract_marked_article(nodes: Sequence[Node]) -> str | None:
    if sum(node.tag == "article" for node in nodes) != 1:
        return None
    in_article = [False]
    in_boilerplate = [False]
    lines = []
    for node in nodes[1:]:
        is_boilerplate = in_article[node.parent] and not node.cues <= CONTENT_CUES
        in_article.append(in_article[node.parent] or node.tag == "article")
        in_boilerplate.append(in_boilerplate[node.parent] or is_boilerplate)
        if (
            node.text
            and in_article[-1]
            and (not in_boilerplate[-1] or nodes[node.parent].tag == "h1")
        ):
            lines.append(node.text)
    return "\n".join(lines)


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[bool]:
    """Label each node True if it or a descendant aligns with a line of ``main_text``."""
    leaf_indices = [i for i, node in enumerate(nodes) if node.text]
    matcher = SequenceMatcher(
        None, [nodes[i].text for i in leaf_indices], main_text.split("\n"), False
    )
    labels = [False] * len(nodes)
    for start, _, n_lines in matcher.get_matching_blocks():
        for i in leaf_indices[start : start + n_lines]:
            while i >= 0 and not labels[i]:
                labels[i], i = True, nodes[i].parent
    return labels
