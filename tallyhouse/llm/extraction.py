"""Main content extraction from web pages using tag path ratios (Wu et al., 2013).

Content is concentrated in a few paths whose nodes are dense in text and punctuation. Boilerplate
such as menus and notices has many nodes with little of either. Pages are processed independently,
so no shuffle is needed.
"""

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, make_valid_utf8

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.markup import ARTICLE_TAGS, Block, TagPath, parse_blocks

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_ROOT_TAGS = frozenset(("", "html", "body"))
_CONTAINER_TAGS = frozenset(("div", "section", "td"))
# Fraction of its parent's metrics that a container inherits outside an article element.
_CONTAINER_DECAY = 0.5
# Score multiplier for paths outside the page's article element.
_OUTSIDE_WEIGHT = 0.02
_MAX_LINK_SHARE = 0.8


def extract_content_blocks(html: str, threshold: float = 0.3) -> list[str]:
    """Return the text blocks whose path scores at least ``threshold`` times the top score."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return []
    metrics, is_eligible = _compute_path_metrics(paths, blocks)
    scores = _score_paths(
        paths, _smooth_path_metrics(paths, metrics) * is_eligible[:, None]
    )
    is_content = (scores > 0) & (scores >= threshold * scores.max())

    def is_content_heading(block: Block, next_block: Block) -> bool:
        path = paths[block.path]
        return (
            path.tag == "h1" and not path.in_furniture and is_content[next_block.path]
        )

    return [
        block.text
        for block, next_block in zip(blocks, [*blocks[1:], blocks[-1]])
        if is_content[block.path] or is_content_heading(block, next_block)
    ]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, in page order.

    Character references are decoded, and whitespace within a block collapses to one space. Tied
    paths are kept or dropped together. Null HTML and boilerplate-only pages produce an empty
    string. Text without any markup is treated as one block.
    """

    def extract(html: str) -> tuple[str]:
        return (separator.join(extract_content_blocks(html, threshold)),)

    return with_computed_columns(
        pages, extract, "text string", make_valid_utf8(text_or_empty("html"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every crawled page as plain text."""
    extracted = extract_main_text(corpus.pages(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _compute_path_metrics(
    paths: Sequence[TagPath], blocks: Sequence[Block]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's text and punctuation counts (total and per node) and its eligibility."""
    path_indices = [block.path for block in blocks]

    def sum_by_path(values: Sequence[int] | None) -> np.ndarray:
        return np.bincount(path_indices, values, len(paths))

    n_nodes = np.maximum(sum_by_path(None), 1)
    n_chars = sum_by_path([len(block.text) for block in blocks])
    n_link_chars = sum_by_path([block.linked for block in blocks])
    n_punct = sum_by_path(
        [len(_PUNCTUATION.findall(block.text)) + 1 for block in blocks]
    )
    is_boilerplate = np.array([path.in_furniture for path in paths])
    is_eligible = ~is_boilerplate & (n_link_chars < _MAX_LINK_SHARE * n_chars)
    n_plain_chars = n_chars - n_link_chars
    metrics = np.column_stack(
        [n_plain_chars, n_plain_chars / n_nodes, n_punct, n_punct / n_nodes]
    )
    return metrics * is_eligible[:, None], is_eligible


def _smooth_path_metrics(paths: Sequence[TagPath], metrics: np.ndarray) -> np.ndarray:
    """Propagate each path's metrics across its container so headings stay with their text."""
    smoothed = metrics.copy()
    article_indices = [0] * len(paths)
    for i, path in enumerate(paths):
        article_indices[i] = (
            i if path.tag in ARTICLE_TAGS else article_indices[path.parent]
        )
        container = article_indices[i] or (
            i if path.tag in _CONTAINER_TAGS else path.parent
        )
        smoothed[container] = np.maximum(smoothed[container], metrics[i])
    for i, path in enumerate(paths):
        parent = paths[path.parent]
        if path.tag not in _CONTAINER_TAGS or parent.in_article:
            smoothed[i] = np.maximum(smoothed[i], smoothed[path.parent])
        elif parent.tag not in _ROOT_TAGS:
            smoothed[i] = np.maximum(
                smoothed[i], _CONTAINER_DECAY * smoothed[path.parent]
            )
    return smoothed


def _score_paths(paths: Sequence[TagPath], metrics: np.ndarray) -> np.ndarray:
    """Score each path by the geometric mean of its metrics, downweighted outside the article."""
    scores = metrics.prod(axis=1) ** (1 / metrics.shape[1])
    in_article = np.array([path.in_article for path in paths])
    return np.where(in_article, scores, _OUTSIDE_WEIGHT * scores)
