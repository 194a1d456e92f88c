"""Main text of web pages by gradient-boosted trees over the nodes of a page.

Each element is described by its tag and attribute words and those of its
ancestors, its depth, the density of text and links in its subtree, and its
siblings.  Boosted trees, learned from pages with known main text, give each
element a margin: positive if it holds main text.  The elements are not judged
one by one: of all choices in which every kept element stands in a kept parent, the
one with the best sum of margins is taken.

Text: character references are decoded, white space within a block becomes one
space, blocks are trimmed and joined by a line feed in page order.

Defined cases: a null or empty page has no text, as has a page without an article;
text outside of all elements counts as the body's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.dom import BLOCKS, SILENT, Node, elements, node_features, parse
from claimlens.llm.page_layouts import CONTENT_LETTERS, Page
from claimlens.llm.trees import Leaf, leaves
from claimlens.sources.tables import read_table

TRAINING_PAGES, TREES, DEPTH = 1500, 30, 5
#: Nodes whose margins are computed at once.
NODES = 20_000


def labelled_nodes(pages: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features of all nodes of the training pages, and whether they hold main text."""
    features, labels = [], []
    for seed in range(pages):
        nodes = elements(parse(Page(seed).html()))
        holds = np.zeros(len(nodes))
        for node in reversed(nodes):
            own = any(isinstance(c, str) and any(x in CONTENT_LETTERS for x in c) for c in node.children)
            holds[node.order] = own or holds[node.order]
            if node.parent and holds[node.order]:
                holds[node.parent.order] = 1
        features.append(node_features(nodes))
        labels.append(holds)
    return np.vstack(features), np.concatenate(labels)


def learn_margins(spark: SparkSession, pages: int = TRAINING_PAGES) -> list[Leaf]:
    """Boosted trees as rules, each with what it adds to the margin."""
    features, labels = labelled_nodes(pages)
    nodes, length = features.shape
    rows = spark.createDataFrame(pa.table({"label": labels, "row": pa.ListArray.from_arrays(
        np.arange(0, nodes * length + 1, length, dtype=np.int32), features.ravel())}))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=5).fit(
        rows.select("label", array_to_vector("row").alias("features")).coalesce(4))
    return leaves(model.toDebugString)


def node_margins(features: np.ndarray, rules: list[Leaf]) -> np.ndarray:
    margins = np.zeros(len(features))
    columns = np.ascontiguousarray(features.T)
    above: dict[tuple[int, float], np.ndarray] = {}
    for rule in rules:
        met = np.ones(len(features), bool)
        for c in rule.conditions:
            test = above.get((c.feature, c.threshold))
            if test is None:
                test = above[c.feature, c.threshold] = columns[c.feature] > c.threshold
            met &= test if c.above else ~test
        margins[met] += rule.value
    return margins


def kept_nodes(nodes: list[Node], margins: np.ndarray) -> np.ndarray:
    """The best choice of elements in which the parent of each kept one is kept."""
    keep, drop = margins.copy(), -margins
    for node in reversed(nodes):
        if node.parent:
            i, up = node.order, node.parent.order
            keep[up] += max(keep[i], drop[i])
            drop[up] += drop[i]
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = keep[i] > drop[i] and (node.parent is None or kept[node.parent.order])
    return kept


def text_of(root: Node, kept: np.ndarray) -> str:
    """Text of the kept elements, a line for each block."""
    blocks, now, stack = [], [], [root]

    def close():
        if words := "".join(now).split():
            blocks.append(" ".join(words))
        now.clear()

    while stack:
        item = stack.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            now.append(item)
        elif item.tag == "br":
            now.append(" ")
        elif item.tag not in SILENT and kept[item.order]:
            if item.tag in BLOCKS:
                close()
                stack.append(None)
            stack += reversed(item.children)
    close()
    return "\n".join(blocks)


def main_texts(pages: list[str | None], rules: list[Leaf]) -> list[str]:
    """Main text of each page."""
    found: list[str] = []
    trees: list[tuple[Node, list[Node]]] = []
    features: list[np.ndarray] = []

    def judge():
        margins, at = node_margins(np.vstack(features), rules), 0
        for root, nodes in trees:
            found.append(text_of(root, kept_nodes(nodes, margins[at:at + len(nodes)])))
            at += len(nodes)
        trees.clear()
        features.clear()

    for html in pages:
        root = parse(html or "")
        nodes = elements(root)
        trees.append((root, nodes))
        features.append(node_features(nodes))
        if sum(map(len, features)) >= NODES:
            judge()
    if trees:
        judge()
    return found


def extract_articles(pages: DataFrame, rules: list[Leaf], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of pages (column ``html``) with ``text`` and ``n_chars``."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(main_texts(batch.to_list(), rules), dtype=object)

    return pages.select(*keep, extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return extract_articles(read_table(spark, folder, "pages"), learn_margins(spark), ["page_id", "url"])
