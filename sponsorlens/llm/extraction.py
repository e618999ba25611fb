"""Extract the main text of web pages using a graphical model over each page's DOM tree.

A node's label indicates whether it contains any main text. Parent-child potentials propagate
evidence in both directions: content paragraphs raise their container's probability, and a container
that looks like a comment section lowers the probability of its paragraphs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, udf, xxhash64

from sponsorlens.llm import arrays, dom, tree_model
from sponsorlens.llm.page_features import classify_roles, node_features
from sponsorlens.llm.page_layouts import compose_page
from sponsorlens.llm.workers import ship_package, with_text_results

TRAINING_PAGES = 1000
TRAINING_PAGE_NODES = 2000

_RESULT_SCHEMA = pa.schema({"text": pa.string(), "confidence": pa.float64()})


@dataclass(frozen=True)
class ContentModel:
    """A content classifier with one row of weights per known feature and a final zero row for unknown features."""

    feature_numbers: dict[str, int]
    weights: np.ndarray

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main `text` of each full `html` page, and the mean marginal of its blocks as `confidence`.

        The text contains every block with a content probability above 0.5, one per line in document order.
        Existing output columns are overwritten, and only `html` is read. Pages that are null, empty
        or have no content produce empty text and null confidence. Malformed HTML is tolerated.
        """
        return with_text_results(
            pages, "html", self._extract_batch, _RESULT_SCHEMA, slice_bytes=2**19
        )

    def marginals(self, trees: Sequence[list[dom.Node]]) -> list[np.ndarray]:
        """Return each node's probability of containing main text, as one array per page."""
        unknown_id = len(self.feature_numbers)
        bounds = arrays.sizes_to_bounds([len(nodes) for nodes in trees])
        feature_names = chain.from_iterable(
            chain.from_iterable(map(node_features, trees))
        )
        features = np.array(
            [self.feature_numbers.get(name, unknown_id) for name in feature_names]
        ).reshape(bounds[-1], -1)
        parents = np.array([node.parent for nodes in trees for node in nodes])
        return np.split(
            _build_forest(parents, bounds, features).marginals(self.weights),
            bounds[1:-1],
        )

    def _extract_batch(self, pages: pa.Array) -> tuple[list, list]:
        trees = [_parse_page(page) for page in pages.to_pylist()]
        texts, confidences = [], []
        for nodes, marginals in zip(trees, self.marginals(trees)):
            content_indices = [
                index
                for index in np.flatnonzero(marginals > 0.5).tolist()
                if nodes[index].text
            ]
            texts.append("\n".join(nodes[index].text for index in content_indices))
            confidences.append(
                min(marginals[content_indices].mean(), 1.0) if content_indices else None
            )
        return texts, confidences


def train_content_model(
    labelled_pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_nodes: int = TRAINING_PAGE_NODES,
    penalty: float = 0.3,
    iterations: int = 80,
) -> ContentModel:
    """Train a model on `html` and its ground-truth `main_text`, which has one block per line.

    Samples up to `max_pages` pages by hash, then skips those with more than `max_page_nodes` nodes.
    Rows with a null in either column are ignored. Raises `ValueError` if no pages remain.
    """
    ship_package(labelled_pages.sparkSession)

    @udf(
        "struct<parents: array<int>, labels: array<int>, features: array<string>>",
        useArrow=True,
    )
    def build_example(html: str, main_text: str) -> tuple:
        nodes = dom.parse(html)
        if len(nodes) > max_page_nodes:
            return [], [], []
        return (
            [node.parent for node in nodes],
            _label_nodes(nodes, main_text),
            list(chain(*node_features(nodes))),
        )

    hashed_pages = labelled_pages.select(
        "html", "main_text", xxhash64("html", "main_text").alias("draw")
    ).dropna()
    sample = (
        hashed_pages.orderBy("draw")
        .limit(max_pages)
        .repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    examples = (
        sample.select("draw", inline(array(build_example("html", "main_text"))))
        .toArrow()
        .sort_by("draw")
    )
    parents, labels, feature_names = (
        pc.list_flatten(examples[name]).combine_chunks()
        for name in examples.column_names[1:]
    )
    if not len(parents):
        raise ValueError("There is no labelled page to learn from")
    encoded = feature_names.dictionary_encode()
    bounds = arrays.sizes_to_bounds(
        pc.list_value_length(examples["parents"]).to_numpy()
    )
    forest = _build_forest(
        parents.to_numpy(), bounds, encoded.indices.to_numpy().reshape(len(parents), -1)
    )
    weights = tree_model.fit(
        forest, labels.to_numpy(), len(encoded.dictionary) + 1, penalty, iterations
    )
    return ContentModel(
        {name: index for index, name in enumerate(encoded.dictionary.to_pylist())},
        weights,
    )


def label_by_markup(pages: DataFrame, sample_pages: int = 200) -> DataFrame:
    """Derive weak labels from the markup of a sample of pages, returning `html` and `main_text`.

    Only pages with exactly one `<article>` are kept. The label is the article's text, excluding boilerplate.
    """
    sample = pages.select("html").dropna().orderBy(xxhash64("html")).limit(sample_pages)

    def label_batch(batch: pa.Array) -> list[list]:
        return [
            [_extract_article_text(_parse_page(page)) for page in batch.to_pylist()]
        ]

    return with_text_results(
        sample, "html", label_batch, pa.schema({"main_text": pa.string()})
    ).dropna()


def generate_synthetic_pages(spark: SparkSession, count: int = 800) -> DataFrame:
    """Generate `html` and `main_text` for synthetic pages using the layouts in `page_layouts`."""
    ship_package(spark)
    compose_page_udf = udf(
        compose_page, "struct<html: string, main_text: string>", useArrow=True
    )
    return spark.range(count).select(inline(array(compose_page_udf("id"))))


def _parse_page(page: bytes | None) -> list[dom.Node]:
    return dom.parse((page or b"").decode(errors="replace"))


def _build_forest(
    parents: np.ndarray, bounds: np.ndarray, features: np.ndarray
) -> tree_model.Forest:
    """Combine page trees into one forest, converting per-page parent indices to global indices."""
    return tree_model.Forest(
        np.where(parents < 0, -1, parents + np.repeat(bounds[:-1], np.diff(bounds))),
        features,
    )


def _extract_article_text(nodes: list[dom.Node]) -> str | None:
    if sum(node.tag == "article" for node in nodes) != 1:
        return None
    content_mask = [False] * len(nodes)
    roles = classify_roles(nodes)
    for index, node in enumerate(nodes[1:], 1):
        content_mask[index] = (
            content_mask[node.parent] or node.tag == "article"
        ) and roles[index] != "furniture"
    return (
        "\n".join(
            node.text
            for node, is_content in zip(nodes, content_mask)
            if is_content and node.text
        )
        or None
    )


def _label_nodes(nodes: list[dom.Node], main_text: str) -> list[int]:
    """Assign label 1 to text blocks that align with `main_text` and to their ancestors, and 0 to all other nodes."""
    block_indices = [index for index, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(nodes)
    matcher = SequenceMatcher(
        None, [nodes[index].text for index in block_indices], lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        for index in block_indices[start : start + size]:
            labels[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    return labels
