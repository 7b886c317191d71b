"""Extract the main text from web pages using a minimum cut over their text blocks.

Two small networks are trained on labelled pages. The first selects each page's lead block, the one
most likely to be article prose. The second predicts each block's log-odds of being content from
its text features and the markup on its path to the lead; these become its capacity to the source
or sink. Smoothness edges connect blocks that are adjacent or close in the tree, with weights learned
jointly with the second network. The minimum cut therefore keeps a short line between paragraphs
and drops a sentence between menus. No single tag, class or id determines the result.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from pinpost.llm.batches import slice_batches
from pinpost.llm.block_classifier import (
    BlockClassifier,
    fit_classifier,
    build_feature_matrix,
)
from pinpost.llm.html_blocks import parse_pages
from pinpost.llm.html_features import Layout
from pinpost.llm.min_cut import find_source_side

SAMPLE_PAGES = 2_000
BLOCK_SEPARATOR = "\n\n"

_SLICE_BYTES = 2**20
# Compute the flow in fixed-point integers so that ties are exact.
_FIXED_POINT_SCALE = 1000


class PageModel(NamedTuple):
    """The lead and content block classifiers. ``block.ties`` holds the edge feature weights."""

    lead: BlockClassifier
    block: BlockClassifier

    def main_texts(self, pages: Iterable[str | None]) -> list[str]:
        """Return each page's main text by joining the blocks on the source side of its minimum cut."""
        layout = Layout(parse_pages(pages))
        scores = _units(
            self.block.odds(
                layout.features_beside(_find_lead_blocks(layout, self.lead))
            )
        ).tolist()
        edges = layout.ties()
        offsets = layout.pages.bounds
        texts = layout.pages.texts
        edge_weights = _units(
            build_feature_matrix(layout.tie_features(edges)) @ self.block.ties
        )
        weighted_edges = np.vstack(
            (edges - offsets[layout.page_of[edges]], edge_weights)
        ).T.tolist()
        edge_offsets = np.searchsorted(edges[0], offsets)
        page_texts = []
        for start, end, edge_start, edge_end in zip(
            offsets, offsets[1:], edge_offsets, edge_offsets[1:]
        ):
            is_content = find_source_side(
                scores[start:end], weighted_edges[edge_start:edge_end]
            )
            page_texts.append(
                BLOCK_SEPARATOR.join(compress(texts[start:end], is_content))
            )
        return page_texts


def train(labelled_df: DataFrame, sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Train a model on at most ``sample_pages`` rows of ``html`` and its main ``text``.

    A block is labelled as content if it matches one of the blocks in ``text``. Rows with a null are
    skipped, and a model trained on no pages extracts nothing. Pages from
    ``page_layouts.generate_example_pages`` can replace or supplement labelled data.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample_df = (
        valid_df.orderBy(xxhash64("html", "text")).limit(sample_pages).coalesce(1)
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        model = fit_model([row["html"] for row in rows], [row["text"] for row in rows])
        yield pa.record_batch({"layers": [pickle.dumps([*map(tuple, model)])]})

    if not (
        model_rows := sample_df.mapInArrow(fit_partition, "layers binary").collect()
    ):
        return fit_model([], [])
    return PageModel(*map(BlockClassifier._make, pickle.loads(model_rows[0].layers)))


def fit_model(pages: list[str], texts: list[str]) -> PageModel:
    """Fit both classifiers in memory. ``train`` runs this on its sample in a single task."""
    layout = Layout(parse_pages(pages))
    content_blocks = [set(text.split(BLOCK_SEPARATOR)) for text in texts]
    blocks = zip(layout.pages.texts, layout.page_of)
    labels = np.array([text in content_blocks[page] for text, page in blocks], bool)
    lead_classifier = fit_classifier(layout.own_features(), labels & layout.is_prose())

    # For each block and edge feature, count content neighbours minus boilerplate neighbours.
    edges = layout.ties()
    edge_features = build_feature_matrix(layout.tie_features(edges))
    neighbour_votes = np.zeros((len(labels), edge_features.shape[1]), np.float32)
    for src, dst in (edges, edges[::-1]):
        np.add.at(
            neighbour_votes,
            src,
            np.where(labels[dst, None], edge_features, -edge_features),
        )
    features = layout.features_beside(_find_lead_blocks(layout, lead_classifier))
    return PageModel(lead_classifier, fit_classifier(features, labels, neighbour_votes))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each (page_id, url, html) row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are separated by a blank line. Null, empty or boilerplate-only HTML yields an empty text. Ties
    between equal-cost labellings go to the one that keeps the fewest blocks. Pages are parsed in
    full, even if long or malformed. Ids of any type, null ids and URLs, and duplicate rows are
    preserved. Empty input returns no rows, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            texts = pa.array(model.main_texts(batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.select("page_id", "url", "html")
    extracted_df = input_df.mapInArrow(
        extract_partition, input_df.withColumnRenamed("html", "text").schema
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _units(log_odds: np.ndarray) -> np.ndarray:
    return np.rint(log_odds * _FIXED_POINT_SCALE).astype(np.int64)


def _find_lead_blocks(layout: Layout, classifier: BlockClassifier) -> np.ndarray:
    """For each block, return the index of its page's highest-scoring block. Ties go to the first."""
    ranked_blocks = np.lexsort(
        (-_units(classifier.odds(layout.own_features())), layout.page_of)
    )
    return ranked_blocks[layout.pages.bounds[layout.page_of]]
