"""Detect and redact PII using weak supervision (Ratner et al., 2016).

1. ``scan_candidates`` reads each text once. It finds high-confidence spans that match a strict
   pattern, and ambiguous spans, on which regex, gazetteer and context labelers vote.
2. ``train`` counts vote patterns across the corpus. From those counts, expectation-maximisation
   estimates each labeler's reliability and a soft label for each span. A logistic classifier is
   then fitted to the soft labels using each span's votes, shape, words and context.
3. ``classify_spans`` keeps the high-confidence spans and those that the classifier accepts.

No labelled data is needed. The high-confidence kinds are ``email``, ``ip``, ``card`` and ``phone``.
The ambiguous kinds are ``mailbox`` (an obfuscated email address), ``number`` (a national phone,
identity or similar number), ``account``, ``secret``, ``name`` and ``address``.
"""

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    exp,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pinpost.llm.batches import sigmoid
from pinpost.llm.frames import array_literal, uniform
from pinpost.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel, fit_label_model
from pinpost.llm.pii_labelers import (
    LABELERS,
    Candidate,
    find_candidates,
    apply_labelers,
)
from pinpost.llm.pii_patterns import find_high_confidence_spans

SAMPLE_PER_KIND = 10_000

_CANDIDATES_SCHEMA = "array<struct<kind: string, start: int, end: int, votes: string, features: array<int>>>"
_NUM_FEATURES = 2**15
# Vote and kind features have reserved indices. All others are hashed into the remaining range.
_VOTE_FEATURES = [
    (kind, labeler_idx, vote)
    for kind, labelers in LABELERS.items()
    for labeler_idx in range(len(labelers))
    for vote in (FOR, AGAINST)
]
_FEATURE_INDEX = {feature: i for i, feature in enumerate([*_VOTE_FEATURES, *LABELERS])}

# Spans without votes are down-weighted negatives. Spans with masked votes are also down-weighted.
_ABSTAIN_WEIGHT = 0.2
_MASKED_VOTES_WEIGHT = 0.5
_PRIOR_LOG_ODDS = -1.0
_PRIOR_STRENGTH = 1.0
_TRAINING_STEPS = 100
_LEARNING_RATE = 0.3


class SpanModel(NamedTuple):
    """The label model for each ambiguous kind, and the final classifier's weights."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray

    def reliabilities(self) -> dict[tuple[str, str], float]:
        """Return the estimated accuracy of each labeler's votes, keyed by (kind, labeler name)."""
        return {
            (kind, name): float(reliability)
            for kind, label_model in self.label_models.items()
            for name, reliability in zip(LABELERS[kind], label_model.reliabilities)
        }


def scan_candidates(documents: DataFrame) -> DataFrame:
    """Add or replace a ``candidates`` column with the candidate spans in each row's full ``text``.

    Null or empty text has no candidates. Persist the result, with or without the text: ``train``
    and ``classify_spans`` need only the candidates.
    """
    return documents.withColumn("candidates", _extract_candidates("text"))


def train(scanned_df: DataFrame, sample_per_kind: int = SAMPLE_PER_KIND) -> SpanModel:
    """Fit a model to ``scan_candidates`` output. With no candidates, labelers get equal weight.

    Reliabilities are estimated from all spans, including duplicates. The classifier is fitted to at
    most ``sample_per_kind`` distinct spans of each kind.
    """
    spans = scanned_df.select(inline("candidates")).where("votes IS NOT NULL")
    vote_counts = {kind: {} for kind in LABELERS}
    for kind, votes, count in spans.groupBy("kind", "votes").count().collect():
        vote_counts[kind][votes] = count
    label_models = {
        kind: fit_label_model(counts, len(LABELERS[kind]))
        for kind, counts in vote_counts.items()
    }

    totals = [
        when(col("kind") == kind, sum(counts.values()))
        for kind, counts in vote_counts.items()
    ]
    features_df = spans.select(
        "kind", "votes", "features", uniform("features").alias("draw")
    )
    presampled_df = features_df.where(
        col("draw") * coalesce(*totals) < 2 * sample_per_kind
    ).distinct()
    rank = row_number().over(Window.partitionBy("kind").orderBy("draw"))
    sample = (
        presampled_df.withColumn("turn", rank)
        .where(col("turn") <= sample_per_kind)
        .toArrow()
    )
    return SpanModel(
        label_models, _fit_classifier(sample.sort_by("draw"), label_models)
    )


def classify_spans(scanned_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace ``candidates`` from ``scan_candidates`` with ``spans`` of (kind, start, end, score).

    Offsets are in code points, and ``end`` is exclusive. Spans are ordered by kind, as listed in
    the module docstring, then by start; spans of different kinds may overlap. High-confidence spans
    score 1, and spans scoring 0.5 or less are dropped. Each row is classified independently,
    regardless of its id.
    """
    return scanned_df.withColumn(
        "spans", _filter_accepted_spans(col("candidates"), model)
    ).drop("candidates")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null text stays null, and all
    rows and columns are preserved.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        redacted = (
            _mask_spans(text.as_py(), row_spans.as_py())
            for text, row_spans in zip(texts, spans)
        )
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text",
        mask_texts("text", _filter_accepted_spans(_extract_candidates("text"), model)),
    )


def _extract_candidates(text_col: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))

    @arrow_udf(_CANDIDATES_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_scan_text(text.as_py() or "") for text in texts),
            arrow_type,
            size=len(texts),
        )

    return scan_texts(text_col)


def _scan_text(text: str) -> list[tuple]:
    high_confidence_spans = find_high_confidence_spans(text)
    records = [(*span, None, None) for span in high_confidence_spans]
    for span, candidate in find_candidates(text, high_confidence_spans):
        votes = apply_labelers(span.kind, candidate)
        records.append((*span, votes, _extract_features(span.kind, votes, candidate)))
    return records


def _extract_features(kind: str, votes: str, candidate: Candidate) -> list[int]:
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", candidate.text))
    text_features = {
        f"shape {shape}",
        f"length {len(candidate.text).bit_length()}",
        f"between {candidate.before[-1:]}{candidate.after[:1]}",
        *(f"word {word}" for word in candidate.words),
        *(f"before {word}" for word in candidate.words_before),
        *(f"just before {word}" for word in candidate.words_before[-1:]),
        *(f"after {word}" for word in candidate.words_after),
    }
    reserved_features = [
        kind,
        *((kind, i, vote) for i, vote in enumerate(votes) if vote != ABSTAIN),
    ]
    hashes = (zlib.crc32(f"{kind} {feature}".encode()) for feature in text_features)
    hashed_indices = {
        len(_FEATURE_INDEX) + value % (_NUM_FEATURES - len(_FEATURE_INDEX))
        for value in hashes
    }
    return [*map(_FEATURE_INDEX.get, reserved_features), *sorted(hashed_indices)]


def _filter_accepted_spans(candidates: Column, model: SpanModel) -> Column:
    weights = array_literal(model.weights.round(6).tolist(), "double")

    def score_span(span: Column) -> Column:
        log_odds = aggregate(
            span["features"], lit(0.0), lambda acc, i: acc + weights[i]
        )
        score = coalesce(1 / (1 + exp(-log_odds)), lit(1.0)).alias("score")
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")), score
        )

    return F.filter(transform(candidates, score_span), lambda span: span["score"] > 0.5)


def _fit_classifier(
    sample: pa.Table, label_models: dict[str, LabelModel]
) -> np.ndarray:
    """Fit a logistic regression to the soft labels with AdaGrad.

    Weights are regularised towards a reliability-weighted vote. Each span is also included with its
    votes masked, so the classifier generalises to spans on which all labelers abstain.
    """
    prior = np.zeros(_NUM_FEATURES)
    for kind, labeler_idx, vote in _VOTE_FEATURES:
        log_odds = label_models[kind].vote_odds()[labeler_idx]
        prior[_FEATURE_INDEX[kind, labeler_idx, vote]] = (
            log_odds if vote == FOR else -log_odds
        )
        prior[_FEATURE_INDEX[kind]] = _PRIOR_LOG_ODDS

    patterns = list(zip(sample["kind"].to_pylist(), sample["votes"].to_pylist()))
    posteriors = {
        pattern: label_models[pattern[0]].posteriors(pattern[1:])[0]
        for pattern in set(patterns)
    }
    has_votes = np.array([bool(votes.strip(ABSTAIN)) for _, votes in patterns])
    labels = np.array([posteriors[pattern] for pattern in patterns]) * has_votes
    sample_weights = np.where(has_votes, 1.0, _ABSTAIN_WEIGHT)
    feature_lists = sample["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    non_vote_mask = features >= len(_VOTE_FEATURES)
    views = [
        (features, row_indices, 1.0),
        (features[non_vote_mask], row_indices[non_vote_mask], _MASKED_VOTES_WEIGHT),
    ]

    weights = prior.copy()
    squared_gradient_sum = np.full(_NUM_FEATURES, 1e-9)
    for _ in range(_TRAINING_STEPS):
        gradient = _PRIOR_STRENGTH * (weights - prior)
        for view_features, view_rows, view_weight in views:
            errors = (
                sigmoid(np.bincount(view_rows, weights[view_features], len(labels)))
                - labels
            )
            gradient += view_weight * np.bincount(
                view_features, (errors * sample_weights)[view_rows], _NUM_FEATURES
            )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])
