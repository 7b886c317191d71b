"""Language identification using a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different registers and spellings. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is much lower than is typical for texts of the same language and length.
"""

import codecs
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from pinpost.llm.batches import (
    SharedBroadcast,
    lengths_to_offsets,
    find_run_offsets,
    slice_batches,
)
from pinpost.llm.frames import skew_safe_join, sum_vectors, uniform, vector_to_batch
from pinpost.sources.scratch import materialize

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
REJECTION_RATIO = 0.4

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 2**19
_TEXTS_PER_CENTROID = 20
_ITERATIONS = 8
_LENGTH_BANDS = 8
_SPACE_CODE = ord(" ")
_PREDICTION_SCHEMA = "lang string, score double, rejected boolean"


class _NgramCounts(NamedTuple):
    """Distinct n-grams and their counts, with per-text offsets (``bounds``) and letter counts."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray


class _TfidfVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    letters: int


class _LanguageProfile(NamedTuple):
    """A language and the median cosine similarity of its sample texts, by ascending length bucket."""

    lang: str
    lengths: np.ndarray
    cosines: np.ndarray

    def usual_cosine(self, letter_count: int) -> float:
        expected_cosine = np.interp(
            np.log(letter_count), np.log(self.lengths), self.cosines
        )
        return expected_cosine * min(1.0, (letter_count / self.lengths[0]) ** 0.5)


class LanguageModel(NamedTuple):
    """N-gram IDF weights, centroids (one per column), and each centroid's language profile."""

    idf: np.ndarray
    centroids: np.ndarray
    profiles: list[_LanguageProfile]

    def classify(
        self, vector: _TfidfVector, leniency: float
    ) -> tuple[str, float, bool]:
        if not vector.letters or not self.profiles:
            return UNDETERMINED, 0.0, not vector.letters
        cosines = vector.weights @ self.centroids.take(vector.features, axis=0)
        profile = self.profiles[cosines.argmax()]
        score = min(1.0, float(cosines.max()))
        return (
            profile.lang,
            score,
            bool(score < leniency * profile.usual_cosine(vector.letters)),
        )


def train(
    documents: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Document frequencies are computed over all such rows. Centroids are fitted to at most
    ``sample_per_language`` distinct, untruncated texts of each language, in one task per language.
    """
    labelled_df = documents.select("text", "lang").dropna()
    doc_counts = sum_vectors(
        labelled_df.select("text").mapInArrow(
            _count_document_frequencies, "vector binary"
        ),
        _NUM_FEATURES + 1,
    )
    idf = (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)

    lang_counts_df = materialize(labelled_df.groupBy("lang").count(), "languages")
    keyed_df = skew_safe_join(labelled_df, lang_counts_df, "lang").withColumn(
        "draw", uniform("text")
    )
    # This pre-filter is only an optimisation, to avoid sorting texts that won't make the sample.
    candidates_df = keyed_df.filter(
        col("draw") * col("count") < 2 * sample_per_language
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = candidates_df.dropDuplicates(["lang", "draw"]).withColumn(
        "turn", row_number
    )
    centroids_df = (
        ranked_df.filter(col("turn") <= sample_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_language(sample, idf, centroids_per_language),
            "lang string, centroids binary, lengths array<double>, cosines array<double>",
        )
    )
    centroid_matrices = [np.empty((_NUM_FEATURES, 0), np.float32)]
    profiles = []
    for lang, centroids, lengths, cosines in sorted(centroids_df.collect()):
        centroid_matrices.append(
            np.frombuffer(centroids, np.float32).reshape(_NUM_FEATURES, -1)
        )
        profiles += [
            _LanguageProfile(lang, np.array(lengths), np.array(cosines))
        ] * centroid_matrices[-1].shape[1]
    return LanguageModel(idf, np.hstack(centroid_matrices), profiles)


def identify_language(
    documents: DataFrame, model: LanguageModel, leniency: float = REJECTION_RATIO
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag to every row.

    A text is rejected if its score is below ``leniency`` times the expected score for its length.
    Texts that are null or have no letters are labelled ``und`` with score 0, and rejected. An empty
    model labels every text ``und`` and rejects only those null or letterless texts. Ties are broken
    alphabetically by language. Each row is classified independently on its full text, with long
    texts processed in chunks. Empty input returns no rows. Existing columns with the output names
    are overwritten.
    """
    prediction = _predict_language(documents.sparkSession, model, leniency)
    new_columns = {
        "lang_pred": prediction["lang"],
        "score": prediction["score"],
        "rejected": prediction["rejected"],
    }
    return documents.withColumns(new_columns)


def drop_rejected(
    documents: DataFrame, model: LanguageModel, leniency: float = REJECTION_RATIO
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the columns unchanged."""
    return documents.filter(
        ~_predict_language(documents.sparkSession, model, leniency)["rejected"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, leniency: float
) -> Column:
    broadcast_model = SharedBroadcast(spark, model)
    result_type = pa.struct(
        {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        vectors = _iter_tfidf_vectors(
            [pa.record_batch({"text": texts})], local_model.idf
        )
        return pa.array(
            [local_model.classify(vector, leniency) for vector in vectors], result_type
        )

    return predict("text")


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a vector of n-gram document frequencies, followed by the total document count."""
    doc_counts = np.zeros(_NUM_FEATURES + 1)
    for ngrams in _iter_ngram_counts(batches):
        doc_counts[:-1] += np.bincount(ngrams.features, minlength=_NUM_FEATURES)
        doc_counts[-1] += len(ngrams.letters)
    yield vector_to_batch(doc_counts)


def _iter_ngram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[_NgramCounts]:
    """Yield n-gram counts for all texts in order, processing a bounded number of bytes at a time."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        # Only the last text of a slice can exceed the size limit.
        texts = batch["text"]
        last_text = batch["text"][-1].as_buffer() or b""
        short_texts = texts[:-1] if len(last_text) > _SLICE_BYTES else texts
        if len(short_texts):
            yield _count_ngrams([f" {text or ''} " for text in short_texts.to_pylist()])
        if len(short_texts) < len(texts):
            yield _count_ngrams_chunked(memoryview(last_text))


def _count_ngrams_chunked(text: memoryview) -> _NgramCounts:
    """Count n-grams in overlapping chunks so none is split, subtracting the double-counted overlaps."""
    byte_chunks = (
        text[start : start + _SLICE_BYTES]
        for start in range(0, len(text), _SLICE_BYTES)
    )
    counts = np.zeros(_NUM_FEATURES, np.int64)
    letter_counts = 0
    overlap = " "
    for chunk in chain(codecs.iterdecode(byte_chunks, "utf-8"), " "):
        for sign, ngrams in (
            (1, _count_ngrams([overlap + chunk])),
            (-1, _count_ngrams([overlap])),
        ):
            counts[ngrams.features] += sign * ngrams.counts
            letter_counts += sign * ngrams.letters
        overlap = (overlap + chunk)[1 - _MAX_NGRAM_LENGTH :]
    features = np.flatnonzero(counts)
    return _NgramCounts(
        features, counts[features], np.array([0, len(features)]), letter_counts
    )


def _count_ngrams(padded_texts: list[str]) -> _NgramCounts:
    codepoints = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    lowercase_table = np.full(codepoints.max() + 1, _SPACE_CODE, np.uint32)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        if chr(codepoint).isalpha():
            lowercase_table[codepoint] = ord(chr(codepoint).lower()[0])
    codepoints = lowercase_table.take(codepoints)
    is_letter = codepoints != _SPACE_CODE
    lengths = np.array([len(text) for text in padded_texts])
    letter_counts = np.add.reduceat(
        is_letter, lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )

    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(padded_texts) << _FEATURE_BITS)
    )
    doc_start_keys = np.arange(len(padded_texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    key_prefixes = np.repeat(doc_start_keys[:-1], lengths)
    keys = []
    hashes = np.zeros(len(codepoints), np.uint32)
    in_word = is_letter
    for n in range(1, min(_MAX_NGRAM_LENGTH, len(codepoints)) + 1):
        hashes = (hashes[: len(codepoints) - n + 1] + codepoints[n - 1 :]) * np.uint32(
            0x9E3779B1
        )
        # An n-gram may have a space at either end but not in the middle, so it never spans two texts.
        if n == 2:
            in_word = is_letter[:-1] | is_letter[1:]
        elif n > 2:
            in_word = (
                in_word[:-1] & is_letter[n - 2 : -1] & is_letter[1 : len(hashes) + 1]
            )
        keys.append(
            (key_prefixes[: len(hashes)] | hashes >> (32 - _FEATURE_BITS))[in_word]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    features = (distinct_keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return _NgramCounts(
        features,
        np.diff(run_offsets),
        np.searchsorted(distinct_keys, doc_start_keys),
        letter_counts,
    )


def _iter_tfidf_vectors(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[_TfidfVector]:
    for features, counts, offsets, letter_counts in _iter_ngram_counts(batches):
        weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
        for start, end, letter_count in zip(
            offsets, offsets[1:], letter_counts.tolist()
        ):
            doc_weights = weights[start:end]
            yield _TfidfVector(
                features[start:end],
                doc_weights / np.sqrt(doc_weights @ doc_weights),
                letter_count,
            )


def _fit_language(sample: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    vectors = [
        v
        for v in _iter_tfidf_vectors(sample.sort_by("turn").to_batches(), idf)
        if v.letters
    ]
    fields = {"lang": pa.string(), "centroids": pa.binary()}
    fields |= dict.fromkeys(("lengths", "cosines"), pa.list_(pa.float64()))
    if not vectors:
        return pa.schema(fields).empty_table()

    num_centroids = max(1, min(max_centroids, len(vectors) // _TEXTS_PER_CENTROID))
    assignments = np.arange(len(vectors)) % num_centroids
    for _ in range(_ITERATIONS):
        centroids = np.zeros((_NUM_FEATURES, num_centroids), np.float32)
        for vector, cluster_id in zip(vectors, assignments):
            centroids[vector.features, cluster_id] += vector.weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1e-30)
        cosines = np.array(
            [vector.weights @ centroids[vector.features] for vector in vectors]
        )
        assignments = cosines.argmax(axis=1)

    letter_counts = np.array([vector.letters for vector in vectors])
    buckets = np.array_split(
        np.argsort(letter_counts, kind="stable"), min(_LENGTH_BANDS, len(vectors))
    )
    medians = (
        [np.median(values[bucket]) for bucket in buckets]
        for values in (letter_counts, cosines.max(axis=1))
    )
    row = (sample["lang"][0].as_py(), centroids.tobytes(), *medians)
    return pa.Table.from_pylist([dict(zip(fields, row))], pa.schema(fields))
