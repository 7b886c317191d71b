import math
import tracemalloc
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pinpost.llm import language
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

# Synthetic languages. The last uses two scripts, so a single centroid cannot represent it.
ALPHABETS = [
    ("aa", "etaonish"),
    ("bb", "etaurlmé"),
    ("cc", "kzwyoiej"),
    ("cc", "абвгдежо"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 5 + i % 200, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS * 80)
    ]
    rows += [
        (900, None, "aa"),
        (901, "123", "digits"),
        (902, "no label", None),
        rows[0],
    ]
    return language.train(make_documents(spark, rows), sample_per_language=120)


def verdicts(spark, model, texts):
    docs = make_documents(spark, enumerate(texts)).withColumn("score", lit("replaced"))
    predictions = language.identify_language(docs, model).orderBy("doc_id").collect()
    assert all(0 <= row.score <= 1 and row["size"] == "own size" for row in predictions)
    return [(row.lang_pred, row.rejected) for row in predictions]


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [
        (lang, alphabet, size)
        for lang, alphabet in ALPHABETS
        for size in (4, 30, 300, 30_000)
    ]
    texts = [
        generate_text(-size, size, alphabet).title() for _, alphabet, size in cases
    ]
    assert (
        verdicts(spark, model, texts * 2) == [(lang, False) for lang, _, _ in cases] * 2
    )


def test_prediction_uses_full_text(spark, model):
    text = "etaon " * 2_000 + generate_text(1, 3_000, ALPHABETS[2][1])
    assert verdicts(spark, model, [text])[0][0] == "cc"


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀",
        generate_text(1, 50, "αβγδεζηθ"),
        generate_text(2, 200, "bcfgpqvx"),
    ]
    predictions = verdicts(spark, model, texts)
    assert predictions[:3] == [("und", True)] * 3
    assert all(
        lang in ("aa", "bb", "cc") and rejected for lang, rejected in predictions[3:]
    )

    docs = make_documents(
        spark, [*enumerate(texts), (None, generate_text(1, 50, "etaonish"))]
    )
    assert (
        language.drop_rejected(docs, model).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        make_documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    assert verdicts(spark, tied_model, ["same words"]) == [("yy", False)]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = language.train(make_documents(spark, []))
    assert verdicts(spark, empty_model, ["words", "1"]) == [
        ("und", False),
        ("und", True),
    ]
    assert verdicts(spark, empty_model, []) == []


def reference_features(text):
    """Count the hashed character n-grams of a text's words in pure Python."""
    counts = Counter()
    for word in "".join(
        char.lower()[0] if char.isalpha() else " " for char in text
    ).split():
        padded = f" {word} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        for ngram in filter(str.strip, ngrams):
            hashed = reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
            )
            counts[hashed >> 16] += 1
    return counts


def test_scores_match_tfidf_cosine_similarity(spark):
    rows = [
        (i, generate_text(i, 30, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS * 3)
    ]
    doc_freqs = Counter(
        feature for _, text, _ in rows for feature in reference_features(text)
    )

    def vectorize(text):
        weights = np.zeros(2**16)
        for feature, count in reference_features(text).items():
            idf = 1 + math.log((1 + len(rows)) / (1 + doc_freqs[feature]))
            weights[feature] = (1 + math.log(count)) * idf
        return weights / np.linalg.norm(weights)

    sums = {
        label: sum(vectorize(text) for _, text, lang in rows if lang == label)
        for label, _ in ALPHABETS
    }
    texts = [
        f"{generate_text(i, 20, alphabet)}, İ 7ΣΑΣ!"
        for i, (_, alphabet) in enumerate(ALPHABETS, 50)
    ]
    model = language.train(make_documents(spark, rows))
    for row in language.identify_language(
        make_documents(spark, enumerate(texts)), model
    ).collect():
        cosines = {
            label: vectorize(row.text) @ sums[label] / np.linalg.norm(sums[label])
            for label in sums
        }
        assert (
            row.score
            == pytest.approx(cosines[row.lang_pred], 1e-5)
            == max(cosines.values())
        )


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 64])
def test_ngram_counts_are_independent_of_slice_size(monkeypatch, stretch):
    monkeypatch.setattr(language, "_SLICE_BYTES", stretch)
    texts = [*EDGE_CASE_TEXTS, "ab", generate_text(1, 40, "aé漢😀б ")]
    actual = [
        Counter(
            dict(
                zip(
                    ngrams.features[start:end].tolist(),
                    ngrams.counts[start:end].tolist(),
                )
            )
        )
        for ngrams in language._iter_ngram_counts([pa.record_batch({"text": texts})])
        for start, end in zip(ngrams.bounds, ngrams.bounds[1:])
    ]
    assert actual == [reference_features(text or "") for text in texts]


def test_peak_memory_stays_below_input_size_for_50_mb_text(model):
    batch = pa.record_batch(
        {"text": [f"{generate_text(1, 8_000, 'etaonish')} " * 1_000]}
    )
    tracemalloc.start()
    (vector,) = language._iter_tfidf_vectors([batch], model.idf)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50e6 < batch.nbytes
    assert model.classify(vector, language.REJECTION_RATIO)[::2] == ("aa", False)
