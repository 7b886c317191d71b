"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinpost.llm import pii
from pinpost.llm.label_model import fit_label_model
from pinpost.llm.pii_labelers import find_candidates, apply_labelers
from pinpost.llm.pii_patterns import find_high_confidence_spans
from tests.llm.plain import find_rule_based_pii
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text, words

TEXT_FRAGMENTS = [
    *"@.-_+( )é\n",
    "a",
    "b.c",
    "0",
    "7",
    "255",
    "256",
    "1.2",
    "+44",
    "4111111111111111",
    "😀",
]

# <kind|text> marks a PII span. Templates without a marker are hard negatives that resemble PII.
SENTENCE_TEMPLATES = [
    "Dear <name|{given} {surname}>, welcome.",
    "Ask Dr. <name|{Word} {Word2}> about it.",
    "Today's tenant <name|{given} {surname}> wrote again.",
    "They met in {Word} {Word2} near the {Word} River.",
    "See {Word} {Word2} for more.",
    "By {Word} {Word2}: a heading.",
    "Please call <number|({n3}) {n3}-{n4}> tonight.",
    "Her passport is <number|{n4}{n4}>.",
    "Your order {n4}{n4} weighs {n3}.{n4} kg.",
    "We counted {n3}{n4} stars.",
    'Set token = "<secret|{hex}>" first.',
    "Use the key <secret|sk-{Word}{hex}> there.",
    "Fixed in commit {hex} at last.",
    "Write to <mailbox|{word} [at] gmail [dot] com> soon.",
    "It is available at www.{word}.org now.",
    "He lives at <address|{n3} {Word} Street>, Leeds LS1 4AB today.",
    "We read {n3} Great Stories together.",
    "Pay to IBAN <account|GB82 WEST 1234 5698 7654 32> now.",
    "The parcel ZX12{n4}{n4}{n4} left.",
    "Mail <email|{word}@example.org> from <ip|10.0.0.7>.",
]


def generate_annotated_text(seed, templates):
    """Render the templates and return the text with its ground-truth PII spans."""
    rng, text, spans = random.Random(seed), "", set()
    for template in templates:
        first, second = words(rng.random(), 2)
        rendered = template.format(
            given=rng.choice(["Alice", "Carlos", "Sophie", "Jürgen", "Peter"]),
            surname=rng.choice(["Smith", "López", "Dubois", "Müller", second.title()]),
            word=first,
            Word=first.title(),
            Word2=second.title(),
            n3=rng.randint(200, 899),
            n4=rng.randint(1000, 9999),
            hex="a1".join(words(rng.random(), 6, "abcdef")),
        )
        for prefix, kind, pii_text in re.findall(
            r"([^<]*)(?:<(\w+)\|([^>]*)>)?", rendered
        ):
            text += prefix + pii_text
            spans |= {(kind, len(text) - len(pii_text), len(text))} if kind else set()
        text += f" {generate_text(rng.random(), 5)}. "
    return text, spans


def generate_corpus(seeds):
    return [
        generate_annotated_text(seed, random.Random(seed).sample(SENTENCE_TEMPLATES, 5))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in generate_corpus(range(600))]
    return pii.train(
        pii.scan_candidates(make_documents(spark, enumerate(texts))),
        sample_per_kind=500,
    )


def collect_spans(spark, model, texts):
    spans_df = pii.classify_spans(
        pii.scan_candidates(make_documents(spark, enumerate(texts))), model
    ).orderBy("doc_id")
    return [[span[:3] for span in row.spans] for row in spans_df.collect()]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_high_confidence_spans_match_reference_patterns(fragments):
    assert find_high_confidence_spans("".join(fragments)) == find_rule_based_pii(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "a@", "+1 ", "Aa ", "a at ", "a-", "(1"]
)
def test_scans_repetitive_text_in_linear_time(piece):
    text = piece * 100_000 + "x"
    start = time.process_time()
    for span, candidate in find_candidates(text, find_high_confidence_spans(text)):
        apply_labelers(span.kind, candidate)
    assert time.process_time() - start < 10


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    is_pii = rng.random(50_000) < 0.4
    votes = np.where(
        is_pii[:, None] == (rng.random((50_000, 5)) < true_reliabilities), 1, -1
    )
    votes *= rng.random(votes.shape) < 0.9
    patterns = ["".join("-0+"[vote + 1] for vote in row) for row in votes]
    label_model = fit_label_model(Counter(patterns), 5)
    assert label_model.reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    model_preds = label_model.posteriors(patterns) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (model_preds == is_pii).mean() > (majority_preds == is_pii).mean() + 0.05


def test_high_precision_and_recall_on_held_out_data(spark, model):
    texts, expected = zip(*generate_corpus(range(1_000, 1_300)))
    actual = collect_spans(spark, model, texts)
    for kind in {span[0] for spans in expected for span in spans}:
        true_spans, predicted_spans = (
            {
                (doc_id, *span)
                for doc_id, spans in enumerate(spans_by_doc)
                for span in spans
                if span[0] == kind
            }
            for spans_by_doc in (expected, actual)
        )
        assert len(true_spans & predicted_spans) >= 0.95 * max(
            len(true_spans), len(predicted_spans)
        ), kind
    assert all(0.5 < reliability < 1 for reliability in model.reliabilities().values())


def test_classifier_detects_name_when_all_labelers_abstain(spark, model):
    text = "Today's tenant Zorba Quill came again."
    assert [
        apply_labelers(span.kind, candidate)
        for span, candidate in find_candidates(text, [])
    ] == ["00000"]
    untrained = pii.train(pii.scan_candidates(make_documents(spark, [])))
    assert collect_spans(spark, model, [text]) == [[("name", 15, 26)]]
    assert collect_spans(spark, untrained, [text, "Dear Alice Smith"]) == [
        [],
        [("name", 5, 16)],
    ]
    assert collect_spans(spark, untrained, []) == []


def test_edge_case_texts_have_no_spans_and_long_texts_are_fully_scanned(spark, model):
    long_text = "😀 " + "word " * 400_000 + "a@b.cd"
    actual = collect_spans(spark, model, [*EDGE_CASE_TEXTS, long_text, long_text])
    assert (
        actual
        == [[]] * len(EDGE_CASE_TEXTS)
        + [[("email", len(long_text) - 6, len(long_text))]] * 2
    )


def test_redaction_masks_spans_and_keeps_all_rows_and_columns(spark, model):
    cases = [(None, None), ("", ""), ("Nothing here.", "Nothing here.")]
    pii_text = "é Dear Alice Smith, x@1.2.3.4 or +44 20 7946 0958!"
    cases += [(pii_text, "é Dear [NAME], [EMAIL] or [PHONE]!")] * 2
    input_df, expected_df = (
        make_documents(spark, [(None, case[i]) for case in cases]) for i in (0, 1)
    )
    assert Counter(pii.redact(input_df, model).collect()) == Counter(
        expected_df.collect()
    )
