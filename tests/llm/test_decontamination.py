from collections import Counter

import pytest

from pinpost.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.support import make_documents, generate_text, with_clashing_columns
from tests.support import make_df

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
REFORMATTED_TEXT = "So: TWO three-four five six seven_eight nine ten\neleven. Done"
ITEMS = [
    (10, TWELVE_WORDS),
    (9, "zero " + TWELVE_WORDS),
    (3, "Été, déjà!"),
    (3, "Été, déjà!"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
CASES = [
    (0, None, 0, [], []),
    (1, "", 0, [], []),
    (2, REFORMATTED_TEXT, 12, [*range(1, 11)], [9, 10]),
    (3, "one two three four five six seven eight nine", 9, [], []),
    (4, f"{TWELVE_WORDS} x Été Déjà", 15, [*range(12), 13, 14], [3, 9, 10]),
    (5, "été déjà", 2, [], []),
    (5, "a nameless ITEM", 3, [1, 2], []),
    (None, "Été déjà", 2, [0, 1], [3]),
    (None, "Été déjà", 2, [0, 1], [3]),
    (6, generate_text(0, 50_000) + " Été déjà", 50_002, [50_000, 50_001], [3]),
]


@pytest.fixture
def benchmark(spark):
    return with_clashing_columns(make_df(spark, "item_id long, text string", ITEMS))


@pytest.fixture
def docs(spark):
    return make_documents(spark, [case[:2] for case in CASES])


@pytest.mark.parametrize(
    "limit", [{}, {"broadcast_bytes": 400}], ids=["whole", "in parts"]
)
def test_flags_words_in_matching_ngrams(docs, benchmark, limit):
    result_df = find_contamination(docs, benchmark, **limit)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    expected = [(doc_id, *rest) for doc_id, _, *rest in CASES]
    assert Counter(repr(tuple(row)) for row in result_df.collect()) == Counter(
        map(repr, expected)
    )


def test_drop_contaminated_preserves_clean_rows(spark, docs, benchmark):
    clean_df = make_documents(spark, [case[:2] for case in CASES if not case[3]])
    assert Counter(drop_contaminated(docs, benchmark).collect()) == Counter(
        clean_df.collect()
    )


def test_span_removal_preserves_remaining_text(docs, benchmark):
    result_df = remove_contaminated_spans(docs, benchmark)
    assert result_df.columns == docs.columns
    expected = [None, "", "So: Done", CASES[3][1], "x ", "été déjà", "a ", "", ""]
    expected.append(generate_text(0, 50_000) + " ")
    assert Counter(row.text for row in result_df.collect()) == Counter(expected)


def test_empty_tables_have_no_hits(spark, docs, benchmark):
    assert find_contamination(make_documents(spark, []), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(CASES)
