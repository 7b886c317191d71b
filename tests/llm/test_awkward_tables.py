"""Test every corpus query on synthetic tables with nulls, duplicates, long texts or no rows."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pinpost.llm import queries
from tests.llm.plain import find_benchmark_hits, find_rule_based_pii
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
)
from tests.llm.web_pages import CASES
from tests.support import make_arrow_table, assert_rows_equal

LEAK = generate_text(1, 12)
LONG = generate_text(2, 30_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{LONG} {LEAK.upper()}",
    LONG,
    "é 4111 1111 1111 1111, a@b.c",
    "to 1.2.3.256",
]
DOCUMENTS = [(doc_id, text, "aa") for doc_id, text in enumerate(TEXTS)]
DOCUMENTS += [(7, LONG, "aa"), (None, LEAK, None)]
ITEMS = [(10, LEAK), (9, "IT'S é"), (9, "IT'S é"), (3, None), (4, "?!"), (2, LEAK)]
PAGES = [
    *((i, None, page) for i, (page, _) in enumerate(CASES)),
    (99, "u", CASES[5][0]),
]
PAGES += [(None, "u", "<p>Alone")] * 2
VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1.0, 1.0]),
    (2, [2.0, 2.0]),
    (2, [2.0, 2.0]),
    (None, [1.0, 0.0]),
]
VECTORS += [
    (50, None),
    (100, [0.0, 0.0]),
    (150, [math.nan, 1.0]),
    (200, [None, 1.0]),
    (250, []),
]

TABLES = {
    "documents": ("doc_id long, text string, lang string", DOCUMENTS),
    "benchmark": ("item_id long, text string", ITEMS),
    "pages": ("page_id long, url string, html string", PAGES),
    "embeddings": ("vec_id long, embedding array<float>", VECTORS),
}
DOCUMENT_TEXTS = [(doc_id, text or "") for doc_id, text, _ in DOCUMENTS]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32_of_ids(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def pieces():
    for doc_id, ids in (
        (doc_id, reference_token_ids(text)) for doc_id, text in DOCUMENT_TEXTS
    ):
        for piece, start in enumerate(range(0, len(ids), 4096)):
            yield doc_id, piece, start, len(
                chunk := ids[start : start + 4096]
            ), crc32_of_ids(chunk)


def stored_ids():
    start = 0
    for doc_id, text in sorted(
        DOCUMENT_TEXTS, key=lambda row: -1 if row[0] is None else row[0]
    ):
        yield doc_id, start, len(ids := reference_token_ids(text)), crc32_of_ids(ids)
        start += len(ids)


def overlaps():
    for doc_id, text in DOCUMENT_TEXTS:
        num_words, num_hits, item_ids = find_benchmark_hits(text, ITEMS)
        yield doc_id, num_words, num_hits, len(item_ids), sha256_hex(
            ",".join(sorted(map(str, item_ids)))
        ), num_hits > 0


def personal_data():
    for doc_id, text in DOCUMENT_TEXTS:
        spans = find_rule_based_pii(text)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join("%s:%d:%d" % s for s in spans)
        yield doc_id, *map(
            counts.__getitem__, ("email", "ip", "card", "phone")
        ), sha256_hex(serialized), serialized


def records():
    for page_id, _, page in PAGES:
        type_and_ref = ("revisit", 5) if page_id == 99 else ("response", None)
        yield page_id, len((page or "").encode()), sha256_hex(page or ""), *type_and_ref


# Expected values for the leading columns of each query.
EXPECTED = {
    queries.pack_sequences: pieces,
    queries.nearest_embeddings: lambda: [(0, 1, 1, 0.5**0.5), (0, 2, 2, 0.5**0.5)],
    queries.shard_documents: lambda: [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in DOCUMENT_TEXTS
    ],
    queries.benchmark_overlap: overlaps,
    queries.predict_languages: lambda: [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2,
            "und" if doc_id in range(4) else "aa",
        )
        for doc_id, _ in DOCUMENT_TEXTS
    ],
    queries.near_duplicate_groups: lambda: [
        (
            doc_id,
            max(len(tokens := text.encode().split()) - 4, bool(tokens)),
            6 if doc_id == 7 else doc_id,
            doc_id != 7,
        )
        for doc_id, text in DOCUMENT_TEXTS
    ],
    queries.archive_pages: records,
    queries.score_documents: lambda: [
        (doc_id, len(text.encode().split())) for doc_id, text in DOCUMENT_TEXTS
    ],
    queries.extract_main_text: lambda: [
        (page_id, url, dict(CASES).get(page, "Alone")) for page_id, url, page in PAGES
    ],
    queries.store_token_ids: stored_ids,
    queries.find_personal_data: personal_data,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    edge_case_dir, empty_dir = map(tmp_path_factory.mktemp, ("awkward", "empty"))
    extra_columns = "".join(f", `{name}` int" for name in CLASHING_NAMES)
    for name, (schema, rows) in TABLES.items():
        pq.write_table(
            make_arrow_table(schema + extra_columns, rows),
            edge_case_dir / f"{name}.parquet",
        )
        pq.write_table(
            make_arrow_table(schema + extra_columns, []), empty_dir / f"{name}.parquet"
        )
    return str(edge_case_dir), str(empty_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_and_preserves_schema_on_empty_input(
    spark, folders, query
):
    result_df, empty_df = (query(spark, folder) for folder in folders)
    expected = list(EXPECTED[query]())
    assert_rows_equal(result_df.select(result_df.columns[: len(expected[0])]), expected)
    assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()
