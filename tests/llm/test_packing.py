import random
from collections import Counter

import numpy as np
import pytest

from pinpost.llm.packing import (
    OpenBins,
    build_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from pinpost.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import make_df


def test_placement_matches_reference_bounded_best_fit():
    bins = OpenBins(50, 4)
    free_space_counts = Counter()
    seen_bins = set()
    for length in random.Random(0).choices(range(1, 51), k=2_000):
        space = min((free for free in +free_space_counts if free >= length), default=50)
        bin_id, offset = bins.place(length)
        assert offset == 50 - space and (bin_id not in seen_bins) == (space == 50)
        seen_bins.add(bin_id)
        free_space_counts.update({space - length: space > length, space: -(space < 50)})
        if free_space_counts.total() > 4:
            free_space_counts[min(+free_space_counts)] -= 1
        assert bins.open == free_space_counts.total() <= 4


@pytest.mark.parametrize("length", [0, 51])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError):
        OpenBins(50, 4).place(length)


def test_packs_every_token_once_and_splits_only_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    packed_df = pack_documents(make_documents(spark, rows), TextEncoder(), capacity=64)

    actual = []
    for sequence in build_sequences(packed_df).collect():
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual.append(
                (piece.doc_id, piece.start, tuple(ids[offset : offset + piece.length]))
            )
            offset += piece.length
        assert offset == len(ids) == sequence.length <= 64
    tokenized = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, i, tuple(ids[i : i + 64]))
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 64)
    ]
    assert Counter(actual) == Counter(expected)


def test_partitioned_packing_wastes_little_space_and_replaces_clashing_columns(spark):
    rng = random.Random(1)
    rows = [
        (i, min(1_000, 1 + int(rng.expovariate(1 / 200))), "x") for i in range(6_000)
    ]
    pieces = make_df(spark, "no long, length long, offset string", rows)
    sizes = (
        assign_pieces_to_sequences(pieces, 3, capacity=1_000)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(size for _, size in sizes) <= 1_000
    assert len(sizes) <= 1.02 * sum(row[1] for row in rows) / 1_000


def test_empty_table_produces_no_sequences(spark):
    assert (
        build_sequences(
            pack_documents(make_documents(spark, []), TextEncoder())
        ).count()
        == 0
    )
