import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pinpost.llm import frames, lsh_forest, near_duplicates
from pinpost.llm.components import connected_components
from pinpost.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, words
from tests.support import make_df


def shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_similar_texts():
    """Generate lightly edited copies of one text, plus texts that share a long template."""
    rng = random.Random(0)
    base = words(1, 120)
    template = words(2, 100)
    edited = []
    for i in range(150):
        changes = dict(
            zip(rng.sample(range(120), rng.randint(2, 5)), words(100 + i, 5))
        )
        edited.append([changes.get(pos, word) for pos, word in enumerate(base)])
    templated = [template + words(300 + i, rng.randint(15, 45)) for i in range(150)]
    return [
        " ".join(tokens) for tokens in (*edited, *templated, base, template + ["end"])
    ]


def test_groups_match_brute_force(spark):
    long_words = words(3, 30_000)
    chain = words(4, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        *generate_similar_texts(),
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:-5_000]),
        " ".join(long_words[:8_000]),
    ]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 200, 10)]
    # Pairs with a Jaccard similarity of exactly 0.75 and just below it.
    for seed, prefix_length in ((5, 34), (6, 33)):
        texts += [" ".join(words(seed, 44)), " ".join(words(seed, prefix_length))]

    sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    labels = reference_component_labels(len(sets), edges)
    actual = find_near_duplicates(make_documents(spark, enumerate(texts))).collect()
    assert sorted(actual) == [
        (i, len(sets[i]), label, label == i) for i, label in enumerate(labels)
    ]


def generate_templated_texts(count, twins):
    """Generate texts about 50% similar, from a template where every tenth word has three variants.

    The last ``twins`` texts each differ from an earlier text in 11 fields, which puts those pairs
    just above the similarity threshold.
    """
    rng = np.random.default_rng(0)
    template = words(7, 404)
    values = rng.integers(3, size=(count, 40))
    for i in range(1, twins + 1):
        values[-i] = (values[i] + rng.permutation(np.arange(40) < 11)) % 3
    return [
        " ".join(
            f"{word}{fields[pos // 10]}" if pos % 10 == 6 else word
            for pos, word in enumerate(template)
        )
        for fields in values
    ]


def brute_force_edges(texts):
    """Find all near-duplicate pairs by multiplying the document-shingle matrix by its transpose."""
    sets = [shingles(text) for text in texts]
    shingle_ids = {shingle: i for i, shingle in enumerate(set().union(*sets))}
    matrix = np.zeros((len(sets), len(shingle_ids)), np.float32)
    for row, shingle_set in zip(matrix, sets):
        row[[shingle_ids[shingle] for shingle in shingle_set]] = 1
    intersections = matrix @ matrix.T
    sizes = matrix.sum(axis=1)
    return np.argwhere(
        np.triu(175 * intersections >= 75 * (sizes + sizes[:, None]), 1)
    ).tolist()


@pytest.mark.parametrize(("count", "broadcast_bytes"), [(500, 0), (2_000, 2**23)])
def test_groups_templated_texts_correctly_with_few_candidate_pairs(
    spark, monkeypatch, count, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_FILE_BYTES", broadcast_bytes)
    candidate_counts = []
    deduplicate = lsh_forest._each_once

    def deduplicate_and_count(pairs):
        candidate_counts.append((unique_pairs := deduplicate(pairs)).count())
        return unique_pairs

    monkeypatch.setattr(lsh_forest, "_each_once", deduplicate_and_count)
    texts = generate_templated_texts(count, twins=count // 5)
    edges = brute_force_edges(texts)
    actual = (
        find_near_duplicates(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert len(edges) >= count // 5
    assert [row.component_id for row in actual] == reference_component_labels(
        count, edges
    )
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 8 * count


@pytest.mark.parametrize("percent", [30, 50, 90, 100])
def test_matches_pairs_at_threshold_but_not_below(spark, percent):
    lengths = [(104, 4 + percent - i % 2) for i in range(1_000)]
    texts = [
        " ".join(words(seed, size))
        for seed, sizes in enumerate(lengths)
        for size in sizes
    ]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), percent=percent
    )
    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == set(
        range(1, 2_000, 4)
    )


def test_prefix_search_splits_regions_until_leaves_are_small():
    rng = np.random.default_rng(0)
    digits = rng.choice(16, (400, 16), p=[0.7] + [0.02] * 15)
    entries = sorted((int(i**0.4), *path) for i, path in enumerate(digits.tolist()))
    prefix_counts = Counter(
        entry[:depth] for entry in entries for depth in range(1, 18)
    )
    expected = {
        (b, a)
        for a, b in combinations(range(400), 2)
        for depth in range(1, 18)
        if entries[a][:depth] == entries[b][:depth]
        if prefix_counts[entries[a][:depth]] <= 8 or b == a + 1
    }
    region_bounds = np.cumsum([0, *Counter(entry[0] for entry in entries).values()])
    paths = np.array(
        [int("".join(f"{digit:x}" for digit in entry[1:]), 16) for entry in entries],
        "u8",
    )
    actual = np.hstack(list(lsh_forest.find_prefix_neighbours(region_bounds, paths)))
    assert sorted(zip(*actual.tolist())) == sorted(expected)


def test_larger_region_is_searched_deeper_and_maintains_recall():
    rng = np.random.default_rng(0)
    search = lsh_forest.RegionSearch(0.75)

    def perturb(digits, keep_prob):
        replacements = rng.integers(16, size=digits.shape)
        return np.where(rng.random(digits.shape) < keep_prob, digits, replacements)

    candidate_ratios = []
    for count in (500, 4_000):
        digits = perturb(np.zeros((count, 512), int), 0.7)
        packed = (
            sigs[:, ::2] << 4 | sigs[:, 1::2]
            for sigs in (digits, perturb(digits, 0.75))
        )
        a, b = np.hstack(
            [*search.neighbours(*(sigs.astype("u1").view("u8") for sigs in packed), 0)]
        )
        assert len(set(a[a == b])) >= 0.97 * count
        candidate_ratios.append(len(a) / count**2)
    assert candidate_ratios[0] < 0.2 and candidate_ratios[1] < 0.06


def test_prunes_only_sets_without_cross_label_matches(spark):
    sets = [shingles(text) for text in generate_similar_texts()]
    shingle_ids = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    rows = [
        (i, i - i % 3, [shingle_ids[s] for s in shingle_set])
        for i, shingle_set in enumerate(sets)
    ]
    df = make_df(spark, "node long, label long, shingles array<long>", rows)
    candidates = {
        row.node for row in near_duplicates._filter_linkable_sets(df, 75).collect()
    }
    pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if rows[a][1] != rows[b][1]
    ]
    linked = {
        node for a, b in pairs if is_near_duplicate(sets[a], sets[b]) for node in (a, b)
    }
    assert linked <= candidates and len(candidates - linked) < 0.1 * (
        len(sets) - len(linked)
    )


def test_supports_string_ids(spark):
    df = make_df(
        spark, "doc_id string, text string", [("b", "same"), ("a", "Same"), ("c", "x")]
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(df).collect()) == [
        "a",
        "c",
    ]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_FILE_BYTES, 0])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_FILE_BYTES", broadcast_bytes)
    a, b, c, d = (" ".join(words(seed, 60)) for seed in range(4))
    expected = [
        (1, a),
        (5, b),
        (7, c),
        (None, d),
        (8, None),
        (8, None),
        (9, ""),
        (2, "own text"),
    ]
    duplicates = [(2, a), (3, a + " more"), (None, a), (5, b), (None, d)]
    duplicates += [(doc_id, c) for doc_id in range(10, 60)]
    result_df = drop_near_duplicates(make_documents(spark, expected + duplicates))
    assert Counter(result_df.collect()) == Counter(
        make_documents(spark, expected).collect()
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_contraction_finds_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [(150, i) for i in range(151, 200)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(100)]
    labels = dict(
        connected_components(make_df(spark, "a long, b long", edges), 100).collect()
    )
    expected = reference_component_labels(400, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert all(labels[a] == labels[b] for a, b in edges)
