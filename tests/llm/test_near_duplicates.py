"""Tests for ProbMinHash and near-duplicate clustering against all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.linking import link_within_groups
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyhouse.llm.prefix_filter import possible_links
from tallyhouse.llm.probminhash import WeightedSets
from tallyhouse.sources.tables import local_table
from tests.builders import collect_tuples
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_connected_components,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)


def shingle_weights(text):
    words = text.lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(first, second):
    if not first.keys() & second.keys():
        return 0
    x, y = np.array(
        [(first.get(key, 0), second.get(key, 0)) for key in first | second]
    ).T
    shared = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def test_signatures_estimate_exact_similarity_and_are_batch_independent():
    line = generate_text(1, 12) + " "
    base = generate_text(0, 60) + " " + line * 9
    texts = [
        base,
        base.upper(),
        replace_words(base, 4, 1),
        generate_text(0, 60) + " " + line,
        line * 30,
        "a b",
    ]
    sets = WeightedSets.of_shingles(pa.array(texts), 5)
    signatures = sets.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            shingle_weights(texts[i]), shingle_weights(texts[j])
        )
        assert sets.similarity(i, j) == pytest.approx(exact)
        assert sets.reaching(exact, i, np.array([j])).all()
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            exact, abs=0.035
        )
    isolated_signatures = WeightedSets.of_shingles(
        pa.array([None, texts[2], ""]), 5
    ).signatures(4096)
    assert (isolated_signatures[1] == signatures[2]).all()


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("throng", [8192, 5])
def test_clusters_match_all_pairs_comparison(spark, throng):
    shared_suffix = generate_text(1, 60)
    texts = [replace_words(generate_text(n % 4, 150), n % 7, n) for n in range(48)]
    texts += [f"{generate_text(100 + n, 4 + n)} {shared_suffix}" for n in range(20)]
    texts += [generate_text(200 + n, 30) for n in range(10)] + [
        generate_text(3, 150)
    ] * 30
    Random(0).shuffle(texts)
    weights = list(map(shingle_weights, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    actual = collect_tuples(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(throng=throng))
    )
    assert sorted(actual) == [
        (n, component_ids[n], n == component_ids[n]) for n in range(len(texts))
    ]
    assert 30 < len(set(component_ids.values())) < 60


def test_prefix_filter_prunes_boilerplate_matches_but_keeps_pair_at_threshold(spark):
    boilerplate = " ".join(f"w{n}" for n in range(84))
    content_words = [
        [f"{node}-{n}" for n in range(10 if node < 2 else 11)] for node in range(200)
    ]
    content_words[3][1:] = content_words[2][1:]
    rows = [
        (node, " ".join([*words, boilerplate]))
        for node, words in enumerate(content_words)
    ]
    edges = collect_tuples(
        possible_links(local_table(spark, rows, "node long, text string"), 0.8, 5)
    )
    assert {frozenset(edge) for edge in edges if edge[0] != edge[1]} == {
        frozenset({0, 1}),
        frozenset({2, 3}),
    }


def test_splitting_group_into_blocks_preserves_connected_components(spark):
    rng = Random(1)
    values = [rng.choice([rng.randrange(5), rng.randrange(1000)]) for _ in range(400)]
    rows = [(int(node < 30), node, 1 / 25, value) for node, value in enumerate(values)]
    members = local_table(spark, rows, "group long, node long, load double, value long")

    def make_comparator(batch):
        batch_values = batch["value"].to_numpy()
        return (
            lambda row, candidates: abs(batch_values[candidates] - batch_values[row])
            <= 4
        )

    edges = collect_tuples(link_within_groups(members, make_comparator))
    pairs = combinations(rows, 2)
    all_edges = [
        (a[1], b[1]) for a, b in pairs if a[0] == b[0] and abs(a[3] - b[3]) <= 4
    ]
    assert reference_connected_components(
        range(400), edges
    ) == reference_connected_components(range(400), all_edges)
    assert len(edges) < len(all_edges) / 5


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_text(0, 200_000)
    words = [f"w{n}" for n in range(14)]
    cases = [
        (1, None, True),
        (2, "", True),
        (3, "", True),
        (4, " \n", True),
        (5, "Two words", True),
        (6, "two  WORDS", False),
        (7, "two words more", True),
        (8, long_text, True),
        (9, replace_words(long_text, 100, 0), False),
        (10, generate_text(1, 30), True),
        (10, generate_text(1, 30), False),
        (10, generate_text(2, 30), True),
        (None, generate_text(2, 30), False),
        (None, generate_text(3, 30), True),
        (11, " ".join(words), True),
        (12, " ".join(words[:12]), False),
    ]
    ids, texts, _ = zip(*cases, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids=ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (doc_id, text, "my key") for doc_id, text, should_keep in cases if should_keep
    ]
    assert sort_nulls_first(
        collect_tuples(deduplicated_df, "doc_id", "text", "key")
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
